"""Batch and streaming readers for the input tables, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wearline import schema

SCHEMAS = {
    "train_telemetry": schema.TELEMETRY_SCHEMA,
    "test_telemetry": schema.TELEMETRY_SCHEMA,
    "telemetry_updates": schema.TELEMETRY_SCHEMA,
    "train_lines": schema.TEXT_LINES_SCHEMA,
    "test_lines": schema.TEXT_LINES_SCHEMA,
    "rul_lines": schema.LABEL_LINES_SCHEMA,
    "fleet_requests": schema.FLEET_REQUESTS_SCHEMA,
    "vector_requests": schema.VECTOR_REQUESTS_SCHEMA,
    "forecast_log": schema.FORECASTS_SCHEMA,
}

# Approximate input limit per micro-batch, so processing a backlog does not overload the cluster.
BATCH_BYTES = 64 * 1024**3

# By default Spark skips files over a week older than the newest it has seen, such as a restored or moved backlog.
MAX_FILE_AGE = "36500d"


def build_file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Build a stream reader that ingests files of any age in micro-batches of bounded size."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )


def read_parquet(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    return spark.read.schema(schema_ddl).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema_ddl: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and new Parquet files at ``path``."""
    # The file source rejects a plain path to a single file; a glob matches either a file or a directory.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        build_file_stream_reader(spark, batch_bytes)
        .schema(schema_ddl)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
