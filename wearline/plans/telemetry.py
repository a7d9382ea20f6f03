"""Jobs that load, upsert into and query the stored telemetry table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators.labels import IS_USABLE
from wearline.operators.merge import (
    append_readings,
    build_labelled_table,
    merge_delivery,
)
from wearline.schema import LABELLED_TELEMETRY_SCHEMA, TELEMETRY_TABLE
from wearline.session import run_concurrently
from wearline.sources.files import WRITERS, write_parquet
from wearline.sources.stored import RangedTable
from wearline.sources.streamed import StreamedLines
from wearline.sources.text import (
    read_telemetry_text,
    get_rejected_lines,
    get_valid_readings,
)
from wearline.workspace import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The telemetry table and the quarantined lines, both read back from storage."""

    table: DataFrame
    rejected: DataFrame


def get_telemetry_table(spark: SparkSession, output_dir: str) -> RangedTable:
    return RangedTable(
        spark, f"{output_dir}/{TELEMETRY_TABLE}", LABELLED_TELEMETRY_SCHEMA, "engine_id"
    )


def read_current_telemetry(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored table plus any lines streamed in since the last write, with up-to-date labels."""
    table = get_telemetry_table(spark, output_dir)
    pending = _read_pending_stream_readings(table, output_dir)
    if pending is None:
        return table.read()
    readings, _ = pending
    return (
        append_readings(table.read(), readings)
        if table.exists()
        else build_labelled_table(readings)
    )


def quarantine(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write rows to ``quarantine/<name>`` and log the row count."""
    quarantined = write_parquet(df, f"{output_dir}/quarantine", name)
    log.info(
        "%d rows set aside in %s/quarantine/%s", quarantined.count(), output_dir, name
    )
    return quarantined


def store_telemetry(telemetry: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the stored table, including streamed lines, with the labelled readings and register a temp view."""
    spark = telemetry.sparkSession
    last_batch = max(StreamedLines(spark, output_dir).batches(), default=-1)
    table = get_telemetry_table(spark, output_dir)
    return _register_view(
        table.replace(build_labelled_table(telemetry), telemetry, last_batch=last_batch)
    )


def load_telemetry(spark: SparkSession, input_dir: str, output_dir: str) -> LoadResult:
    """Overwrite the stored table with labelled readings parsed from raw text files, quarantining invalid lines."""
    with scratch_scope(spark):
        parsed = read_telemetry_text(spark, input_dir)
        table, rejected = run_concurrently(
            spark,
            lambda: store_telemetry(get_valid_readings(parsed), output_dir),
            lambda: quarantine(get_rejected_lines(parsed), output_dir, "lines"),
        )
    return LoadResult(table, rejected)


def merge_updates(updates: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a delivery into the stored table, quarantining readings with a null engine ID or cycle.

    Only the range partitions of the updated engines are read and rewritten. The change is committed atomically at
    the end, so an interrupted merge is safe to retry.
    """
    spark = updates.sparkSession
    table = get_telemetry_table(spark, output_dir)
    with scratch_scope(spark):
        _compact_stream_readings(table, output_dir)
        merged, _ = run_concurrently(
            spark,
            lambda: table.merge(updates.filter(IS_USABLE), merge_delivery),
            lambda: quarantine(
                updates.filter(f"NOT ({IS_USABLE})"), output_dir, "updates"
            ),
        )
    return _register_view(merged)


def run_sql_report(
    spark: SparkSession,
    query: str,
    output_dir: str,
    name: str,
    file_format: str = "csv",
) -> DataFrame:
    """Run an ad hoc SQL query against the stored table and write the result to ``reports/<name>``."""
    if not name.replace("-", "_").isidentifier():
        raise ValueError(f"a report name is one plain word, not {name!r}")
    _register_view(read_current_telemetry(spark, output_dir))
    # Only queries are valid inside parentheses, so DDL and DML statements fail to parse.
    result = spark.sql(f"(\n{query.strip().rstrip(';')}\n)")
    return WRITERS[file_format](result, f"{output_dir}/reports", name)


def _read_pending_stream_readings(
    table: RangedTable, output_dir: str
) -> tuple[DataFrame, int] | None:
    """Return the uncompacted streamed readings and their last batch ID, or None if no batches are pending."""
    lines = StreamedLines(table.spark, output_dir)
    batch_ids = lines.batches(after=table.notes().get("last_batch", -1))
    if not batch_ids:
        return None
    last_id = (
        table.read().filter("origin = 'stored'").agg(F.max("reading_id")).first()[0]
        if table.exists()
        else None
    )
    return lines.as_telemetry(batch_ids, last_id or 0), batch_ids[-1]


def _compact_stream_readings(table: RangedTable, output_dir: str) -> None:
    """Compact streamed lines into the table's range partitions so that an upsert can replace them.

    The result of :func:`read_current_telemetry` is unchanged.
    """
    pending = _read_pending_stream_readings(table, output_dir)
    if pending is None:
        return
    readings, last_batch = pending
    if table.exists():
        table.rewrite(
            readings,
            lambda existing: append_readings(existing, readings),
            last_batch=last_batch,
        )
    else:
        table.replace(build_labelled_table(readings), readings, last_batch=last_batch)


def _register_view(table: DataFrame) -> DataFrame:
    table.createOrReplaceTempView(TELEMETRY_TABLE)
    return table
