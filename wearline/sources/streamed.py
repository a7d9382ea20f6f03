"""Unlabelled lines appended to the telemetry table by streaming ingestion, one part per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, xxhash64

from wearline.operators.ordering import with_exclusive_prefix_sum
from wearline.operators.skew import join_lookup
from wearline.schema import CHANNELS, TELEMETRY_TABLE, double_columns_ddl
from wearline.sources.stored import MultipartTable

_READINGS_SCHEMA = f"file_name string, line_id bigint, line_no bigint, engine_id bigint, cycle bigint, {double_columns_ddl(CHANNELS)}"
_LINE_COUNTS_SCHEMA = "file_name string, status string, engine_id bigint, lines bigint, min_cycle bigint, max_cycle bigint"


class StreamedLines:
    """Valid ``readings`` and counts of all lines (``tallies``). The counts are written last and commit the batch."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.readings = MultipartTable(
            spark, f"{output_dir}/{TELEMETRY_TABLE}/streamed", _READINGS_SCHEMA
        )
        self.tallies = MultipartTable(
            spark, f"{output_dir}/tallies", _LINE_COUNTS_SCHEMA
        )

    def batches(self, after: int = -1) -> list[int]:
        return [batch_id for batch_id in self.tallies.parts() if batch_id > after]

    def as_telemetry(self, batch_ids: Sequence[int], last_id: int) -> DataFrame:
        """Return the given batches' readings with the IDs a single load of their files would assign after ``last_id``."""
        line_counts = (
            self.tallies.read_parts(batch_ids)
            .groupBy("file_name")
            .agg(F.sum("lines").alias("lines"))
        )
        offsets = with_exclusive_prefix_sum(
            line_counts, ["file_name"], "lines", "lines_before"
        )
        readings, offsets = (
            df.withColumn("file", xxhash64("file_name"))
            for df in (self.readings.read_parts(batch_ids), offsets)
        )
        indexed_df = readings.withColumn("place", coalesce("line_id", "line_no"))
        return join_lookup(
            indexed_df, offsets, ["file", "file_name"], "place"
        ).selectExpr(
            f"{last_id} + coalesce(line_id, lines_before + line_no) AS reading_id",
            "engine_id",
            "cycle",
            *CHANNELS,
        )
