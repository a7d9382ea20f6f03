"""Streaming telemetry jobs: ingestion, fleet risk, latest readings, rolling means and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, inline, struct

from wearline.functions.values import finite_columns
from wearline.models.model import RulModel
from wearline.models.scoring import score_latest_readings
from wearline.operators import fleet
from wearline.operators.features import (
    ROLLING_LOOKBACK_ROWS,
    get_recent_readings,
    rolling_means,
)
from wearline.operators.labels import IS_USABLE, select_usable_readings
from wearline.schema import (
    CHANNELS,
    FEATURE_CHANNELS,
    READING_KEYS_DDL,
    ROLLING_MEANS,
    SERIES_ORDER,
    double_columns_ddl,
)
from wearline.session import run_concurrently
from wearline.sources.stored import KeyedTable, MultipartTable
from wearline.sources.streamed import StreamedLines
from wearline.sources.text import (
    number_batch_lines,
    parse_telemetry_lines,
    get_rejected_lines,
)
from wearline.streaming.job import StreamJob
from wearline.streaming.revisions import SeriesHistory
from wearline.workspace import cached, materialize


class LineIngest(StreamJob):
    """Appends valid lines to the telemetry table in load order and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = StreamedLines(spark, folder)
        schema = """file_name string, line_id bigint, line_no bigint, line string,
                    n_fields int, reason string, bad_field int"""
        self.quarantine = MultipartTable(
            spark, f"{folder}/quarantine/streamed_lines", schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_telemetry_lines(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = number_batch_lines(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.lines.readings.write_part(
                parsed_df.filter("status = 'valid'"), batch_id
            ),
            lambda: self.quarantine.write_part(get_rejected_lines(parsed_df), batch_id),
        )
        line_stats_df = parsed_df.groupBy("file_name", "status", "engine_id").agg(
            expr("count(*) AS lines"),
            expr("min(cycle) AS min_cycle"),
            expr("max(cycle) AS max_cycle"),
        )
        self.lines.tallies.write_part(line_stats_df, batch_id)

    def result(self) -> DataFrame:
        """Return ingestion statistics for each file, aggregated across all micro-batches."""
        return (
            self.lines.tallies.read()
            .groupBy("file_name")
            .agg(
                expr("sum(if(status = 'valid', lines, 0)) AS rows_loaded"),
                expr("sum(if(status = 'rejected', lines, 0)) AS rows_rejected"),
                expr("sum(if(status = 'blank', lines, 0)) AS rows_blank"),
                expr("count(DISTINCT engine_id) AS engines"),
                expr("min(min_cycle) AS min_cycle"),
                expr("max(max_cycle) AS max_cycle"),
            )
        )


class FleetRisk(StreamJob):
    """Incrementally updates the fleet risk report from running aggregates per engine."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = """engine_id bigint, avg_degradation_temp double, avg_pressure double, total_cycles bigint,
                    mean_rul double, op_cycles bigint, lean_priority string, priority_rank int"""
        self.report = KeyedTable(spark, f"{folder}/fleet_risk", schema, "engine_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # An engine's max cycle never decreases, so a profiled engine never needs to be deleted from the report.
        return fleet.fleet_risk(fleet.build_wear_profiles(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


class LatestReadings(StreamJob):
    """Tracks the latest reading and the reading count for each engine."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"engine_id bigint, reading_id bigint, cycle bigint, n_rows bigint, {double_columns_ddl(CHANNELS)}"
        self.latest = KeyedTable(
            spark, f"{folder}/latest_readings", schema, "engine_id"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(IS_USABLE)
            .groupBy("engine_id")
            .agg(
                count("*").alias("n_rows"),
                F.max(struct(*SERIES_ORDER, *CHANNELS)).alias("latest"),
            )
            .select("engine_id", "n_rows", "latest.*")
            .select("engine_id", "n_rows", *SERIES_ORDER, *finite_columns(CHANNELS))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


class RollingFeatures(StreamJob):
    """Maintains rolling means for every reading, recomputing those affected by late-arriving readings."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._history = SeriesHistory(
            spark,
            folder,
            f"{READING_KEYS_DDL}, {double_columns_ddl(ROLLING_MEANS)}",
            "reading_id",
            ROLLING_LOOKBACK_ROWS,
        )
        self.features = KeyedTable(
            spark,
            f"{folder}/rolling_features",
            f"{READING_KEYS_DDL}, {double_columns_ddl(ROLLING_MEANS.values())}",
            "reading_id",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_usable_readings(stream_df, ROLLING_MEANS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.features.upsert(
            self._history.revise(batch_df, batch_id, rolling_means), batch_id
        )

    def result(self) -> DataFrame:
        return self.features.read()


class TelemetryScoring(StreamJob):
    """Maintains the current prediction for each engine, keeping only its last five readings as state."""

    def __init__(self, spark: SparkSession, folder: str, model_dir: str) -> None:
        super().__init__(spark, folder)
        self.model = RulModel.load(spark, model_dir)
        self._recent = KeyedTable(
            spark,
            f"{folder}/recent_readings",
            f"engine_id bigint, readings array<struct<{READING_KEYS_DDL}, {double_columns_ddl(FEATURE_CHANNELS)}>>",
            "engine_id",
        )
        self.predictions = KeyedTable(
            spark,
            f"{folder}/current_predictions",
            f"{READING_KEYS_DDL}, {double_columns_ddl(ROLLING_MEANS.values())}, predicted_rul double, risk_level string",
            "engine_id",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_usable_readings(stream_df, FEATURE_CHANNELS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df:
            previous_df = self._recent.read(before=batch_id, keys=incoming_df).select(
                inline("readings")
            )
            recent_df = materialize(
                get_recent_readings(previous_df.unionByName(incoming_df)), "recent"
            )
        state_df = recent_df.groupBy("engine_id").agg(
            collect_list(struct(*batch_df.columns)).alias("readings")
        )
        run_concurrently(
            self.spark,
            lambda: self._recent.upsert(state_df, batch_id),
            lambda: self.predictions.upsert(
                score_latest_readings(self.model, recent_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.predictions.read()
