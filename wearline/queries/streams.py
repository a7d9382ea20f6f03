"""Streaming queries. Each processes all available input and returns the job's persisted output."""

from pyspark.sql import DataFrame, SparkSession

from wearline.models.settings import QUICK_FOREST, ForestSettings
from wearline.queries.definitions import (
    EVALUATED_FORECASTS_CTE,
    RISK_LEVEL_CASE,
    line_validation_sql,
    render_for_each,
    usable_readings_sql,
    rolling_features_sql,
)
from wearline.queries.fleet import FLEET_RISK_SQL
from wearline.queries.inputs import train_and_save_forest
from wearline.schema import CHANNELS, MODEL_FEATURES, ROLLING_MEANS
from wearline.sources.tables import stream_table
from wearline.streaming.forecasts import DailyRiskCounts, RiskEscalations
from wearline.streaming.requests import RequestScoring
from wearline.streaming.telemetry import (
    FleetRisk,
    LatestReadings,
    LineIngest,
    RollingFeatures,
    TelemetryScoring,
)
from wearline.workspace import generate_shared_path


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid lines, quarantine invalid ones and return ingestion statistics for each raw file."""
    job_dir = output_dir or generate_shared_path(spark, "stream")
    return LineIngest(spark, job_dir).catch_up(
        stream_table(spark, data_dir, "train_lines")
    )


STREAM_INGEST_LINES_SQL = f"""
WITH {line_validation_sql("train_lines")}
SELECT file_name, count(cycle) AS rows_loaded, count(*) FILTER (cycle ISNULL AND n_fields > 0) AS rows_rejected,
       count(*) FILTER (n_fields = 0) AS rows_blank, count(DISTINCT engine_id) AS engines,
       min(cycle) AS min_cycle, max(cycle) AS max_cycle
FROM checked_lines LEFT JOIN valid_lines USING (line_id) GROUP BY file_name
"""


def stream_fleet_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the fleet risk report as run-to-failure readings arrive."""
    job_dir = output_dir or generate_shared_path(spark, "stream")
    return FleetRisk(spark, job_dir).catch_up(
        stream_table(spark, data_dir, "train_telemetry")
    )


STREAM_FLEET_RISK_SQL = f"SELECT * EXCLUDE (min_rul) FROM ({FLEET_RISK_SQL})"


def stream_latest_per_engine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest reading for each in-service engine from the telemetry stream."""
    job_dir = output_dir or generate_shared_path(spark, "stream")
    return LatestReadings(spark, job_dir).catch_up(
        stream_table(spark, data_dir, "test_telemetry")
    )


STREAM_LATEST_PER_ENGINE_SQL = f"""
SELECT engine_id, reading_id, cycle, count(*) OVER (PARTITION BY engine_id) AS n_rows, {render_for_each("{name}", CHANNELS)}
FROM {usable_readings_sql("test_telemetry")}
QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY cycle DESC, reading_id DESC) = 1
"""


def stream_rolling_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the four rolling means for every in-service reading, updating them for late-arriving data."""
    job_dir = output_dir or generate_shared_path(spark, "stream")
    return RollingFeatures(spark, job_dir).catch_up(
        stream_table(spark, data_dir, "test_telemetry")
    )


STREAM_ROLLING_FEATURES_SQL = f"""
SELECT reading_id, engine_id, cycle, {render_for_each("{name}", ROLLING_MEANS.values())}
FROM {rolling_features_sql(usable_readings_sql("test_telemetry"))}
"""


def stream_score_telemetry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Update the RUL prediction for each in-service engine as its readings arrive."""
    job_dir = output_dir or generate_shared_path(spark, "stream")
    job = TelemetryScoring(
        spark,
        job_dir,
        model_dir or train_and_save_forest(spark, data_dir, job_dir, settings),
    )
    latest_predictions = job.catch_up(stream_table(spark, data_dir, "test_telemetry"))
    return latest_predictions.select(
        "engine_id",
        "reading_id",
        "cycle",
        "sensor_4_rolling_mean",
        "predicted_rul",
        "risk_level",
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Score JSON requests as they arrive, responding to each exactly once."""
    job_dir = output_dir or generate_shared_path(spark, "stream")
    job = RequestScoring(
        spark,
        job_dir,
        model_dir or train_and_save_forest(spark, data_dir, job_dir, settings),
    )
    return job.catch_up(stream_table(spark, data_dir, "fleet_requests")).drop(
        *MODEL_FEATURES
    )


def stream_daily_risk_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count served forecasts by day and risk level."""
    job_dir = output_dir or generate_shared_path(spark, "stream")
    return DailyRiskCounts(spark, job_dir).catch_up(
        stream_table(spark, data_dir, "forecast_log")
    )


STREAM_DAILY_RISK_COUNTS_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE}
SELECT served_at::DATE AS served_day, count(*) AS n_forecasts,
       count(*) FILTER (predicted_rul > 0 AND predicted_rul <= 30) AS n_critical,
       count(*) FILTER (predicted_rul > 30 AND predicted_rul <= 70) AS n_warning,
       count(*) FILTER (predicted_rul > 70) AS n_normal, count(*) FILTER (predicted_rul <= 0) AS n_unbanded,
       count(*) FILTER (predicted_rul ISNULL) AS n_failed
FROM forecasts WHERE served_at NOTNULL GROUP BY served_day
"""


def stream_risk_escalations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each forecast whose risk level is higher than that of the engine's previous forecast."""
    job_dir = output_dir or generate_shared_path(spark, "stream")
    return RiskEscalations(spark, job_dir).catch_up(
        stream_table(spark, data_dir, "forecast_log")
    )


STREAM_RISK_ESCALATIONS_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE},
levels AS (
    SELECT forecast_id, engine_id, cycle,
           lag(risk_level) OVER (PARTITION BY engine_id ORDER BY cycle, forecast_id) AS previous_level, risk_level
    FROM (SELECT *, {RISK_LEVEL_CASE} AS risk_level FROM forecasts)
    WHERE engine_id NOTNULL AND cycle NOTNULL AND risk_level NOTNULL)
SELECT * FROM levels
WHERE risk_level = 'Critical' AND previous_level IS DISTINCT FROM 'Critical'
   OR risk_level = 'Warning' AND coalesce(previous_level, 'Normal') = 'Normal'
"""
