"""Queries that evaluate the forecast log and derive the maintenance worklist from it."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import forecasts
from wearline.operators.labels import compute_engine_lifetimes
from wearline.queries.definitions import (
    HEALTH_STATUS_CASE,
    EVALUATED_FORECASTS_CTE,
    RISK_LEVEL_CASE,
)
from wearline.queries.inputs import read_failures, read_evaluated_forecasts
from wearline.sources.files import write_csv, write_json
from wearline.sources.tables import read_table
from wearline.workspace import generate_shared_path


def forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each forecast for a failed engine with the ground truth and write the errors as CSV."""
    target_dir = output_dir or generate_shared_path(spark, "reports")
    deduped = forecasts.deduplicate_forecasts(
        read_table(spark, data_dir, "forecast_log")
    )
    errors = forecasts.compute_forecast_errors(
        forecasts.join_ground_truth(deduped, read_failures(spark, data_dir))
    )
    return write_csv(errors, target_dir, "forecast_errors")


FORECAST_ERRORS_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE}
SELECT forecast_id, engine_id, cycle, rul, predicted_rul, predicted_rul - rul AS prediction_error,
       CASE WHEN predicted_rul NOTNULL THEN greatest(predicted_rul, 0) END AS clamped_rul,
       {RISK_LEVEL_CASE} AS risk_level
FROM with_truth
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each logged model on engines that have since failed."""
    return forecasts.compute_regression_metrics(
        read_evaluated_forecasts(spark, data_dir)
    )


REGRESSION_METRICS_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE}
SELECT model_version, count(*) AS n_forecasts, sqrt(avg((predicted_rul - rul) ** 2)) AS rmse,
       avg(abs(predicted_rul - rul)) AS mae,
       CASE WHEN count(DISTINCT rul) > 1 THEN 1 - rmse ** 2 / var_pop(rul) END AS r2, rmse < 15 AS meets_target
FROM judged GROUP BY model_version
"""


def maintenance_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute maintenance metrics for each logged model and write them as JSON."""
    target_dir = output_dir or generate_shared_path(spark, "reports")
    metrics = forecasts.compute_maintenance_metrics(
        read_evaluated_forecasts(spark, data_dir)
    )
    return write_json(metrics, target_dir, "maintenance_metrics")


MAINTENANCE_METRICS_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE}
SELECT model_version, avg(predicted_rul - rul) AS bias, 100 * bias / nullif(avg(rul), 0) AS bias_pct,
       coalesce(avg(100 * (predicted_rul < 70)::INTEGER) FILTER (rul < 50), 0) AS early_detection_rate,
       count(*) FILTER (predicted_rul < rul AND rul > 50) AS over_maintenance,
       count(*) FILTER (predicted_rul > rul + 20 AND rul < 50) AS under_maintenance,
       count(*) FILTER (predicted_rul < 70) AS rows_flagged,
       count(DISTINCT engine_id) FILTER (predicted_rul < 70) AS engines_flagged,
       rows_flagged * 25000::DOUBLE AS annual_savings, engines_flagged * 25000::DOUBLE AS engine_savings
FROM judged GROUP BY model_version
"""


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts and engines by risk level, including levels with no forecasts."""
    forecast_log = read_table(spark, data_dir, "forecast_log").select(
        "forecast_id", "engine_id", "predicted_rul"
    )
    return forecasts.count_by_risk_level(forecast_log.distinct()).withColumnRenamed(
        "n_rows", "n_forecasts"
    )


RISK_LEVEL_COUNTS_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE}
SELECT risk_level, level_rank, count(forecast_id) AS n_forecasts, count(DISTINCT engine_id) AS engines
FROM (VALUES ('Critical', 1), ('Warning', 2), ('Normal', 3)) AS levels (risk_level, level_rank)
LEFT JOIN (SELECT *, {RISK_LEVEL_CASE} AS risk_level FROM forecasts) USING (risk_level) GROUP BY ALL
"""


def risk_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual health status vs. predicted risk level to show errors by life stage."""
    return forecasts.compute_risk_confusion_matrix(
        read_evaluated_forecasts(spark, data_dir)
    )


RISK_CONFUSION_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE}
SELECT health_status, risk_level, count(*) AS n_forecasts,
       count(*) / sum(count(*)) OVER (PARTITION BY health_status) AS share_of_status,
       avg(abs(predicted_rul - rul)) AS mae
FROM (SELECT *, {HEALTH_STATUS_CASE} AS health_status, coalesce({RISK_LEVEL_CASE}, 'Unbanded') AS risk_level
      FROM judged)
GROUP BY health_status, risk_level
"""


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of cycles between each engine's first maintenance alert and its failure."""
    successful_forecasts = forecasts.get_successful_forecasts(
        read_table(spark, data_dir, "forecast_log")
    )
    return forecasts.compute_alert_lead_time(
        successful_forecasts, read_failures(spark, data_dir)
    )


ALERT_LEAD_TIME_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE},
flagged AS (
    SELECT forecast_id, engine_id, cycle, predicted_rul,
           min(cycle) FILTER (predicted_rul < 70) OVER (PARTITION BY engine_id) AS first_flag_cycle
    FROM judged)
SELECT engine_id, failure_cycle, count(forecast_id) AS n_forecasts, first_flag_cycle,
       failure_cycle - first_flag_cycle AS lead_cycles, (lead_cycles >= 50) IS TRUE AS flagged_early,
       count(*) FILTER (predicted_rul >= 70 AND cycle > first_flag_cycle) AS later_all_clears
FROM failures LEFT JOIN flagged USING (engine_id) GROUP BY engine_id, failure_cycle, first_flag_cycle
"""


def flag_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection rate and false alarms across the predicted RUL thresholds for flagging an engine."""
    return forecasts.sweep_flag_thresholds(read_evaluated_forecasts(spark, data_dir))


FLAG_THRESHOLD_SWEEP_SQL = f"WITH {EVALUATED_FORECASTS_CTE} " + " UNION ALL ".join(
    f"""SELECT {threshold} AS threshold, count(*) FILTER (flag) AS rows_flagged,
               count(DISTINCT engine_id) FILTER (flag) AS engines_flagged,
               count(*) FILTER (flag AND rul > 50) AS false_alarms,
               coalesce(avg(100 * flag::INTEGER) FILTER (rul < 50), 0) AS early_detection_rate
        FROM (SELECT *, predicted_rul < {threshold} AS flag FROM judged)"""
    for threshold in range(10, 151, 10)
)


def maintenance_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 in-service engines with the lowest predicted RUL."""
    lifetimes = compute_engine_lifetimes(read_table(spark, data_dir, "test_telemetry"))
    return forecasts.build_maintenance_worklist(
        read_table(spark, data_dir, "forecast_log"), lifetimes
    )


MAINTENANCE_WORKLIST_SQL = f"""
WITH {EVALUATED_FORECASTS_CTE},
newest AS (
    SELECT engine_id, cycle AS forecast_cycle, predicted_rul FROM forecasts
    WHERE cycle NOTNULL AND predicted_rul NOTNULL
    QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY cycle DESC, forecast_id DESC) = 1),
ages AS (SELECT engine_id, max(cycle) AS total_cycles FROM test_telemetry WHERE cycle NOTNULL GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY predicted_rul, engine_id))::INTEGER AS work_rank, engine_id, total_cycles,
       forecast_cycle, predicted_rul, {RISK_LEVEL_CASE} AS risk_level
FROM ages JOIN newest USING (engine_id) QUALIFY work_rank <= 100
"""
