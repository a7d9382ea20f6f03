"""Evaluate logged forecasts against ground truth and build the maintenance worklist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from wearline.functions.bands import HEALTH_STATUS, RISK_LEVEL
from wearline.functions.savings import DEFAULT_SAVINGS, SavingsPlan
from wearline.functions.values import clamp_rul, finite_or_null, is_finite_sql
from wearline.operators import metrics
from wearline.operators.labels import IS_USABLE, compute_engine_lifetimes
from wearline.operators.skew import join_lookup, join_engine_summary

SWEEP_THRESHOLDS = tuple(range(10, 151, 10))
WORKLIST_LENGTH = 100

_HAS_PREDICTION = is_finite_sql("predicted_rul")


def deduplicate_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return distinct forecasts with a non-null engine ID and cycle. ``predicted_rul`` is null for failed calls."""
    usable_forecasts = forecast_log.filter(IS_USABLE).withColumn(
        "predicted_rul", finite_or_null("predicted_rul")
    )
    return usable_forecasts.select(
        "forecast_id", "model_version", "engine_id", "cycle", "predicted_rul"
    ).distinct()


def get_successful_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Drop failed calls and apply :func:`deduplicate_forecasts`."""
    return deduplicate_forecasts(forecast_log.filter(_HAS_PREDICTION))


def get_failure_cycles(telemetry: DataFrame) -> DataFrame:
    """Return the cycle at which each run-to-failure engine failed."""
    return compute_engine_lifetimes(telemetry).selectExpr(
        "engine_id", "max_cycle AS failure_cycle"
    )


def join_ground_truth(forecasts: DataFrame, failures: DataFrame) -> DataFrame:
    """Add the true ``rul`` at each forecast's cycle, keeping only engines with a known ``failure_cycle``."""
    matched = join_lookup(forecasts, failures, ["engine_id"], "forecast_id")
    return matched.withColumn("rul", expr("failure_cycle - cycle")).drop(
        "failure_cycle"
    )


def with_risk_level(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("risk_level", RISK_LEVEL.name_of("predicted_rul"))


def with_error_and_risk(predictions: DataFrame) -> DataFrame:
    return with_risk_level(
        predictions.withColumn("prediction_error", expr("predicted_rul - rul"))
    )


def compute_forecast_errors(labelled_forecasts: DataFrame) -> DataFrame:
    """Return each forecast from :func:`join_ground_truth` with its error, value clamped at zero and risk level."""
    return with_error_and_risk(labelled_forecasts).select(
        "forecast_id",
        "engine_id",
        "cycle",
        "rul",
        "predicted_rul",
        "prediction_error",
        clamp_rul(col("predicted_rul")).alias("clamped_rul"),
        "risk_level",
    )


def compute_regression_metrics(labelled_forecasts: DataFrame) -> DataFrame:
    """Compute regression metrics for each model version and check whether it meets the RMSE target."""
    by_model = labelled_forecasts.groupBy("model_version").agg(
        count("*").alias("n_forecasts"), *metrics.build_regression_aggregates()
    )
    return by_model.withColumn("meets_target", col("rmse") < metrics.TARGET_RMSE)


def compute_maintenance_metrics(
    labelled_forecasts: DataFrame, savings: SavingsPlan = DEFAULT_SAVINGS
) -> DataFrame:
    """Compute maintenance metrics by model version, with savings based on both flagged forecasts and flagged engines."""
    engines_flagged = expr(f"count(DISTINCT if({metrics.IS_FLAGGED}, engine_id, null))")
    *aggregates, annual_savings = metrics.build_maintenance_aggregates(savings)
    return labelled_forecasts.groupBy("model_version").agg(
        *aggregates,
        engines_flagged.alias("engines_flagged"),
        annual_savings,
        savings.yearly(engines_flagged).alias("engine_savings"),
    )


def count_by_risk_level(predictions: DataFrame) -> DataFrame:
    """Count predictions (``n_rows``) and distinct engines by risk level, including empty levels."""
    per_engine = predictions.groupBy(
        RISK_LEVEL.rank_of("predicted_rul").alias("rank"), "engine_id"
    ).count()
    row_exprs = [
        f"""('{name}', {rank}, coalesce(sum(if(rank = {rank}, count, 0)), 0),
             count_if(rank = {rank} AND engine_id IS NOT NULL))"""
        for rank, name in RISK_LEVEL.ranked()
    ]
    return per_engine.selectExpr(
        f"inline(array({', '.join(row_exprs)})) AS (risk_level, level_rank, n_rows, engines)"
    )


def compute_risk_confusion_matrix(labelled_forecasts: DataFrame) -> DataFrame:
    """Compute the forecast count and MAE for each pair of true health status and predicted risk level."""
    cell_metrics = labelled_forecasts.groupBy(
        HEALTH_STATUS.name_of("rul").alias("health_status"),
        coalesce(RISK_LEVEL.name_of("predicted_rul"), lit("Unbanded")).alias(
            "risk_level"
        ),
    ).agg(count("*").alias("n_forecasts"), *metrics.build_regression_aggregates())
    return cell_metrics.selectExpr(
        "health_status",
        "risk_level",
        "n_forecasts",
        "n_forecasts / sum(n_forecasts) OVER (PARTITION BY health_status) AS share_of_status",
        "mae",
    )


def compute_alert_lead_time(forecasts: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute the cycles from each engine's first flag to its failure, and count later unflagged forecasts."""
    first_flags = forecasts.groupBy("engine_id").agg(
        expr("count(*) AS n_rows"),
        expr(f"min(if({metrics.IS_FLAGGED}, cycle, null)) AS first_flag_cycle"),
    )
    alerts = (
        join_engine_summary(forecasts, first_flags, "forecast_id")
        .groupBy("engine_id")
        .agg(
            expr("count(*) AS n_forecasts"),
            expr("min(first_flag_cycle) AS first_flag_cycle"),
            expr(
                f"count_if(cycle > first_flag_cycle AND NOT {metrics.IS_FLAGGED}) AS later_all_clears"
            ),
        )
    )
    return failures.join(alerts, "engine_id", "left").selectExpr(
        "engine_id",
        "failure_cycle",
        "coalesce(n_forecasts, 0) AS n_forecasts",
        "first_flag_cycle",
        "failure_cycle - first_flag_cycle AS lead_cycles",
        f"coalesce(failure_cycle - first_flag_cycle >= {metrics.MAINTENANCE_DUE_RUL}, false) AS flagged_early",
        "coalesce(later_all_clears, 0) AS later_all_clears",
    )


def sweep_flag_thresholds(
    labelled_forecasts: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute flag counts, false alarms and detection rate for each candidate threshold on predicted RUL.

    Each forecast is bucketed by the lowest threshold that flags it, so it is counted once rather than per threshold.
    """
    thresholds = sorted(thresholds)
    bucket_sql = " + ".join(
        f"int(predicted_rul >= {threshold})" for threshold in thresholds
    )
    bucket_counts = (
        labelled_forecasts.groupBy("engine_id", expr(f"{bucket_sql} AS step"))
        .agg(
            expr("count(*) AS forecasts"),
            expr(f"count_if({metrics.IS_HEALTHY}) AS healthy"),
            expr(f"count_if({metrics.IS_DUE}) AS due"),
        )
        .withColumn(
            "engines", expr("bigint(step = min(step) OVER (PARTITION BY engine_id))")
        )
    )

    def build_row_sql(index: int, threshold: int) -> str:
        forecasts_sql, engines_sql, healthy_sql, due_sql = (
            f"coalesce(sum(if(step <= {index}, {name}, 0)), 0)"
            for name in ("forecasts", "engines", "healthy", "due")
        )
        return f"({threshold}, {forecasts_sql}, {engines_sql}, {healthy_sql}, {metrics.percent_sql(due_sql, 'sum(due)')})"

    rows_sql = ", ".join(
        build_row_sql(index, threshold) for index, threshold in enumerate(thresholds)
    )
    return bucket_counts.selectExpr(
        f"inline(array({rows_sql})) AS (threshold, rows_flagged, engines_flagged, false_alarms, early_detection_rate)"
    )


def build_maintenance_worklist(
    forecast_log: DataFrame, lifetimes: DataFrame, length: int = WORKLIST_LENGTH
) -> DataFrame:
    """Rank the engines in ``lifetimes`` by latest predicted RUL, lowest first, and return the top ``length``."""
    latest_forecasts = (
        forecast_log.filter(f"{IS_USABLE} AND {_HAS_PREDICTION}")
        .groupBy("engine_id")
        .agg(expr("max(struct(cycle, forecast_id, predicted_rul)) AS newest"))
    )
    candidates = lifetimes.join(latest_forecasts, "engine_id").selectExpr(
        "newest.predicted_rul",
        "engine_id",
        "max_cycle AS total_cycles",
        "newest.cycle AS forecast_cycle",
    )
    most_urgent = candidates.orderBy("predicted_rul", "engine_id").limit(length)
    ranked = most_urgent.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)))) AS (place, item)"
    )
    return with_risk_level(
        ranked.selectExpr(
            "place + 1 AS work_rank",
            "item.engine_id",
            "item.total_cycles",
            "item.forecast_cycle",
            "item.predicted_rul",
        )
    )
