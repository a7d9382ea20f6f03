"""Dashboard datasets for the in-service fleet: summary, KPIs, charts and drill-down."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, max_by, struct

from wearline.functions.bands import SERVICE_PRIORITY
from wearline.functions.savings import DEFAULT_SAVINGS, SavingsPlan
from wearline.functions.values import finite_or_null, finite_columns
from wearline.operators.forecasts import join_ground_truth, get_successful_forecasts
from wearline.operators.labels import (
    IS_USABLE,
    label_in_service,
    select_usable_readings,
)
from wearline.operators.metrics import build_regression_aggregates
from wearline.operators.ordering import number_rows
from wearline.operators.series import get_last_rows_per_key
from wearline.schema import CHANNELS, READING_KEYS, SERIES_ORDER
from wearline.session import create_small_dataframe

HEATMAP_BINS = 20
HISTOGRAM_BINS = 50

# Default values for the dashboard filters.
DEFAULT_PRIORITIES = ("High Risk", "Medium")
DEFAULT_CYCLE_RANGE = (0, 300)

_HIGH_RISK_COUNT_EXPR = f"count_if(lean_priority = '{SERVICE_PRIORITY.names[0]}')"
_DISPLAY_RUL_EXPRS = (
    "coalesce(predicted_rul, mean_rul) AS shown_rul",
    "predicted_rul IS NULL AS used_fallback",
)


def summarize_fleet(lifetimes: DataFrame) -> DataFrame:
    """Return the age, mean RUL and priority of each labelled engine from ``compute_service_lifetimes``."""
    return _with_service_priority(lifetimes.filter("final_rul IS NOT NULL")).selectExpr(
        "engine_id",
        "n_rows",
        "max_cycle AS total_cycles",
        "final_rul",
        "mean_rul",
        "lean_priority",
    )


def compute_service_roi(
    summary: DataFrame, savings: SavingsPlan = DEFAULT_SAVINGS
) -> DataFrame:
    """Return one row with total and high-risk engine counts and the savings from servicing the latter in time."""
    high_risk_count = expr(_HIGH_RISK_COUNT_EXPR)
    return summary.agg(
        count("*").alias("total_engines"),
        high_risk_count.alias("high_risk_engines"),
        *savings.projection(high_risk_count),
    )


def compute_dashboard_kpis(
    summary: DataFrame, forecast_log: DataFrame, savings: SavingsPlan = DEFAULT_SAVINGS
) -> DataFrame:
    """Return one row with fleet size, savings and the accuracy of the forecasts logged for these engines."""
    failures = summary.selectExpr(
        "engine_id", "total_cycles + final_rul AS failure_cycle"
    )
    labelled_forecasts = join_ground_truth(
        get_successful_forecasts(forecast_log), failures
    )
    accuracy = labelled_forecasts.agg(
        struct(count("*").alias("n_forecasts"), *build_regression_aggregates())
    )
    return (
        compute_service_roi(summary, savings)
        .withColumn("accuracy", accuracy.scalar())
        .selectExpr(
            "total_engines",
            "high_risk_engines",
            "projected_savings",
            "projected_savings / 1e6 AS savings_millions",
            "accuracy.n_forecasts",
            "accuracy.rmse AS model_rmse",
            "accuracy.r2 AS model_r2",
        )
    )


def risk_heatmap(summary: DataFrame, bins: int = HEATMAP_BINS) -> DataFrame:
    """Count engines and sum their mean RUL by priority and equal-width engine ID bin."""
    prioritized = summary.filter("lean_priority IS NOT NULL").withColumn(
        "number", expr(_to_decimal_sql("engine_id"))
    )
    id_range = prioritized.selectExpr(
        "struct(min(number) AS low, max(number) AS high)"
    ).scalar()
    return (
        prioritized.withColumn("span", id_range)
        .withColumn(
            "engine_bin",
            expr(f"int({bins} * (number - span.low) DIV (span.high - span.low + 1))"),
        )
        .groupBy("engine_bin", "lean_priority")
        .agg(count("*").alias("engines"), F.sum("mean_rul").alias("sum_mean_rul"))
    )


def rul_histogram(labelled: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count readings in ``bins`` equal-width bins of ``rul``, including empty bins.

    Readings are pre-aggregated by value, so the range and the bin counts both come from a single pass.
    """
    counts = (
        labelled.filter("rul IS NOT NULL")
        .groupBy("rul")
        .count()
        .selectExpr(f"{_to_decimal_sql('rul')} AS rul", "count")
    )
    rul_range = counts.selectExpr(
        "struct(min(rul) AS low, max(rul) - min(rul) AS width, sum(count) AS total)"
    ).scalar()
    binned = counts.withColumn("span", rul_range).selectExpr(
        "span",
        "count",
        f"least({bins} * (rul - span.low) DIV greatest(span.width, 1), {bins - 1}) AS bin",
    )
    bin_counts_sql = ", ".join(
        f"sum(if(bin = {bin_index}, count, 0))" for bin_index in range(bins)
    )
    return (
        binned.groupBy("span")
        .agg(expr(f"posexplode(array({bin_counts_sql})) AS (bin, n_rows)"))
        .selectExpr(
            "bin",
            f"span.low + bin * double(span.width) / {bins} AS bin_start",
            f"span.low + (bin + 1) * double(span.width) / {bins} AS bin_end",
            "n_rows",
        )
    )


def filter_fleet(
    telemetry: DataFrame,
    lifetimes: DataFrame,
    priorities: Sequence[str] = DEFAULT_PRIORITIES,
    cycle_range: tuple[int, int] = DEFAULT_CYCLE_RANGE,
) -> DataFrame:
    """Filter readings by cycle range and engine priority. Priority is based on the engine's full history."""
    readings = select_usable_readings(telemetry).filter(
        col("cycle").between(*cycle_range)
    )
    filtered = _with_service_priority(label_in_service(readings, lifetimes)).filter(
        col("lean_priority").isin(*priorities)
    )
    return filtered.select(*READING_KEYS, "rul", "lean_priority")


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest ``predicted_rul`` logged for each engine and cycle, or null if that call failed."""
    latest_prediction = max_by(finite_or_null("predicted_rul"), "forecast_id").alias(
        "predicted_rul"
    )
    return (
        forecast_log.filter(IS_USABLE)
        .groupBy("engine_id", "cycle")
        .agg(latest_prediction)
    )


def build_drilldown_cards(summary: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each engine's summary to the prediction for its last cycle, falling back to its mean RUL.

    ``predictions`` must have at most one row per engine and cycle. A prediction of zero does not trigger the fallback.
    """
    cycle_predictions = predictions.selectExpr(
        "engine_id", "cycle AS total_cycles", "predicted_rul"
    )
    return summary.join(
        cycle_predictions, ["engine_id", "total_cycles"], "left"
    ).selectExpr(
        "engine_id",
        "total_cycles",
        "mean_rul",
        "lean_priority",
        *_DISPLAY_RUL_EXPRS,
    )


def build_live_cards(summary: DataFrame, latest_predictions: DataFrame) -> DataFrame:
    """Join each engine's summary to its latest smoothed pressure and prediction, falling back to its mean RUL.

    ``latest_predictions`` must have one row per engine with the model features and ``predicted_rul``.
    """
    return summary.join(latest_predictions, "engine_id").selectExpr(
        "engine_id",
        "total_cycles",
        "final_rul",
        "mean_rul",
        "lean_priority",
        "sensor_4_rolling_mean",
        *_DISPLAY_RUL_EXPRS,
    )


def engine_rul_trend(
    telemetry: DataFrame, summary: DataFrame, engine_id: int | None = None
) -> DataFrame:
    """Return one engine's numbered RUL curve with its summary. Defaults to the lowest labelled engine ID."""
    candidates = (
        summary if engine_id is None else summary.filter(col("engine_id") == engine_id)
    )
    selected_rows = candidates.orderBy("engine_id").take(1)
    # Filter on a literal ID so that the scan can skip other engines' files.
    readings = select_usable_readings(telemetry).filter(
        col("engine_id").isin([row.engine_id for row in selected_rows])
    )
    engine_summary = create_small_dataframe(
        summary.sparkSession, selected_rows, summary.schema.toDDL()
    )
    return (
        number_rows(readings, SERIES_ORDER, "point_no")
        .join(broadcast(engine_summary), "engine_id")
        .selectExpr(
            "reading_id",
            "engine_id",
            "point_no",
            "cycle",
            "final_rul + total_cycles - cycle AS rul",
            "mean_rul",
            "total_cycles",
            "lean_priority",
        )
    )


def get_latest_readings(telemetry: DataFrame) -> DataFrame:
    """Return each engine's reading with the highest cycle, breaking ties by the most recently loaded."""
    readings = telemetry.filter(IS_USABLE).select(*READING_KEYS, *CHANNELS)
    return get_last_rows_per_key(readings, SERIES_ORDER, 1).select(
        "engine_id", "reading_id", "cycle", *finite_columns(CHANNELS)
    )


def list_engines(telemetry: DataFrame) -> DataFrame:
    """List the engines that have usable readings, numbered in ascending ID order."""
    engines = telemetry.filter(IS_USABLE).select("engine_id").distinct()
    return number_rows(engines, ["engine_id"], "list_position")


def _with_service_priority(lifetimes: DataFrame) -> DataFrame:
    with_mean_rul = lifetimes.withColumn("mean_rul", expr("final_rul + mean_countdown"))
    return with_mean_rul.withColumn(
        "lean_priority", SERVICE_PRIORITY.name_of("mean_rul")
    )


def _to_decimal_sql(col_name: str) -> str:
    """Return SQL that casts a bigint to decimal, to avoid overflow and precision loss in bin arithmetic."""
    return f"cast({col_name} AS decimal(19, 0))"
