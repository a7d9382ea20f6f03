"""Maintenance reports for run-to-failure engines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from wearline.functions.bands import HEALTH_STATUS, MAINTENANCE_PRIORITY
from wearline.functions.savings import DEFAULT_SAVINGS, SavingsPlan
from wearline.functions.values import finite_or_null
from wearline.operators.labels import (
    IS_USABLE,
    compute_engine_lifetimes,
    select_usable_readings,
)
from wearline.operators.skew import join_engine_summary
from wearline.schema import READING_KEYS, TREND_SENSORS

# Only engines with more cycles than this are profiled.
PROFILE_CYCLE_THRESHOLD = 50
# Mean RUL thresholds below which an engine is high-risk or appears in the degradation trends, respectively.
HIGH_RISK_MEAN_RUL = 50
TREND_MEAN_RUL = 80

IS_SHORT_LIVED = f"mean_countdown < {TREND_MEAN_RUL}"


def build_wear_profiles(telemetry: DataFrame) -> DataFrame:
    """Extend ``compute_engine_lifetimes`` with the first cycle and the risk report's mean temperature and pressure."""
    return compute_engine_lifetimes(
        telemetry,
        F.min("cycle").alias("min_cycle"),
        avg(finite_or_null("sensor_2")).alias("avg_degradation_temp"),
        avg(finite_or_null("sensor_4")).alias("avg_pressure"),
    )


def fleet_risk(profiles: DataFrame) -> DataFrame:
    """Assign a maintenance priority to each profiled engine from :func:`build_wear_profiles`."""
    return _get_profiled_engines(profiles).select(
        "engine_id",
        "avg_degradation_temp",
        "avg_pressure",
        col("max_cycle").alias("total_cycles"),
        col("mean_countdown").alias("mean_rul"),
        # Every engine has a reading at its failure cycle, so the minimum RUL is always 0.
        expr("0L AS min_rul"),
        col("n_rows").alias("op_cycles"),
        MAINTENANCE_PRIORITY.name_of("mean_countdown").alias("lean_priority"),
        "priority_rank",
    )


def sort_by_urgency(fleet_risk: DataFrame) -> DataFrame:
    return fleet_risk.orderBy("mean_rul", "engine_id")


def count_engines_by_priority(lifetimes: DataFrame) -> DataFrame:
    """Count profiled engines by maintenance priority, including priorities with no engines."""
    row_exprs = [
        f"({rank}, '{name}', count_if(priority_rank = {rank}))"
        for rank, name in MAINTENANCE_PRIORITY.ranked()
    ]
    return _get_profiled_engines(lifetimes).selectExpr(
        f"inline(array({', '.join(row_exprs)})) AS (priority_rank, lean_priority, engines)"
    )


def compute_degradation_trends(
    telemetry: DataFrame, lifetimes: DataFrame | None = None
) -> DataFrame:
    """Return every reading of the short-lived engines, with four wear sensors and a health status."""
    lifetimes = compute_engine_lifetimes(telemetry) if lifetimes is None else lifetimes
    summary = lifetimes.select("engine_id", "max_cycle", "n_rows", "mean_countdown")
    return (
        join_engine_summary(
            select_usable_readings(telemetry, TREND_SENSORS),
            summary,
            "reading_id",
            only=IS_SHORT_LIVED,
        )
        .filter(IS_SHORT_LIVED)
        .selectExpr(*READING_KEYS, *TREND_SENSORS, "max_cycle - cycle AS rul")
        .withColumnsRenamed(TREND_SENSORS)
        .withColumn("health_status", HEALTH_STATUS.name_of("rul"))
    )


def compute_fleet_roi(
    lifetimes: DataFrame, savings: SavingsPlan = DEFAULT_SAVINGS
) -> DataFrame:
    """Return one row summarizing the high-risk engines and the annual savings from servicing them in time."""
    return lifetimes.filter(f"mean_countdown < {HIGH_RISK_MEAN_RUL}").agg(
        count("*").alias("high_risk_engines"),
        avg("mean_countdown").alias("avg_rul"),
        F.min("mean_countdown").alias("worst_rul"),
        *savings.projection(count("*")),
    )


def summarize_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per delivery with its usable and ignored row counts, engine count and cycle range."""

    def summarize_delivery(source: str, telemetry: DataFrame) -> DataFrame:
        keys = telemetry.selectExpr(
            *(
                f"if({IS_USABLE}, {key}, null) AS {key}"
                for key in ("engine_id", "cycle")
            )
        )
        return keys.select(
            lit(source).alias("source"),
            expr("count(cycle) AS n_rows"),
            expr("count_if(cycle IS NULL) AS rows_ignored"),
            expr("count(DISTINCT engine_id) AS engines"),
            expr("min(cycle) AS min_cycle"),
            expr("max(cycle) AS max_cycle"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_delivery(*delivery) for delivery in deliveries.items()),
    )


def _get_profiled_engines(lifetimes: DataFrame) -> DataFrame:
    eligible_engines = lifetimes.filter(f"max_cycle > {PROFILE_CYCLE_THRESHOLD}")
    return eligible_engines.withColumn(
        "priority_rank", MAINTENANCE_PRIORITY.rank_of("mean_countdown")
    )
