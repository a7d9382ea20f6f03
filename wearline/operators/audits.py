"""Data-quality checks on the source telemetry and labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lag

from wearline.operators.labels import compute_engine_lifetimes, select_usable_readings
from wearline.operators.series import HotEngines, with_running_max, with_trailing_window


def cycle_continuity(telemetry: DataFrame) -> DataFrame:
    """Report duplicate and missing cycles, the longest gap and out-of-order rows for each engine."""
    readings = select_usable_readings(telemetry)
    hot_engines = HotEngines.of(readings)
    if not hot_engines:
        return _compute_cycle_continuity(readings, hot_engines)
    # Process hot engines separately so that the rest can reuse one partitioning for every step.
    non_hot_stats = _compute_cycle_continuity(
        readings.filter(~hot_engines.includes()), HotEngines()
    )
    return non_hot_stats.union(
        _compute_cycle_continuity(readings.filter(hot_engines.includes()), hot_engines)
    )


def audit_label_coverage(telemetry: DataFrame, labels: DataFrame) -> DataFrame:
    """Find engines with a missing or unreadable label line, and label lines with no telemetry."""
    problem_sql = """CASE WHEN n_rows IS NULL THEN 'no_telemetry'
                      WHEN status IS NULL THEN 'no_line'
                      WHEN status <> 'ok' THEN 'unreadable' END"""
    return (
        compute_engine_lifetimes(telemetry)
        .join(labels, "engine_id", "full")
        .selectExpr(
            "engine_id", f"{problem_sql} AS problem", "coalesce(n_rows, 0) AS n_rows"
        )
        .filter("problem IS NOT NULL")
    )


def _compute_cycle_continuity(
    readings: DataFrame, hot_engines: HotEngines
) -> DataFrame:
    cycle_counts = (
        with_running_max(
            readings, ["reading_id"], "cycle", "highest_so_far", hot_engines
        )
        .groupBy("engine_id", "cycle")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(cycle < highest_so_far) AS late_rows"),
        )
    )
    if hot_engines:
        # Recheck for skew: an engine with many readings usually has few distinct cycles, but not always.
        hot_engines = HotEngines.of(readings.select("engine_id", "cycle").distinct())
    lagged = with_trailing_window(
        cycle_counts,
        ["cycle"],
        1,
        lambda window: {"previous": lag("cycle").over(window)},
        hot_engines,
    )
    return (
        lagged.withColumn("gap", expr("coalesce(cycle - previous - 1, 0)"))
        .groupBy("engine_id")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("min(cycle) AS first_cycle"),
            expr("max(cycle) AS last_cycle"),
            expr("sum(n_rows) - count(*) AS repeated_rows"),
            expr("sum(gap) AS missing_cycles"),
            expr("max(gap) AS longest_gap"),
            expr("sum(late_rows) AS late_rows"),
        )
    )
