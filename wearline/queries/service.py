"""Remaining useful life (RUL) labels and dashboard queries for in-service engines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import audits, dashboard, labels
from wearline.plans.dashboard import labelled_readings, report_unlabelled
from wearline.queries.definitions import (
    IN_SERVICE_CTE,
    EVALUATED_FORECASTS_CTE,
    LABELS_CTE,
    SERVICE_PRIORITY_CASE,
    usable_readings_sql,
)
from wearline.queries.inputs import (
    read_labels,
    read_service_fleet,
    read_service_summary,
)
from wearline.sources.files import write_parquet
from wearline.sources.tables import read_table
from wearline.workspace import materialize, generate_shared_path


def read_final_rul(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the label file, which has no key column, and write each engine's RUL at its last cycle as Parquet."""
    job_dir = output_dir or generate_shared_path(spark, "labels")
    return write_parquet(read_labels(spark, data_dir), job_dir, "final_rul")


READ_FINAL_RUL_SQL = f"WITH {LABELS_CTE} SELECT * FROM labels"


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find engines with missing or invalid labels, and label lines with no matching engine."""
    return audits.audit_label_coverage(
        read_table(spark, data_dir, "test_telemetry"), read_labels(spark, data_dir)
    )


LABEL_COVERAGE_AUDIT_SQL = f"""
WITH {LABELS_CTE}, engines AS (SELECT engine_id, count(*) AS n_rows FROM {usable_readings_sql("test_telemetry")} GROUP BY ALL)
SELECT engine_id, 'no_line' AS problem, n_rows FROM engines ANTI JOIN labels USING (engine_id)
UNION ALL SELECT engine_id, 'unreadable', n_rows FROM engines JOIN labels USING (engine_id) WHERE status <> 'ok'
UNION ALL SELECT engine_id, 'no_telemetry', 0 FROM labels ANTI JOIN engines USING (engine_id)
"""


def label_truncated_rul(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the readings of labelled engines with their RUL, and report those without a label."""
    job_dir = output_dir or generate_shared_path(spark, "labels")
    readings, lifetimes = read_service_fleet(spark, data_dir)
    lifetimes = materialize(lifetimes, "lives")
    report_unlabelled(lifetimes, job_dir)
    return labelled_readings(readings, lifetimes)


LABEL_TRUNCATED_RUL_SQL = f"WITH {IN_SERVICE_CTE} SELECT * FROM in_service"


def label_truncated_rul_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reversed RUL labels shown by legacy dashboards alongside the correct labels."""
    readings = labels.select_usable_readings(
        read_table(spark, data_dir, "test_telemetry")
    )
    return labels.reconcile_published_rul(readings, read_labels(spark, data_dir))


LABEL_TRUNCATED_RUL_AS_PUBLISHED_SQL = f"""
WITH {IN_SERVICE_CTE}, reversed AS (SELECT *, final_rul + cycle - max_cycle AS published_rul FROM in_service)
SELECT reading_id, engine_id, cycle, published_rul, rul, {SERVICE_PRIORITY_CASE} AS published_priority
FROM (SELECT *, avg(published_rul) OVER (PARTITION BY engine_id) AS mean_rul FROM reversed)
"""


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean RUL, total cycles and priority of each labelled engine."""
    return read_service_summary(spark, data_dir).select(
        "engine_id", "mean_rul", "total_cycles", "lean_priority"
    )


FLEET_SUMMARY_SQL = f"WITH {IN_SERVICE_CTE} SELECT * FROM service_summary"


def dashboard_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected savings from maintaining high-risk in-service engines, with the cost assumptions."""
    return dashboard.compute_service_roi(read_service_summary(spark, data_dir))


DASHBOARD_ROI_SQL = f"""
WITH {IN_SERVICE_CTE}
SELECT count(*) AS total_engines, count(*) FILTER (mean_rul <= 30) AS high_risk_engines,
       high_risk_engines * 25000::DOUBLE AS projected_savings, 100000::BIGINT AS baseline_cost_per_engine,
       0.25::DOUBLE AS savings_percentage
FROM service_summary
"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: fleet size, high-risk engine count, savings and forecast accuracy."""
    summary = materialize(read_service_summary(spark, data_dir), "summary")
    return dashboard.compute_dashboard_kpis(
        summary, read_table(spark, data_dir, "forecast_log")
    )


DASHBOARD_KPIS_SQL = f"""
WITH {IN_SERVICE_CTE}, {EVALUATED_FORECASTS_CTE},
errors AS (
    SELECT failure_cycle - cycle AS rul, predicted_rul - rul AS error
    FROM forecasts JOIN (SELECT DISTINCT engine_id, rul + cycle AS failure_cycle FROM in_service) USING (engine_id)
    WHERE cycle NOTNULL AND predicted_rul NOTNULL)
SELECT (SELECT count(*) FROM service_summary) AS total_engines,
       (SELECT count(*) FROM service_summary WHERE mean_rul <= 30) AS high_risk_engines,
       (SELECT count(*) * 25000::DOUBLE FROM service_summary WHERE mean_rul <= 30) AS projected_savings,
       (SELECT count(*) * 25000 / 1000000 FROM service_summary WHERE mean_rul <= 30) AS savings_millions,
       count(*) AS n_forecasts, sqrt(avg(error * error)) AS model_rmse,
       CASE WHEN min(rul) < max(rul) THEN 1 - avg(error * error) / var_pop(rul) END AS model_r2
FROM errors
"""


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of engine ID bins by priority, weighted by mean RUL."""
    return dashboard.risk_heatmap(read_service_summary(spark, data_dir))


RISK_HEATMAP_SQL = f"""
WITH {IN_SERVICE_CTE}
SELECT (20 * (engine_id - low) // (high - low + 1))::INTEGER AS engine_bin, lean_priority,
       count(*) AS engines, sum(mean_rul) AS sum_mean_rul
FROM (SELECT *, min(engine_id::HUGEINT) OVER () AS low, max(engine_id::HUGEINT) OVER () AS high
      FROM service_summary WHERE lean_priority NOTNULL)
GROUP BY ALL
"""


def rul_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled readings in 50 equal-width RUL bins."""
    return dashboard.rul_histogram(
        labelled_readings(*read_service_fleet(spark, data_dir))
    )


RUL_HISTOGRAM_SQL = f"""
WITH {IN_SERVICE_CTE},
binned AS (
    SELECT CASE WHEN width = 0 THEN 0 ELSE least(50 * (rul - low) // width, 49) END AS bin
    FROM (SELECT rul, min(rul::HUGEINT) OVER () AS low, max(rul) OVER () - low AS width FROM in_service)),
bins AS (
    SELECT unnest(range(50))::INTEGER AS bin, low, width
    FROM (SELECT min(rul) AS low, (max(rul) - min(rul))::DOUBLE AS width FROM in_service HAVING count(*) > 0))
SELECT bin, low + bin * width / 50 AS bin_start, low + (bin + 1) * width / 50 AS bin_end,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n_rows
FROM bins
"""


def filter_fleet(
    spark: SparkSession,
    data_dir: str,
    priorities: Sequence[str] = dashboard.DEFAULT_PRIORITIES,
    cycle_range: tuple[int, int] = dashboard.DEFAULT_CYCLE_RANGE,
) -> DataFrame:
    """Return the readings that match the dashboard's priority and cycle filters."""
    return dashboard.filter_fleet(
        *read_service_fleet(spark, data_dir), priorities, cycle_range
    )


FILTER_FLEET_SQL = f"""
WITH {IN_SERVICE_CTE}
SELECT reading_id, engine_id, cycle, rul, lean_priority FROM in_service JOIN service_summary USING (engine_id)
WHERE lean_priority IN ('High Risk', 'Medium') AND cycle BETWEEN 0 AND 300
"""


def engine_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each engine's drill-down card with the forecast logged for its last cycle, falling back to mean RUL."""
    forecasts = dashboard.get_latest_forecasts(
        read_table(spark, data_dir, "forecast_log")
    )
    return dashboard.build_drilldown_cards(
        read_service_summary(spark, data_dir), forecasts
    )


ENGINE_DRILLDOWN_SQL = f"""
WITH {IN_SERVICE_CTE}, {EVALUATED_FORECASTS_CTE},
newest AS (
    SELECT engine_id, cycle AS total_cycles, predicted_rul FROM forecasts
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY engine_id, cycle))
SELECT engine_id, total_cycles, mean_rul, lean_priority, coalesce(predicted_rul, mean_rul) AS shown_rul,
       predicted_rul ISNULL AS used_fallback
FROM service_summary LEFT JOIN newest USING (engine_id, total_cycles)
"""


def engine_rul_trend(
    spark: SparkSession, data_dir: str, engine_id: int | None = None
) -> DataFrame:
    """Return the RUL trend and summary for ``engine_id``, defaulting to the labelled engine with the lowest ID."""
    readings, lifetimes = read_service_fleet(spark, data_dir)
    return dashboard.engine_rul_trend(
        readings, dashboard.summarize_fleet(lifetimes), engine_id
    )


ENGINE_RUL_TREND_SQL = f"""
WITH {IN_SERVICE_CTE}
SELECT reading_id, engine_id, row_number() OVER (ORDER BY cycle, reading_id) AS point_no, cycle, rul,
       mean_rul, total_cycles, lean_priority
FROM in_service JOIN service_summary USING (engine_id)
WHERE engine_id = (SELECT min(engine_id) FROM in_service)
"""


def latest_per_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each in-service engine."""
    return dashboard.get_latest_readings(read_table(spark, data_dir, "test_telemetry"))


LATEST_PER_ENGINE_SQL = f"""
SELECT engine_id, * EXCLUDE (engine_id) FROM {usable_readings_sql("test_telemetry")}
QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY cycle DESC, reading_id DESC) = 1
"""


def engine_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the in-service engine IDs in ascending order for the engine selector."""
    return dashboard.list_engines(read_table(spark, data_dir, "test_telemetry"))


ENGINE_LIST_SQL = f"""
SELECT engine_id, row_number() OVER (ORDER BY engine_id) AS list_position
FROM (SELECT DISTINCT engine_id FROM {usable_readings_sql("test_telemetry")})
"""
