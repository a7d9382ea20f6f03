"""Queries on the run-to-failure fleet: labels, reports and the stored telemetry table."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import audits, fleet, labels
from wearline.plans import delivery, ingest, telemetry
from wearline.queries.definitions import (
    HEALTH_STATUS_CASE,
    LABELLED_CTE,
    line_validation_sql,
    render_for_each,
    usable_readings_sql,
    rolling_features_sql,
)
from wearline.sources.tables import read_table
from wearline.sources.text import parse_telemetry_lines, get_rejected_lines
from wearline.workspace import generate_shared_path

SOURCE_TABLES = ("train_telemetry", "test_telemetry", "telemetry_updates")


def label_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run-to-failure reading with its engine's remaining useful life (RUL) in cycles."""
    return labels.label_rul(
        labels.select_usable_readings(read_table(spark, data_dir, "train_telemetry"))
    )


LABEL_RUL_SQL = f"WITH {LABELLED_CTE} SELECT reading_id, engine_id, cycle, max_cycle, rul FROM labelled"


def fleet_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each engine's wear profile and maintenance priority as CSV, most urgent first."""
    target_dir = output_dir or generate_shared_path(spark, "reports")
    profiles = fleet.build_wear_profiles(read_table(spark, data_dir, "train_telemetry"))
    return ingest.write_fleet_risk(profiles, target_dir)


FLEET_RISK_SQL = f"""
WITH {LABELLED_CTE}
SELECT engine_id, avg(sensor_2) AS avg_degradation_temp, avg(sensor_4) AS avg_pressure,
       max(cycle) AS total_cycles, avg(rul) AS mean_rul, min(rul) AS min_rul, count(*) AS op_cycles,
       CASE WHEN mean_rul < 50 THEN 'High Risk - Schedule MRO' WHEN mean_rul < 100 THEN 'Medium - Monitor'
            ELSE 'Low - Extend Interval' END AS lean_priority,
       1 + (mean_rul >= 50)::INTEGER + (mean_rul >= 100)::INTEGER AS priority_rank
FROM labelled WHERE max_cycle > 50 GROUP BY engine_id
"""


def priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiled engines by maintenance priority."""
    return fleet.count_engines_by_priority(
        labels.compute_engine_lifetimes(read_table(spark, data_dir, "train_telemetry"))
    )


PRIORITY_COUNTS_SQL = f"""
SELECT priority_rank, bands.lean_priority, count(engine_id) AS engines
FROM (VALUES (1, 'High Risk - Schedule MRO'), (2, 'Medium - Monitor'), (3, 'Low - Extend Interval'))
     AS bands (priority_rank, lean_priority)
LEFT JOIN ({FLEET_RISK_SQL}) USING (priority_rank) GROUP BY ALL
"""


def degradation_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wear sensor readings of short-lived engines as CSV, sorted by engine and cycle."""
    target_dir = output_dir or generate_shared_path(spark, "reports")
    return ingest.write_degradation_trends(
        read_table(spark, data_dir, "train_telemetry"), target_dir
    )


DEGRADATION_TRENDS_SQL = f"""
WITH {LABELLED_CTE}
SELECT reading_id, engine_id, cycle, sensor_2 AS temp_degradation, sensor_4 AS pressure_degradation,
       sensor_7 AS pressure_ratio, sensor_11 AS fan_speed, rul, {HEALTH_STATUS_CASE} AS health_status
FROM labelled QUALIFY avg(rul) OVER (PARTITION BY engine_id) < 80
"""


def fleet_roi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the projected annual savings from preventive maintenance of high-risk engines as a single-row CSV."""
    target_dir = output_dir or generate_shared_path(spark, "reports")
    lifetimes = labels.compute_engine_lifetimes(
        read_table(spark, data_dir, "train_telemetry")
    )
    return ingest.write_fleet_roi(lifetimes, target_dir)


FLEET_ROI_SQL = f"""
WITH {LABELLED_CTE}, lives AS (SELECT avg(rul) AS mean_rul FROM labelled GROUP BY engine_id)
SELECT count(*) AS high_risk_engines, avg(mean_rul) AS avg_rul, min(mean_rul) AS worst_rul,
       count(*) * 25000::DOUBLE AS projected_savings, 100000::BIGINT AS baseline_cost_per_engine,
       0.25::DOUBLE AS savings_percentage
FROM lives WHERE mean_rul < 50
"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each telemetry delivery: usable and unusable row counts, engine count and cycle range."""
    return fleet.summarize_deliveries(
        {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    )


LOAD_SUMMARY_SQL = render_for_each(
    """SELECT '{name}' AS source, count(*) AS n_rows, (SELECT count(*) FROM {name}) - count(*) AS rows_ignored,
              count(DISTINCT engine_id) AS engines, min(cycle) AS min_cycle, max(cycle) AS max_cycle
       FROM {name} WHERE engine_id NOTNULL AND cycle NOTNULL""",
    SOURCE_TABLES,
    " UNION ALL ",
)


def cycle_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and late-arriving cycles for each engine."""
    return audits.cycle_continuity(read_table(spark, data_dir, "train_telemetry"))


CYCLE_CONTINUITY_AUDIT_SQL = f"""
SELECT engine_id, count(*) AS n_rows, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
       count(*) - count(DISTINCT cycle) AS repeated_rows,
       max(cycle) - min(cycle) + 1 - count(DISTINCT cycle) AS missing_cycles,
       greatest(max(step) - 1, 0) AS longest_gap, count(*) FILTER (cycle < highest) AS late_rows
FROM (SELECT *, cycle - lag(cycle) OVER (PARTITION BY engine_id ORDER BY cycle) AS step,
             max(cycle) OVER (PARTITION BY engine_id ORDER BY reading_id) AS highest
      FROM {usable_readings_sql("train_telemetry")})
GROUP BY engine_id
"""


def rejected_telemetry_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with their raw text and return the rejection reason for each."""
    target_dir = output_dir or generate_shared_path(spark, "load")
    rejected = get_rejected_lines(
        parse_telemetry_lines(read_table(spark, data_dir, "train_lines"))
    )
    quarantined = telemetry.quarantine(rejected, target_dir, "lines")
    return quarantined.select("line_id", "file_name", "n_fields", "reason", "bad_field")


REJECTED_TELEMETRY_LINES_SQL = f"""
WITH {line_validation_sql("train_lines")}
SELECT line_id, file_name, n_fields,
       CASE WHEN n_fields <> 26 THEN 'field_count' WHEN bad_field <= 2 THEN 'bad_key' ELSE 'bad_number' END AS reason,
       CASE WHEN n_fields = 26 THEN bad_field END AS bad_field
FROM checked_lines WHERE n_fields > 0 AND (n_fields <> 26 OR checked_lines.bad_field NOTNULL)
"""


def merge_telemetry_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the labelled table, upsert a delivery of corrected and new readings, and return the merged table."""
    target_dir = output_dir or generate_shared_path(spark, "telemetry")
    telemetry.store_telemetry(
        read_table(spark, data_dir, "train_telemetry"), target_dir
    )
    return telemetry.merge_updates(
        read_table(spark, data_dir, "telemetry_updates"), target_dir
    )


MERGE_TELEMETRY_UPDATES_SQL = f"""
WITH winners AS (
    SELECT * FROM {usable_readings_sql("telemetry_updates")}
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY engine_id, cycle)),
merged AS (
    SELECT 'stored' AS origin, * FROM {usable_readings_sql("train_telemetry")} ANTI JOIN winners USING (engine_id, cycle)
    UNION ALL SELECT 'update', * FROM winners)
SELECT *, max(cycle) OVER (PARTITION BY engine_id) AS max_cycle, max_cycle - cycle AS rul FROM merged
"""


def refresh_after_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the reports and feature file after a delivery, and return each engine's old and new priority."""
    target_dir = output_dir or generate_shared_path(spark, "telemetry")
    telemetry.store_telemetry(
        read_table(spark, data_dir, "train_telemetry"), target_dir
    )
    ingest.write_reports(telemetry.get_telemetry_table(spark, target_dir), target_dir)
    return delivery.refresh_after_delivery(
        read_table(spark, data_dir, "telemetry_updates"), target_dir
    )


_MAINTENANCE_PRIORITY_CASE = """CASE WHEN max(cycle) <= 50 THEN NULL WHEN avg(rul) < 50 THEN 'High Risk - Schedule MRO'
    WHEN avg(rul) < 100 THEN 'Medium - Monitor' ELSE 'Low - Extend Interval' END"""

REFRESH_AFTER_DELIVERY_SQL = f"""
WITH {LABELLED_CTE},
earlier AS (SELECT engine_id, {_MAINTENANCE_PRIORITY_CASE} AS old_priority FROM labelled GROUP BY engine_id),
delivered AS (SELECT engine_id, count(DISTINCT cycle) AS cycles FROM telemetry_updates GROUP BY engine_id)
SELECT engine_id, coalesce(cycles, 0) AS cycles_delivered, count(*) AS feature_rows, avg(rul) AS mean_rul,
       avg(sensor_4_rolling_mean) AS avg_smoothed_pressure, if(mean_rul < 80, count(*), 0) AS trend_rows,
       old_priority, {_MAINTENANCE_PRIORITY_CASE} AS new_priority
FROM {rolling_features_sql(f"({MERGE_TELEMETRY_UPDATES_SQL})")}
LEFT JOIN earlier USING (engine_id) LEFT JOIN delivered USING (engine_id)
GROUP BY engine_id, cycles, old_priority
"""

# Example ad hoc query: the rise in temperature and pressure between each engine's first and last 30 cycles.
WEAR_OVER_LIFE_QUERY = """
SELECT engine_id, max(max_cycle) AS life_cycles, count(*) AS readings,
       avg(CASE WHEN rul < 30 THEN sensor_2 END) - avg(CASE WHEN cycle <= 30 THEN sensor_2 END) AS temperature_rise,
       avg(CASE WHEN rul < 30 THEN sensor_4 END) - avg(CASE WHEN cycle <= 30 THEN sensor_4 END) AS pressure_rise
FROM engine_telemetry
GROUP BY engine_id
ORDER BY life_cycles, engine_id
"""


def adhoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    query: str = WEAR_OVER_LIFE_QUERY,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the labelled table, run an ad hoc SQL query against it and write the result as a CSV report."""
    target_dir = output_dir or generate_shared_path(spark, "telemetry")
    telemetry.store_telemetry(
        read_table(spark, data_dir, "train_telemetry"), target_dir
    )
    return telemetry.run_sql_report(spark, query, target_dir, "adhoc")


ADHOC_SQL_REPORT_SQL = f"WITH {LABELLED_CTE}, engine_telemetry AS (SELECT * FROM labelled) {WEAR_OVER_LIFE_QUERY}"
