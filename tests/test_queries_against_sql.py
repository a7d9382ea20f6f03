"""Check that every query with reference SQL returns the same result as that SQL."""

import pytest

from tests.samples import make_edge_case_tables, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    run_concurrently,
    get_shared_data_dir,
)
from wearline.queries import features, fleet, forecasts, requests, service, streams

REFERENCE_SQL = {
    fleet.label_rul: fleet.LABEL_RUL_SQL,
    fleet.fleet_risk: fleet.FLEET_RISK_SQL,
    fleet.priority_counts: fleet.PRIORITY_COUNTS_SQL,
    fleet.degradation_trends: fleet.DEGRADATION_TRENDS_SQL,
    fleet.fleet_roi: fleet.FLEET_ROI_SQL,
    fleet.load_summary: fleet.LOAD_SUMMARY_SQL,
    fleet.merge_telemetry_updates: fleet.MERGE_TELEMETRY_UPDATES_SQL,
    fleet.refresh_after_delivery: fleet.REFRESH_AFTER_DELIVERY_SQL,
    fleet.adhoc_sql_report: fleet.ADHOC_SQL_REPORT_SQL,
    fleet.rejected_telemetry_lines: fleet.REJECTED_TELEMETRY_LINES_SQL,
    fleet.cycle_continuity_audit: fleet.CYCLE_CONTINUITY_AUDIT_SQL,
    service.read_final_rul: service.READ_FINAL_RUL_SQL,
    service.label_coverage_audit: service.LABEL_COVERAGE_AUDIT_SQL,
    service.label_truncated_rul: service.LABEL_TRUNCATED_RUL_SQL,
    service.label_truncated_rul_as_published: service.LABEL_TRUNCATED_RUL_AS_PUBLISHED_SQL,
    service.fleet_summary: service.FLEET_SUMMARY_SQL,
    service.dashboard_kpis: service.DASHBOARD_KPIS_SQL,
    service.risk_heatmap: service.RISK_HEATMAP_SQL,
    service.rul_histogram: service.RUL_HISTOGRAM_SQL,
    service.filter_fleet: service.FILTER_FLEET_SQL,
    service.engine_drilldown: service.ENGINE_DRILLDOWN_SQL,
    service.engine_rul_trend: service.ENGINE_RUL_TREND_SQL,
    service.latest_per_engine: service.LATEST_PER_ENGINE_SQL,
    service.engine_list: service.ENGINE_LIST_SQL,
    service.dashboard_roi: service.DASHBOARD_ROI_SQL,
    features.ml_features: features.ML_FEATURES_SQL,
    features.feature_file_summary: features.FEATURE_FILE_SUMMARY_SQL,
    features.fill_means: features.FILL_MEANS_SQL,
    features.scaler_statistics: features.SCALER_STATISTICS_SQL,
    features.standardize_service_features: features.STANDARDIZE_SERVICE_FEATURES_SQL,
    features.sensor_profile: features.SENSOR_PROFILE_SQL,
    features.sensor_rul_correlation: features.SENSOR_RUL_CORRELATION_SQL,
    features.feature_drift: features.FEATURE_DRIFT_SQL,
    features.degradation_profile: features.DEGRADATION_PROFILE_SQL,
    forecasts.forecast_errors: forecasts.FORECAST_ERRORS_SQL,
    forecasts.regression_metrics: forecasts.REGRESSION_METRICS_SQL,
    forecasts.maintenance_metrics: forecasts.MAINTENANCE_METRICS_SQL,
    forecasts.risk_level_counts: forecasts.RISK_LEVEL_COUNTS_SQL,
    forecasts.risk_confusion: forecasts.RISK_CONFUSION_SQL,
    forecasts.alert_lead_time: forecasts.ALERT_LEAD_TIME_SQL,
    forecasts.flag_threshold_sweep: forecasts.FLAG_THRESHOLD_SWEEP_SQL,
    forecasts.maintenance_worklist: forecasts.MAINTENANCE_WORKLIST_SQL,
    requests.validate_fleet_requests: requests.VALIDATE_FLEET_REQUESTS_SQL,
    requests.fleet_requests_to_rows: requests.FLEET_REQUESTS_TO_ROWS_SQL,
    requests.vector_requests_to_rows: requests.VECTOR_REQUESTS_TO_ROWS_SQL,
    requests.fallback_predictions: requests.FALLBACK_PREDICTIONS_SQL,
    requests.request_feature_coverage: requests.REQUEST_FEATURE_COVERAGE_SQL,
    streams.stream_ingest_lines: streams.STREAM_INGEST_LINES_SQL,
    streams.stream_fleet_risk: streams.STREAM_FLEET_RISK_SQL,
    streams.stream_latest_per_engine: streams.STREAM_LATEST_PER_ENGINE_SQL,
    streams.stream_rolling_features: streams.STREAM_ROLLING_FEATURES_SQL,
    streams.stream_daily_risk_counts: streams.STREAM_DAILY_RISK_COUNTS_SQL,
    streams.stream_risk_escalations: streams.STREAM_RISK_ESCALATIONS_SQL,
}

# Each scenario is (input tables, Spark session config). None selects the shared tables.
SCENARIOS = {
    "shared tables": (None, {}),
    "edge cases": (
        make_edge_case_tables(),
        LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Pacific/Auckland"},
    ),
    "empty tables": ({}, {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark, tmp_path_factory):
    tables, spark_conf = SCENARIOS[request.param]
    data_dir = (
        get_shared_data_dir("sf0.01")
        if tables is None
        else write_tables(tmp_path_factory.mktemp("tables"), tables)
    )

    def compare_with_sql(query) -> None:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        assert_matches_sql(query(session, data_dir), data_dir, REFERENCE_SQL[query])

    return run_concurrently(compare_with_sql, REFERENCE_SQL)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
