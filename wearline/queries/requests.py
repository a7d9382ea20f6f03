"""Validate, flatten and build scoring requests. These queries do not require a model."""

from pyspark.sql import DataFrame, SparkSession

from wearline.models.scoring import build_fallback_responses
from wearline.plans import serving
from wearline.queries.definitions import VALID_BODIES_CTE, render_for_each
from wearline.schema import MODEL_FEATURES, VECTOR_FEATURES
from wearline.sources import requests
from wearline.sources.tables import read_table
from wearline.workspace import generate_shared_path


def validate_fleet_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation status of every JSON request and quarantine rejected requests with their bodies."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    parsed = serving.ingest_fleet_requests(
        read_table(spark, data_dir, "fleet_requests"), job_dir
    )
    return requests.get_request_statuses(parsed)


VALIDATE_FLEET_REQUESTS_SQL = f"""
WITH {VALID_BODIES_CTE}
SELECT request_id, CASE WHEN json_array_length(engines) = 0 THEN 'empty' ELSE 'ok' END AS status,
       json_array_length(engines)::INTEGER AS n_entries, deliveries
FROM valid_bodies
UNION ALL SELECT request_id, 'rejected', NULL, deliveries FROM bodies ANTI JOIN valid_bodies USING (request_id)
"""


def fleet_requests_to_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode valid requests into one row of model features per entry and quarantine rejected requests."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    parsed = serving.ingest_fleet_requests(
        read_table(spark, data_dir, "fleet_requests"), job_dir
    )
    return requests.with_defaults(requests.explode_request_entries(parsed)).drop(
        "n_defaulted"
    )


FLEET_REQUESTS_TO_ROWS_SQL = f"""
WITH {VALID_BODIES_CTE}
SELECT request_id, entry_no, (entry ->> '$.engine_id')::BIGINT AS engine_id, (entry ->> '$.cycle')::BIGINT AS cycle,
       {render_for_each("coalesce((entry ->> '$.sensors.{name}')::DOUBLE, 0) AS {name}", MODEL_FEATURES)}
FROM entries
"""


def request_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each sensor name is sent and how often each model feature silently defaults to zero."""
    return requests.compute_feature_coverage(
        requests.deduplicate_requests(read_table(spark, data_dir, "fleet_requests"))
    )


_DEFAULTED_COUNT_TEMPLATE = """SELECT '{name}' AS sensor_name, count(*) FILTER ((entry ->> '$.sensors.{name}') ISNULL) AS n_defaulted
                FROM entries"""
REQUEST_FEATURE_COVERAGE_SQL = f"""
WITH {VALID_BODIES_CTE},
sent AS (
    SELECT sensor_name, count(*) AS n_sent
    FROM (SELECT unnest(list_distinct(json_keys(entry, '$.sensors'))) AS sensor_name FROM entries) GROUP BY ALL),
defaulted AS ({render_for_each(_DEFAULTED_COUNT_TEMPLATE, MODEL_FEATURES, " UNION ALL ")})
SELECT sensor_name, n_defaulted NOTNULL AS is_model_feature, coalesce(n_sent, 0) AS n_sent, n_defaulted
FROM sent FULL JOIN defaulted USING (sensor_name)
"""


def vector_requests_to_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand each valid vector request into 22 named feature columns and quarantine malformed requests."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    raw_requests = read_table(spark, data_dir, "vector_requests")
    validated = serving.ingest_vector_requests(raw_requests, job_dir)
    return requests.expand_vector_columns(validated.filter("problem IS NULL")).drop(
        "problem"
    )


VECTOR_REQUESTS_TO_ROWS_SQL = f"""
SELECT DISTINCT request_id, unit_number, {render_for_each("features[{number}] AS {name}", VECTOR_FEATURES)}
FROM vector_requests
WHERE unit_number NOTNULL AND len(features) = 22 AND len(list_filter(features, lambda value: isfinite(value))) = 22
"""


def fallback_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vector requests with the fallback rule used when no model is available."""
    responses = build_fallback_responses(read_table(spark, data_dir, "vector_requests"))
    return responses.filter("accepted").drop("accepted").distinct()


FALLBACK_PREDICTIONS_SQL = """
SELECT DISTINCT request_id, unit_number, greatest(100 - unit_number::DOUBLE, 0) AS predicted_rul
FROM vector_requests WHERE unit_number NOTNULL AND features NOTNULL
"""


def build_scoring_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build scoring requests from each in-service engine's latest reading and write them as JSON Lines."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    return serving.write_scoring_requests(
        read_table(spark, data_dir, "test_telemetry"), job_dir
    )
