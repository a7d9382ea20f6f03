"""Parsing and validation of scoring requests: multi-engine JSON bodies and positional feature vectors.

A body looks like ``{"engines": [{"engine_id": 12, "cycle": 80, "sensors": {"sensor_2": 587.4}}]}``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    struct,
    to_json,
    transform,
    when,
)

from wearline.functions.strict_json import (
    mark_strings,
    rebuild_json,
    parse_member_strict,
)
from wearline.functions.values import is_finite_sql
from wearline.schema import MODEL_FEATURES, VECTOR_FEATURES, double_columns_ddl

ENTRY_KEYS = ("request_id", "entry_no", "engine_id", "cycle")

# Fill value for features that a request omits.
DEFAULT_FEATURE_VALUE = 0.0

_RAW_ENTRIES_SCHEMA = "array<struct<engine_id string, cycle string, sensors string>>"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and count their ``deliveries``. Partial aggregation merges duplicates before the shuffle."""
    return requests.groupBy(*requests.columns).agg(count("*").alias("deliveries"))


def parse_bodies(
    requests: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add ``entries``, the parsed array of engines, or null if any part of the body violates the request schema.

    The raw ``body`` is kept only for rejected requests.
    """
    entries_schema = f"array<struct<engine_id bigint, cycle bigint, sensors struct<{double_columns_ddl(features)}>>>"
    body = col("body")
    # The fallback parse runs only for the few bodies that fail the first. In a rebuilt body, "Infinity" can
    # only represent a number that overflows a double.
    parsed_entries = coalesce(
        parse_member_strict(body, "engines", entries_schema),
        parse_member_strict(
            _deduplicate_json_keys(body, features),
            "engines",
            entries_schema,
            allow_infinity=True,
        ),
    )
    has_required_fields = "forall(_typed, e -> e.engine_id IS NOT NULL AND e.cycle IS NOT NULL AND e.sensors IS NOT NULL)"
    return (
        requests.withColumn("_typed", parsed_entries)
        .withColumn("entries", expr(f"if({has_required_fields}, _typed, null)"))
        .withColumn("body", expr("if(entries IS NULL, body, null)"))
        .drop("_typed")
    )


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("entries IS NULL").drop("entries")


def get_request_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return each request's ``status`` ('ok', 'empty' or 'rejected') and entry count."""
    return parsed_df.selectExpr(
        "request_id",
        "CASE WHEN entries IS NULL THEN 'rejected' WHEN size(entries) = 0 THEN 'empty' ELSE 'ok' END AS status",
        "array_size(entries) AS n_entries",
        "deliveries",
    )


def explode_request_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode valid requests into one row per entry, with a column per feature (null if omitted)."""
    exploded_df = parsed_df.selectExpr(
        "request_id", "posexplode(entries) AS (place, entry)"
    )
    return exploded_df.selectExpr(
        "request_id",
        "place + 1 AS entry_no",
        "entry.engine_id",
        "entry.cycle",
        "entry.sensors.*",
    )


def with_defaults(
    entries: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Fill missing features with the default value and count them in ``n_defaulted``."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in features)
    return entries.withColumn("n_defaulted", expr(null_count_sql)).fillna(
        DEFAULT_FEATURE_VALUE, list(features)
    )


def with_first_missing_feature(
    entries: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add ``missing_feature``: the first missing feature in model order, or null."""
    when_clauses = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in features)
    return entries.withColumn("missing_feature", expr(f"CASE {when_clauses} END"))


def compute_feature_coverage(
    requests: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Count the entries that send each sensor name and the entries that use each model feature's default."""
    parsed_df = parse_bodies(requests.selectExpr("body", "body AS text"), features)
    raw_body = col("text")
    raw_entries = coalesce(
        parse_member_strict(raw_body, "engines", _RAW_ENTRIES_SCHEMA),
        from_json(
            parse_member_strict(raw_body, "engines", "string"), _RAW_ENTRIES_SCHEMA
        ),
    )
    entries = parsed_df.select(
        inline(arrays_zip(col("entries").alias("typed"), raw_entries.alias("sent")))
    )
    missing_names_sql = ", ".join(
        f"if(typed.sensors.{name} IS NULL, '{name}', null)" for name in features
    )
    sent_sql = "array_distinct(json_object_keys(sent.sensors))"
    defaulted_sql = f"array_compact(array({missing_names_sql}))"
    name_arrays = entries.selectExpr(
        f"inline(array(({sent_sql}, 1, 0), ({defaulted_sql}, 0, 1))) AS (names, sent, defaulted)"
    )
    occurrences = name_arrays.selectExpr(
        "explode(names) AS sensor_name", "sent", "defaulted"
    )
    feature_names_sql = ", ".join(map(repr, features))
    zero_counts = requests.sparkSession.sql(
        f"SELECT explode(array({feature_names_sql})), 0, 0"
    )
    return (
        occurrences.union(zero_counts)
        .groupBy("sensor_name")
        .agg(
            expr(f"sensor_name IN ({feature_names_sql}) AS is_model_feature"),
            expr("sum(sent) AS n_sent"),
            expr(
                f"if(sensor_name IN ({feature_names_sql}), sum(defaulted), null) AS n_defaulted"
            ),
        )
    )


def build_bodies(
    readings: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Build one request body per reading. Null features are omitted, and ``n_sensors`` counts the rest."""
    payload = expr(
        f"struct(array(struct(engine_id, cycle, struct({', '.join(features)}) AS sensors)) AS engines)"
    )
    return readings.select(
        "engine_id",
        "cycle",
        expr(" + ".join(f"int({name} IS NOT NULL)" for name in features)).alias(
            "n_sensors"
        ),
        to_json(payload, {"ignoreNullFields": "true"}).alias("body"),
    )


def validate_vectors(requests: DataFrame) -> DataFrame:
    """Add ``problem``: the reason a feature vector request cannot be scored, or null if it is valid."""
    is_missing = f"({is_finite_sql('value')}) IS NOT TRUE"
    problem_sql = f"""CASE WHEN unit_number IS NULL THEN 'no_unit'
                       WHEN features IS NULL THEN 'no_features'
                       WHEN size(features) <> {len(VECTOR_FEATURES)} THEN 'wrong_length'
                       WHEN exists(features, value -> {is_missing}) THEN 'missing_value' END"""
    return requests.withColumn("problem", expr(problem_sql))


def expand_vector_columns(validated_df: DataFrame) -> DataFrame:
    """Expand the ``features`` array into one named column per element."""
    feature_exprs = [
        f"get(features, {index}) AS {name}"
        for index, name in enumerate(VECTOR_FEATURES)
    ]
    return validated_df.selectExpr(
        "request_id", "unit_number", *feature_exprs, "problem"
    )


def _deduplicate_json_keys(body: Column, features: Sequence[str]) -> Column:
    """Rebuild the body with the last value of each JSON key, so an overridden value cannot fail a type check.

    Values are parsed as strings, one nesting level at a time, because a string field accepts any JSON type.
    """
    engines = parse_member_strict(mark_strings(body), "engines", "string")
    raw_sensors_schema = ", ".join(f"{name} string" for name in features)
    entries = transform(
        when(engines.startswith("["), from_json(engines, _RAW_ENTRIES_SCHEMA)),
        lambda entry: entry.withField(
            "sensors",
            when(
                entry["sensors"].startswith("{"),
                from_json(entry["sensors"], raw_sensors_schema),
            ),
        ),
    )
    return rebuild_json(struct(entries.alias("engines")))
