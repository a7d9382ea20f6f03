"""Shared SQL fragments for the reference queries: CASE expressions and lists of common table expressions (CTEs)."""

from collections.abc import Iterable

from wearline.schema import CHANNELS, FEATURE_CHANNELS, MODEL_FEATURES, ROLLING_MEANS


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name, substituting ``{name}`` and its 1-based ``{number}``, and join the results."""
    return separator.join(
        template.format(name=name, number=number)
        for number, name in enumerate(names, start=1)
    )


def unpivot_sql(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots the columns into ``channel`` and ``value``, keeping all original columns."""
    select_template = f"SELECT '{{name}}' AS channel, {{name}} AS value, * FROM {table}"
    return f"({render_for_each(select_template, columns, ' UNION ALL ')})"


def channel_list_sql(channels: Iterable[str]) -> str:
    """Build an inline table with one ``(channel, channel_no)`` row per channel."""
    rows = render_for_each("('{name}', {number})", channels)
    return f"(VALUES {rows}) AS channels (channel, channel_no)"


def usable_readings_sql(table: str) -> str:
    channels = render_for_each(
        "CASE WHEN isfinite({name}) THEN {name} END AS {name}", CHANNELS
    )
    return f"(SELECT reading_id, engine_id, cycle, {channels} FROM {table} WHERE engine_id NOTNULL AND cycle NOTNULL)"


def rolling_features_sql(table: str) -> str:
    window_spec = "PARTITION BY engine_id ORDER BY cycle, reading_id ROWS 4 PRECEDING"
    mean_exprs = render_for_each(
        f"avg({{name}}) OVER ({window_spec}) AS {{name}}_rolling_mean", ROLLING_MEANS
    )
    return f"(SELECT *, {mean_exprs} FROM {table})"


RISK_LEVEL_CASE = """CASE WHEN NOT isfinite(predicted_rul) OR predicted_rul <= 0 THEN NULL
    WHEN predicted_rul <= 30 THEN 'Critical' WHEN predicted_rul <= 70 THEN 'Warning'
    WHEN predicted_rul > 70 THEN 'Normal' END"""

HEALTH_STATUS_CASE = (
    "CASE WHEN rul < 30 THEN 'Critical' WHEN rul < 70 THEN 'Warning' ELSE 'Normal' END"
)

SERVICE_PRIORITY_CASE = """CASE WHEN mean_rul <= -1 THEN NULL WHEN mean_rul <= 30 THEN 'High Risk'
    WHEN mean_rul <= 70 THEN 'Medium' WHEN mean_rul <= 1000 THEN 'Low' END"""

LABELLED_CTE = f"""
labelled AS (
    SELECT *, max(cycle) OVER (PARTITION BY engine_id) AS max_cycle, max_cycle - cycle AS rul
    FROM {usable_readings_sql("train_telemetry")})"""

FEATURES_CTE = f"""{LABELLED_CTE},
features AS MATERIALIZED (
    SELECT reading_id, engine_id, cycle, {render_for_each("{name}", FEATURE_CHANNELS)}, rul,
           {render_for_each("{name}", ROLLING_MEANS.values())}
    FROM {rolling_features_sql("labelled")})"""

SCALES_CTE = f"""{FEATURES_CTE},
scales AS MATERIALIZED (
    SELECT channel AS feature, channel_no AS feature_no, count(reading_id) - count(value) AS n_missing,
           CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mean_value,
           CASE WHEN min(value) < max(value) THEN stddev_pop(filled) ELSE 1 END AS scale
    FROM {channel_list_sql(MODEL_FEATURES)} LEFT JOIN (
        SELECT channel, reading_id, value, coalesce(value, avg(value) OVER (PARTITION BY channel)) AS filled
        FROM {unpivot_sql("features", MODEL_FEATURES)}) USING (channel)
    GROUP BY ALL)"""

LABELS_CTE = r"""
labels AS (
    SELECT line_no AS engine_id,
           try_cast(regexp_extract(line, '^[ \t-\r]*([0-9]{1,9})[ \t-\r]*$', 1) AS BIGINT) AS final_rul,
           CASE WHEN final_rul NOTNULL THEN 'ok'
                WHEN regexp_full_match(line, '[ \t-\r]*') THEN 'blank' ELSE 'unreadable' END AS status
    FROM rul_lines)"""

IN_SERVICE_CTE = f"""{LABELS_CTE},
in_service AS (
    SELECT reading_id, engine_id, cycle, max(cycle) OVER (PARTITION BY engine_id) AS max_cycle, final_rul,
           final_rul + max_cycle - cycle AS rul
    FROM {usable_readings_sql("test_telemetry")} JOIN labels USING (engine_id)
    WHERE status = 'ok'),
service_summary AS (
    SELECT engine_id, avg(rul) AS mean_rul, max(cycle) AS total_cycles, {SERVICE_PRIORITY_CASE} AS lean_priority
    FROM in_service GROUP BY engine_id)"""

EVALUATED_FORECASTS_CTE = """
forecasts AS (
    SELECT DISTINCT forecast_id, served_at, model_version, engine_id, cycle,
           CASE WHEN isfinite(predicted_rul) THEN predicted_rul END AS predicted_rul
    FROM forecast_log),
failures AS (
    SELECT engine_id, max(cycle) AS failure_cycle FROM train_telemetry
    WHERE engine_id NOTNULL AND cycle NOTNULL GROUP BY engine_id),
with_truth AS (
    SELECT *, failure_cycle - cycle AS rul FROM forecasts JOIN failures USING (engine_id) WHERE cycle NOTNULL),
judged AS (SELECT * FROM with_truth WHERE predicted_rul NOTNULL)"""


def line_validation_sql(table: str) -> str:
    """Build the CTEs ``checked_lines`` (fields and first bad field per line) and ``valid_lines`` (typed readings)."""
    channels = render_for_each(
        "CASE WHEN isfinite(fields[2 + {number}]::DOUBLE) THEN fields[2 + {number}]::DOUBLE END AS {name}",
        CHANNELS,
    )
    return rf"""
checked_lines AS MATERIALIZED (
    SELECT *, len(fields)::INTEGER AS n_fields,
           list_position(list_transform(fields, lambda field, place: CASE
               WHEN place <= 2 THEN regexp_full_match(field, '[+-]?[0-9]{{1,18}}')
               ELSE regexp_full_match(field, 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') END),
               false) AS bad_field
    FROM (SELECT *, regexp_extract_all(line, '[^ \t-\r]+') AS fields FROM {table})),
valid_lines AS (
    SELECT line_id, fields[1]::BIGINT AS engine_id, fields[2]::BIGINT AS cycle, {channels}
    FROM checked_lines WHERE n_fields = 26 AND bad_field ISNULL)"""


VALID_BODIES_CTE = f"""
bodies AS (
    SELECT request_id, count(*) AS deliveries,
           CASE WHEN json_valid(any_value(body)) THEN json_extract(any_value(body), '$.engines') END AS engines
    FROM fleet_requests GROUP BY request_id),
listed AS MATERIALIZED (
    SELECT request_id, unnest(items) AS entry, generate_subscripts(items, 1)::INTEGER AS entry_no
    FROM (SELECT request_id, json_extract(engines, '$[*]') AS items FROM bodies WHERE json_type(engines) = 'ARRAY')),
valid_bodies AS (
    SELECT * FROM bodies WHERE json_type(engines) = 'ARRAY' AND request_id NOT IN (
        SELECT request_id FROM listed WHERE (
            {render_for_each("json_type(entry, '$.{name}') IN ('BIGINT', 'UBIGINT')", ["engine_id", "cycle"], " AND ")}
            AND json_type(entry, '$.sensors') = 'OBJECT'
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                             json_type(entry, [{render_for_each("'$.sensors.{name}'", MODEL_FEATURES)}]))) IS NOT TRUE)),
entries AS MATERIALIZED (SELECT * FROM listed SEMI JOIN valid_bodies USING (request_id))"""
