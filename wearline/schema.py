"""Column names and explicit schemas. The library never uses schema inference."""

from collections.abc import Iterable


def sensor_names(numbers: Iterable[int]) -> tuple[str, ...]:
    return tuple(f"sensor_{number}" for number in numbers)


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


OPERATING_SETTINGS = ("op_setting_1", "op_setting_2", "op_setting_3")
SENSORS = sensor_names(range(1, 22))
CHANNELS = OPERATING_SETTINGS + SENSORS

# The sensors that drift as an engine wears; the others are constant or noise.
WEAR_SENSORS = sensor_names([2, 3, 4, 7, 8, 9, 11, 12, 13, 14, 15, 17, 20, 21])

# The four sensors with rolling mean features, mapped to their aliases in trend reports.
TREND_SENSORS = {
    "sensor_2": "temp_degradation",
    "sensor_4": "pressure_degradation",
    "sensor_7": "pressure_ratio",
    "sensor_11": "fan_speed",
}
ROLLING_MEANS = {sensor: f"{sensor}_rolling_mean" for sensor in TREND_SENSORS}

FEATURE_CHANNELS = OPERATING_SETTINGS + WEAR_SENSORS
MODEL_FEATURES = FEATURE_CHANNELS + tuple(ROLLING_MEANS.values())
VECTOR_FEATURES = SENSORS + ("time_in_cycles",)

READING_KEYS = ("reading_id", "engine_id", "cycle")

# Columns that training, validation and scoring add to a feature table.
RESULT_COLUMNS = (
    "split",
    "fold",
    "predicted_rul",
    "baseline_rul",
    "prediction_error",
    "risk_level",
)

# A cycle can have multiple readings, so ingestion order breaks ties in an engine's time series.
SERIES_ORDER = ("cycle", "reading_id")

TELEMETRY_TABLE = "engine_telemetry"

READING_KEYS_DDL = "reading_id bigint, engine_id bigint, cycle bigint"
TELEMETRY_SCHEMA = (
    f"{READING_KEYS_DDL}, {double_columns_ddl(CHANNELS)}, recorded_at timestamp_ntz"
)
LABELLED_TELEMETRY_SCHEMA = f"origin string, {READING_KEYS_DDL}, {double_columns_ddl(CHANNELS)}, max_cycle bigint, rul bigint"
FEATURE_FILE_SCHEMA = f"{READING_KEYS_DDL}, {double_columns_ddl(FEATURE_CHANNELS)}, rul bigint, {double_columns_ddl(ROLLING_MEANS.values())}"
TEXT_LINES_SCHEMA = "line_id bigint, file_name string, line string"
LABEL_LINES_SCHEMA = "line_no bigint, line string"
FLEET_REQUESTS_SCHEMA = "request_id bigint, sent_at timestamp_ntz, body string"
VECTOR_REQUESTS_SCHEMA = "request_id bigint, sent_at timestamp_ntz, unit_number bigint, features array<double>"
FORECASTS_SCHEMA = (
    "forecast_id bigint, served_at timestamp_ntz, model_version string, "
    "engine_id bigint, cycle bigint, predicted_rul double"
)
