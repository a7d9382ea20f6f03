"""Queries for feature tables, scaling, train/test splits and the channel statistics used in feature selection."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import profiles, splits
from wearline.operators.features import (
    compute_feature_moments,
    summarize_features,
    training_features,
    build_unlabelled_features,
)
from wearline.operators.labels import select_usable_readings
from wearline.operators.scaling import Scaler
from wearline.plans.ingest import write_feature_file
from wearline.queries.definitions import (
    FEATURES_CTE,
    LABELLED_CTE,
    SCALES_CTE,
    render_for_each,
    channel_list_sql,
    unpivot_sql,
    usable_readings_sql,
    rolling_features_sql,
)
from wearline.schema import CHANNELS, MODEL_FEATURES
from wearline.sources.files import write_csv, write_json
from wearline.sources.tables import read_table
from wearline.workspace import generate_shared_path


def ml_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model's feature table and write it as CSV, sorted by engine and cycle."""
    target_dir = output_dir or generate_shared_path(spark, "features")
    return write_feature_file(
        read_table(spark, data_dir, "train_telemetry"), target_dir
    )


ML_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def feature_file_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature file and summarize its size, label range and missing values as read back for training."""
    target_dir = output_dir or generate_shared_path(spark, "features")
    features = training_features(
        read_table(spark, data_dir, "train_telemetry"), sort_output=True
    ).drop("reading_id")
    return summarize_features(write_csv(features, target_dir, "model_features"))


FEATURE_FILE_SUMMARY_SQL = f"""
WITH {FEATURES_CTE}
SELECT count(*) AS n_rows, 21 AS n_features, min(rul) AS min_rul, max(rul) AS max_rul,
       {render_for_each("count(*) - count({name})", MODEL_FEATURES, " + ")} AS missing_values,
       count(*) FILTER ({render_for_each("{name} ISNULL", MODEL_FEATURES, " OR ")}) AS incomplete_rows
FROM features
"""


def fill_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the column mean."""
    telemetry = read_table(spark, data_dir, "train_telemetry")
    features = build_unlabelled_features(telemetry)
    return Scaler.from_moments(compute_feature_moments(telemetry, features)).fill(
        features
    )


FILL_MEANS_SQL = f"""
WITH {FEATURES_CTE}
SELECT reading_id, engine_id, cycle, {render_for_each("coalesce(f.{name}, avg(f.{name}) OVER ()) AS {name}", MODEL_FEATURES)},
       {render_for_each("(f.{name} ISNULL AND count(f.{name}) OVER () > 0)::INTEGER", MODEL_FEATURES, " + ")} AS n_filled
FROM features AS f
"""


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the imputation value and scale of each model feature and save them for scoring."""
    target_dir = output_dir or generate_shared_path(spark, "model")
    telemetry = read_table(spark, data_dir, "train_telemetry")
    scaler = Scaler.from_moments(
        compute_feature_moments(telemetry, build_unlabelled_features(telemetry))
    )
    return write_json(scaler.to_table(spark), target_dir, "scaler")


SCALER_STATISTICS_SQL = f"WITH {SCALES_CTE} SELECT * FROM scales"


def standardize_service_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the in-service features using saved statistics from the run-to-failure fleet only."""
    scaler = Scaler.from_table(scaler_statistics(spark, data_dir, output_dir))
    return scaler.standardize(
        build_unlabelled_features(read_table(spark, data_dir, "test_telemetry"))
    )


_STANDARDIZE_TEMPLATE = """coalesce(({name} - (SELECT mean_value FROM scales WHERE feature = '{name}'))
                            / (SELECT scale FROM scales WHERE feature = '{name}'), 0) AS {name}"""
STANDARDIZE_SERVICE_FEATURES_SQL = f"""
WITH {SCALES_CTE}
SELECT reading_id, engine_id, cycle, {render_for_each(_STANDARDIZE_TEMPLATE, MODEL_FEATURES)}
FROM {rolling_features_sql(usable_readings_sql("test_telemetry"))}
"""


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the readings."""
    return splits.split_rows(
        select_usable_readings(read_table(spark, data_dir, "train_telemetry"))
    )


def split_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split, grouped by engine to prevent data leakage."""
    return splits.split_engines(
        select_usable_readings(read_table(spark, data_dir, "train_telemetry"))
    )


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range and standard deviation per channel to identify constant or sparse channels."""
    return profiles.profile_sensors(read_table(spark, data_dir, "train_telemetry"))


SENSOR_PROFILE_SQL = f"""
WITH readings AS MATERIALIZED {usable_readings_sql("train_telemetry")}
SELECT channel, count(value) AS n_present, count(reading_id) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std_value,
       count(DISTINCT value) < 2 AS is_constant
FROM {channel_list_sql(CHANNELS)} LEFT JOIN {unpivot_sql("readings", CHANNELS)} USING (channel) GROUP BY channel
"""


def sensor_rul_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each channel and remaining useful life (RUL)."""
    return profiles.compute_sensor_rul_correlation(
        read_table(spark, data_dir, "train_telemetry")
    )


SENSOR_RUL_CORRELATION_SQL = f"""
WITH {LABELLED_CTE}
SELECT channel, count(value) AS n_pairs,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT rul) FILTER (value NOTNULL) > 1
            THEN corr(value, rul) END AS correlation
FROM {channel_list_sql(CHANNELS)} LEFT JOIN {unpivot_sql("labelled", CHANNELS)} USING (channel) GROUP BY channel
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-channel drift between the training and in-service fleets to show where a model extrapolates."""
    return profiles.compute_feature_drift(
        read_table(spark, data_dir, "train_telemetry"),
        read_table(spark, data_dir, "test_telemetry"),
    )


FEATURE_DRIFT_SQL = f"""
WITH service AS MATERIALIZED {usable_readings_sql("test_telemetry")}
SELECT channel, count(value) AS n_service, mean_value AS train_mean, avg(value) AS service_mean,
       (service_mean - mean_value) / nullif(std_value, 0) AS shift,
       count(*) FILTER (value < min_value OR value > max_value) AS n_outside
FROM ({SENSOR_PROFILE_SQL}) LEFT JOIN {unpivot_sql("service", CHANNELS)} USING (channel)
GROUP BY channel, mean_value, std_value
"""


def degradation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's average degradation curve, weighting each engine equally."""
    return profiles.compute_degradation_profile(
        read_table(spark, data_dir, "train_telemetry")
    )


DEGRADATION_PROFILE_SQL = f"""
WITH {LABELLED_CTE}
SELECT rul_from, sum(n)::BIGINT AS n_rows, count(*) AS engines, avg(s2) AS temp_degradation,
       avg(s4) AS pressure_degradation, avg(s7) AS pressure_ratio, avg(s11) AS fan_speed
FROM (SELECT engine_id, rul // 10 * 10 AS rul_from, count(*) AS n, avg(sensor_2) AS s2, avg(sensor_4) AS s4,
             avg(sensor_7) AS s7, avg(sensor_11) AS s11
      FROM labelled GROUP BY ALL)
GROUP BY rul_from
"""
