"""Per-channel statistics for feature selection and for detecting where a model would extrapolate.

Channels are unpivoted and partially aggregated within each task. This keeps the generated code small, runs about
three times as fast as one wide aggregate, and shuffles a single row per channel and task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from wearline.functions.values import finite_or_null, quoted
from wearline.operators.labels import (
    IS_USABLE,
    compute_engine_lifetimes,
    label_rul,
    select_usable_readings,
)
from wearline.schema import CHANNELS, READING_KEYS, TREND_SENSORS

WEAR_CURVE_STEP = 10


def compute_column_statistics(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, range, mean and population standard deviation per group and column (``place``, ``channel``).

    To avoid rounding error, a constant column gets its exact value as the mean and exactly 0 as the standard deviation.
    """
    stats = (
        _unpivot(df.withColumn("_row", lit(True)), value_cols, "_row", *group_cols)
        .groupBy("place", *group_cols)
        .agg(
            expr("count(value) AS n_present"),
            expr("count(_row) - count(value) AS n_missing"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean_value"),
            expr("if(min(value) = max(value), 0D, stddev_pop(value)) AS std_value"),
            expr("min(value) <=> max(value) AS is_constant"),
        )
    )
    return stats.selectExpr(_channel_name_sql(value_cols), "*")


def profile_sensors(telemetry: DataFrame) -> DataFrame:
    return compute_column_statistics(telemetry.filter(IS_USABLE), CHANNELS).drop(
        "place"
    )


def compute_sensor_rul_correlation(telemetry: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each channel with RUL, or null if either is constant."""
    labelled = label_rul(telemetry.select(*READING_KEYS, *CHANNELS))
    pairs = _unpivot(labelled, CHANNELS, "rul").withColumn(
        "rul", expr("if(value IS NULL, null, rul)")
    )
    pearson_sql = (
        "try_divide(covar_pop(value, rul), stddev_pop(value) * stddev_pop(rul))"
    )
    return (
        pairs.groupBy("place")
        .agg(
            expr("count(value) AS n_pairs"),
            expr(
                f"if(min(value) < max(value) AND min(rul) < max(rul), {pearson_sql}, null) AS r"
            ),
        )
        .selectExpr(
            _channel_name_sql(CHANNELS),
            "n_pairs",
            "if(abs(r) > 1, sign(r), r) AS correlation",
        )
    )


def compute_feature_drift(training_df: DataFrame, service_df: DataFrame) -> DataFrame:
    """Compute each in-service channel's standardized mean shift and out-of-range count against the training fleet."""
    # Safe to broadcast: one row per channel, regardless of fleet size.
    training_stats = broadcast(
        compute_column_statistics(training_df.filter(IS_USABLE), CHANNELS)
    )
    service_values = _unpivot(service_df.filter(IS_USABLE), CHANNELS)
    return (
        service_values.join(training_stats, "place")
        .groupBy("place")
        .agg(
            expr("count(value) AS n_service"),
            expr("first(mean_value) AS train_mean"),
            expr("avg(value) AS service_mean"),
            expr("try_divide(avg(value - mean_value), first(std_value)) AS shift"),
            expr("count_if(value NOT BETWEEN min_value AND max_value) AS n_outside"),
        )
        .selectExpr(_channel_name_sql(CHANNELS), "* EXCEPT (place)")
    )


def compute_degradation_profile(
    telemetry: DataFrame, step: int = WEAR_CURVE_STEP
) -> DataFrame:
    """Average the wear sensors by RUL bin of width ``step``, using per-engine means to weight engines equally."""
    labelled = label_rul(
        select_usable_readings(telemetry, TREND_SENSORS),
        compute_engine_lifetimes(telemetry),
    )
    per_engine = labelled.groupBy(
        "engine_id", expr(f"rul DIV {step} * {step} AS rul_from")
    ).agg(
        expr("count(*) AS n_rows"),
        *(expr(f"avg({sensor}) AS {sensor}") for sensor in TREND_SENSORS),
    )
    return per_engine.groupBy("rul_from").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("count(*) AS engines"),
        *(expr(f"avg({sensor}) AS {name}") for sensor, name in TREND_SENSORS.items()),
    )


def _unpivot(df: DataFrame, value_cols: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot ``value_cols`` into ``place`` (the column index) and ``value``.

    An all-null row is appended so that every column appears even when the input is empty.
    """
    empty_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    value_cols = [quoted(name) for name in value_cols]
    padded = df.select(*id_cols, *value_cols).unionByName(
        empty_row, allowMissingColumns=True
    )
    unpivoted = padded.selectExpr(
        *id_cols, f"posexplode(array({', '.join(value_cols)})) AS (place, value)"
    )
    return unpivoted.withColumn("value", finite_or_null("value"))


def _channel_name_sql(channels: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, channels))})[place] AS channel"
