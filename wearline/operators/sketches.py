"""Approximate quantiles and distinct counts from mergeable sketches.

There are few groups, so a single task per group would have to merge the sketches of every scan task. A two-level
aggregation avoids that bottleneck.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from wearline.functions.bands import HEALTH_STATUS
from wearline.functions.values import double_sql
from wearline.operators.labels import IS_USABLE
from wearline.schema import CHANNELS

# A KLL sketch of this size has a rank error below 0.1%. A theta sketch of 2^14 entries is exact
# up to that many distinct values and has a standard error of 0.8% beyond that.
_KLL_SIZE = 4000
_THETA_LOG_SIZE = 14
_TASKS_PER_MERGE = 512


def quantiles(
    df: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Estimate quantiles per group and column, returning ``name``, ``n_values`` and a ``quantiles`` array.

    A column with no values in a group is omitted for that group. The columns must be all double or all bigint.
    Every quantile is one of the input values.
    """
    data_type = df.schema[columns[0]].dataType.simpleString()
    sketches = [
        expr(f"kll_sketch_agg_{data_type}({name}, {_KLL_SIZE}) AS {name}")
        for name in columns
    ]
    return (
        df.groupBy(*groups, _merge_group())
        .agg(*sketches)
        .unpivot(list(groups), list(columns), "name", "sketch")
        .groupBy(*groups, "name")
        .agg(expr(f"kll_merge_agg_{data_type}(sketch, {_KLL_SIZE}) AS sketch"))
        .withColumn("n_values", expr(f"kll_sketch_get_n_{data_type}(sketch)"))
        .filter("n_values > 0")
        .selectExpr(
            *groups,
            "name",
            "n_values",
            f"kll_sketch_get_quantile_{data_type}(sketch, array({', '.join(map(double_sql, probabilities))})) AS quantiles",
        )
    )


def estimate_rul_deciles(labelled_df: DataFrame) -> DataFrame:
    deciles_df = quantiles(
        labelled_df, [], ["rul"], [decile / 10 for decile in range(1, 10)]
    )
    exploded_df = deciles_df.selectExpr(
        "n_values", "posexplode(quantiles) AS (place, rul)"
    )
    return exploded_df.selectExpr(
        "10 * (place + 1) AS percentile", "n_values AS n_rows", "rul"
    )


def estimate_sensor_quantiles(
    labelled_df: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate each channel's percentiles by health status."""
    status_df = labelled_df.withColumn("health_status", HEALTH_STATUS.name_of("rul"))
    quantiles_df = quantiles(
        status_df, ["health_status"], CHANNELS, _percentiles_to_fractions(percentiles)
    )
    return quantiles_df.selectExpr(
        "health_status",
        "name AS channel",
        "n_values",
        *_percentile_columns(percentiles),
    )


def estimate_error_quantiles(
    predictions_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute forecast error for each model version."""
    errors_df = predictions_df.selectExpr(
        "model_version", "abs(predicted_rul - rul) AS error"
    )
    quantiles_df = quantiles(
        errors_df, ["model_version"], ["error"], _percentiles_to_fractions(percentiles)
    )
    return quantiles_df.selectExpr(
        "model_version", "n_values AS n_forecasts", *_percentile_columns(percentiles)
    )


def estimate_monthly_activity(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct engines and engine cycles per delivery source and month."""

    def select_activity_columns(source: str, telemetry_df: DataFrame) -> DataFrame:
        return telemetry_df.filter(f"{IS_USABLE} AND recorded_at IS NOT NULL").select(
            lit(source).alias("source"),
            expr("trunc(date(recorded_at), 'month') AS month_start"),
            expr("engine_id AS engines"),
            expr("xxhash64(engine_id, cycle) AS engine_cycles"),
        )

    sketch_cols = ("engines", "engine_cycles")
    return (
        reduce(
            DataFrame.unionByName,
            (select_activity_columns(*delivery) for delivery in deliveries.items()),
        )
        .groupBy("source", "month_start", _merge_group())
        .agg(
            expr("count(*) AS n_rows"),
            *(
                theta_sketch_agg(name, _THETA_LOG_SIZE).alias(name)
                for name in sketch_cols
            ),
        )
        .groupBy("source", "month_start")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _THETA_LOG_SIZE)).alias(
                    name
                )
                for name in sketch_cols
            ),
        )
    )


def _merge_group() -> Column:
    return expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS _merge_group")


def _percentiles_to_fractions(percentiles: Sequence[int]) -> list[float]:
    return [percentile / 100 for percentile in percentiles]


def _percentile_columns(percentiles: Sequence[int]) -> list[str]:
    return [
        f"quantiles[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(percentiles)
    ]
