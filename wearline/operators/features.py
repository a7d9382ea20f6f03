"""Model features: selected channels and rolling means over each engine's time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, expr, lead

from wearline.functions.values import finite_or_null, finite_columns
from wearline.operators.labels import IS_USABLE, select_usable_readings
from wearline.operators.scaling import Moments, compute_column_moments
from wearline.operators.series import (
    HotEngines,
    get_last_rows_per_key,
    with_trailing_window,
)
from wearline.schema import FEATURE_CHANNELS, READING_KEYS, ROLLING_MEANS, SERIES_ORDER
from wearline.session import run_concurrently

ROLLING_WINDOW_ROWS = 5
ROLLING_LOOKBACK_ROWS = ROLLING_WINDOW_ROWS - 1


def rolling_means(series: WindowSpec) -> dict[str, Column]:
    """Build the trailing mean expressions. Nulls count toward the window size but are excluded from the mean."""
    rolling_window = series.rowsBetween(-ROLLING_LOOKBACK_ROWS, 0)
    return {
        name: avg(sensor).over(rolling_window) for sensor, name in ROLLING_MEANS.items()
    }


def build_unlabelled_features(telemetry: DataFrame) -> DataFrame:
    """Return the keys and model features of every usable reading."""
    windowed = with_trailing_window(
        _prepare_window_input(telemetry),
        SERIES_ORDER,
        ROLLING_LOOKBACK_ROWS,
        rolling_means,
    )
    return windowed.select(
        *READING_KEYS, *finite_columns(FEATURE_CHANNELS), *ROLLING_MEANS.values()
    )


def training_features(
    telemetry: DataFrame,
    sort_output: bool = False,
    carry: Sequence[str] = (),
    one_task: bool = False,
) -> DataFrame:
    """Return the ``carry`` passthrough columns, keys, features and ``rul`` of every usable run-to-failure reading.

    The label, rolling means and optional sort by engine and cycle share a single shuffle. For small inputs,
    ``one_task`` replaces the shuffle with a single-partition sort.
    """

    def build_window_columns(series: WindowSpec) -> dict[str, Column]:
        unbounded_window = series.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "max_cycle": F.max("cycle").over(unbounded_window),
            **rolling_means(series),
        }

    readings = _prepare_window_input(
        telemetry.coalesce(1) if one_task else telemetry, carry
    )
    hot_engines = HotEngines() if one_task else HotEngines.of(readings)
    windowed = with_trailing_window(
        readings,
        SERIES_ORDER,
        ROLLING_LOOKBACK_ROWS,
        build_window_columns,
        hot_engines,
        sort_output and not one_task,
    )
    if hot_engines:
        # Hot engines are split into blocks, so the window max is per block. Broadcast one overall max per hot engine.
        hot_max_cycles = (
            readings.filter(hot_engines.includes())
            .groupBy("engine_id")
            .agg(F.max("cycle").alias("hot_max_cycle"))
        )
        joined = windowed.join(broadcast(hot_max_cycles), "engine_id", "left")
        windowed = joined.withColumn(
            "max_cycle", coalesce("hot_max_cycle", "max_cycle")
        )
    rul = expr("max_cycle - cycle AS rul")
    return windowed.select(
        *carry,
        *READING_KEYS,
        *finite_columns(FEATURE_CHANNELS),
        rul,
        *ROLLING_MEANS.values(),
    )


def compute_feature_moments(
    telemetry: DataFrame, features: DataFrame
) -> dict[str, Moments]:
    """Compute the moments of the model features in ``features``, an unmaterialized table derived from ``telemetry``.

    Raw channels are aggregated from the source, so only the four smoothed sensors go through the window's shuffle.
    """
    raw_moments, rolling_moments = run_concurrently(
        telemetry.sparkSession,
        lambda: compute_column_moments(telemetry.filter(IS_USABLE), FEATURE_CHANNELS),
        lambda: compute_column_moments(features, tuple(ROLLING_MEANS.values())),
    )
    return raw_moments | rolling_moments


def get_recent_readings(telemetry: DataFrame) -> DataFrame:
    """Return each engine's last ``ROLLING_WINDOW_ROWS`` readings, enough to compute its latest features."""
    return get_last_rows_per_key(
        select_usable_readings(telemetry, FEATURE_CHANNELS),
        SERIES_ORDER,
        ROLLING_WINDOW_ROWS,
    )


def build_latest_features(telemetry: DataFrame) -> DataFrame:
    """Return the keys and model features of each engine's latest reading."""
    series = Window.partitionBy("engine_id").orderBy(*SERIES_ORDER)
    window_columns = {"_next": lead("reading_id").over(series), **rolling_means(series)}
    return (
        get_recent_readings(telemetry)
        .withColumns(window_columns)
        .filter("_next IS NULL")
        .drop("_next")
    )


def get_feature_columns(features: DataFrame) -> tuple[str, ...]:
    """Return all column names except the keys and the label, in schema order."""
    return tuple(
        name for name in features.columns if name not in (*READING_KEYS, "rul")
    )


def summarize_features(features: DataFrame) -> DataFrame:
    """Return one row with a feature table's size, label range and null counts."""
    feature_cols = get_feature_columns(features)
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in feature_cols)
    return features.selectExpr("rul", f"{null_count_sql} AS gaps").selectExpr(
        "count(*) AS n_rows",
        f"{len(feature_cols)} AS n_features",
        "min(rul) AS min_rul",
        "max(rul) AS max_rul",
        "coalesce(sum(gaps), 0) AS missing_values",
        "count_if(gaps > 0) AS incomplete_rows",
    )


def _prepare_window_input(telemetry: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select usable readings and replace non-finite values with null in the smoothed sensors only.

    Cleaning every channel here would add seconds to the scan stage's compile time.
    """
    readings = telemetry.filter(IS_USABLE).select(
        *carry, *READING_KEYS, *FEATURE_CHANNELS
    )
    return readings.withColumns(
        {sensor: finite_or_null(sensor) for sensor in ROLLING_MEANS}
    )
