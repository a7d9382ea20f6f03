"""Test that skew handling distributes hot keys across tasks and matches the standard window or join results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lag, spark_partition_id

from tests.samples import make_df, readings
from tests.support import assert_same_rows
from wearline.operators import skew
from wearline.operators.audits import cycle_continuity
from wearline.operators.features import training_features
from wearline.operators.labels import label_rul, select_usable_readings
from wearline.operators.ordering import number_rows, with_exclusive_prefix_sum
from wearline.operators.series import with_running_max, with_trailing_window
from wearline.schema import CHANNELS, SERIES_ORDER

# Three skew patterns: many readings in a few cycles, many in a single cycle, and many cycles with one reading each.
HOT_SERIES = {1: [1, 2, 3, 9] * 300, -2: [7] * 900, 2**50: range(1, 2000, 2)}
ORDINARY_SERIES = {engine_id: range(1, engine_id) for engine_id in range(10, 60)}


@pytest.fixture(scope="module")
def telemetry(spark):
    return make_df(spark, readings(HOT_SERIES | ORDINARY_SERIES))


@pytest.fixture
def uncoalesced(configure, as_if_large):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def largest_task_share(df, computed_col: str) -> float:
    partition_sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(computed_col))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("threshold", ["20", "800"])
@pytest.mark.parametrize("reach", [1, 4, 100])
def test_trailing_window_matches_standard_window(
    telemetry, as_if_large, configure, reach, threshold
):
    def build_columns(window):
        return {"seen": collect_list("reading_id").over(window.rowsBetween(-reach, 0))}

    configure({skew.HOT_KEY_THRESHOLD_CONF: threshold})
    df = select_usable_readings(telemetry)
    expected_df = df.withColumns(
        build_columns(Window.partitionBy("engine_id").orderBy(*SERIES_ORDER))
    )
    assert_same_rows(
        with_trailing_window(df, SERIES_ORDER, reach, build_columns).collect(),
        expected_df.collect(),
    )


def test_sampled_range_boundaries_provide_enough_overlap_rows(
    spark, uncoalesced, configure
):
    configure({skew.HOT_KEY_THRESHOLD_CONF: "20000"})
    df = spark.range(100_000).selectExpr(
        "1L AS engine_id", "id DIV 30000 AS cycle", "id AS reading_id"
    )

    lagged_df = with_trailing_window(
        df,
        SERIES_ORDER,
        4,
        lambda window: {"earlier": lag("reading_id", 4).over(window)},
    )

    assert tuple(
        lagged_df.selectExpr("count(*)", "count_if(earlier = reading_id - 4)").first()
    ) == (100_000, 99_996)
    assert largest_task_share(lagged_df, "earlier") < 1 / 3


def test_running_max_matches_standard_window(telemetry, as_if_large):
    df = select_usable_readings(telemetry)
    expected_df = df.withColumn(
        "peak",
        F.max("cycle").over(Window.partitionBy("engine_id").orderBy("reading_id")),
    )
    assert_same_rows(
        with_running_max(df, ["reading_id"], "cycle", "peak").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("listed", [1, skew.MAX_HOT_KEYS])
@pytest.mark.parametrize("operator", [training_features, cycle_continuity, label_rul])
def test_results_are_independent_of_hot_key_selection(
    telemetry, configure, monkeypatch, operator, listed
):
    df = select_usable_readings(telemetry, CHANNELS)
    baseline_rows = operator(df).collect()
    configure({skew.HOT_KEY_THRESHOLD_CONF: "30"})
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed)
    assert_same_rows(operator(df).collect(), baseline_rows)


def test_sorted_features_preserve_series_order_for_hot_keys(telemetry, uncoalesced):
    keys = [
        (row.engine_id, row.cycle, row.reading_id)
        for row in training_features(telemetry, True).collect()
    ]
    assert keys == sorted(keys)


@pytest.mark.parametrize("operator", [training_features, label_rul])
def test_hot_keys_are_split_across_tasks(telemetry, uncoalesced, operator):
    min_hot_key_share = 900 / telemetry.count()
    assert largest_task_share(operator(telemetry), "rul") < min_hot_key_share


@pytest.mark.parametrize("threshold", ["150", "600"])
@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_lookup_join_matches_standard_join(
    spark, telemetry, as_if_large, configure, how, threshold
):
    configure({skew.HOT_KEY_THRESHOLD_CONF: threshold})
    join_keys = ["engine_id", "cycle"]
    df = select_usable_readings(telemetry)
    # Many of these engine IDs collide with reading IDs, which serve as the shuffle key for hot-key rows.
    lookup_df = spark.range(1, 3000).selectExpr(
        "id AS engine_id", "explode(array(2L, 7L)) AS cycle", "-id AS found"
    )
    joined_df = skew.join_lookup(df, lookup_df, join_keys, "reading_id", how)
    assert_same_rows(
        joined_df.collect(),
        df.join(lookup_df, join_keys, how).select(joined_df.columns).collect(),
    )


def test_rows_are_numbered_across_partitions(spark, uncoalesced):
    df = spark.range(500).selectExpr("id * 7919 % 500 AS value")
    assert sorted(number_rows(df, ["value"], "place").collect()) == [
        (n, n + 1) for n in range(500)
    ]
    prefix_sums_df = with_exclusive_prefix_sum(df, ["value"], "value", "before")
    assert sorted(prefix_sums_df.collect()) == [(n, sum(range(n))) for n in range(500)]
