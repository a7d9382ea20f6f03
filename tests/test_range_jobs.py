"""Tests for jobs that process each range partition of the stored table separately to avoid a full shuffle."""

import pytest

from tests.samples import make_df, readings, make_small_fleet
from tests.support import assert_same_rows
from wearline.operators.features import training_features
from wearline.operators.merge import merge_delivery
from wearline.plans import telemetry
from wearline.sources.stored import RangedTable

RANGE_ROWS = 400

# Engine 12 is too large for one task. Updates include duplicates, IDs below and above the stored range, and a null ID.
LONG_SERIES = {12: range(200, 1200)}
DELIVERED_CYCLES = {
    -5: [3],
    1: [2, 2, 400],
    6: [1],
    12: [1, 1300],
    20: [5, 5],
    99: [1, 2],
    None: [7],
}


@pytest.fixture
def table(spark, tmp_path, monkeypatch, as_if_large):
    monkeypatch.setattr(
        telemetry,
        "RangedTable",
        lambda *args: RangedTable(*args, range_rows=RANGE_ROWS),
    )
    rows = [*make_small_fleet(), *readings(LONG_SERIES)]
    rows_with_ids = [
        row | {"reading_id": reading_id} for reading_id, row in enumerate(rows)
    ]
    telemetry.store_telemetry(make_df(spark, rows_with_ids), str(tmp_path))
    return telemetry.get_telemetry_table(spark, str(tmp_path))


def test_per_range_merge_matches_full_table_merge(spark, table, tmp_path, monkeypatch):
    updates = make_df(spark, readings(DELIVERED_CYCLES))
    one_task_flags = []
    expected = merge_delivery(table.read(), updates)

    def merge_spy(target_df, updates_df, one_task=False):
        one_task_flags.append(one_task)
        return merge_delivery(target_df, updates_df, one_task)

    monkeypatch.setattr(telemetry, "merge_delivery", merge_spy)
    merged = telemetry.merge_updates(updates, str(tmp_path))

    assert one_task_flags.count(True) > 1 and one_task_flags.count(False) == 1
    assert_same_rows(merged.collect(), expected.collect())
    assert_same_rows(
        table.map_ranges(training_features).collect(),
        training_features(expected).collect(),
    )


def test_features_for_unskewed_ranges_use_one_task_each_without_shuffle(
    spark, table, tmp_path, capsys
):
    telemetry.store_telemetry(make_df(spark, make_small_fleet()), str(tmp_path))
    features = table.map_ranges(training_features)
    features.explain()
    assert (
        "Exchange" not in capsys.readouterr().out
        and features.rdd.getNumPartitions() == 8
    )
