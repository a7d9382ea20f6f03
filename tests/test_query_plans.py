"""Tests for the physical plan properties that the library relies on to scale to large tables."""

import re

import pytest

from tests.support import get_shared_data_dir
from wearline.operators import dashboard, fleet, labels, merge
from wearline.operators.features import training_features
from wearline.sources.tables import read_table
from wearline.workspace import materialize


@pytest.fixture
def telemetry(spark):
    return read_table(spark, get_shared_data_dir("sf0.01"), "train_telemetry")


@pytest.fixture
def final_plan(capsys):
    def explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+)", plan)


def test_risk_report_prunes_columns_and_shuffles_only_partial_aggregates(
    telemetry, final_plan
):
    plan = final_plan(fleet.fleet_risk(fleet.build_wear_profiles(telemetry)))
    assert (
        "ReadSchema: struct<engine_id:bigint,cycle:bigint,sensor_2:double,sensor_4:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(engine_id), IsNotNull(cycle)]" in plan
    assert find_shuffles(plan) == ["hashpartitioning"] and "partial_avg" in plan


def test_labelling_does_not_shuffle_readings_when_engine_table_is_small(
    telemetry, final_plan
):
    assert "hashpartitioning(_route" not in final_plan(
        labels.label_rul(labels.select_usable_readings(telemetry))
    )


def test_labelling_broadcasts_only_hot_keys_for_large_fleet(
    telemetry, as_if_large, final_plan
):
    plan = final_plan(labels.label_rul(labels.select_usable_readings(telemetry)))
    assert re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan) == [
        "TakeOrderedAndProject"
    ]
    assert plan.count("FileScan") == 2


def test_sorted_features_with_hot_keys_scan_and_shuffle_sensors_once(
    telemetry, as_if_large, final_plan
):
    plan = final_plan(training_features(telemetry, sort_output=True))
    sensor_plan, broadcast_plan = plan.rsplit("BroadcastExchange", maxsplit=1)
    assert sensor_plan.count("FileScan") == 1 and find_shuffles(sensor_plan) == [
        "rangepartitioning"
    ]
    assert re.findall("ReadSchema: (.*)", broadcast_plan) == [
        "struct<engine_id:bigint,cycle:bigint>"
    ]


def test_merge_shuffles_stored_readings_once(spark, telemetry, as_if_large, final_plan):
    table = materialize(merge.build_labelled_table(telemetry), "table")
    plan = final_plan(
        merge.merge_delivery(
            table, read_table(spark, get_shared_data_dir("sf0.01"), "telemetry_updates")
        )
    )
    readings_plan, _ = plan.split("BroadcastExchange", maxsplit=1)
    assert (
        find_shuffles(readings_plan) == ["rangepartitioning"]
        and readings_plan.count("FileScan") == 2
    )


def test_latest_readings_apply_window_group_limit_before_shuffle(telemetry, final_plan):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        final_plan(dashboard.get_latest_readings(telemetry)),
    )
