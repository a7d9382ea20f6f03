"""Tests for operators with parameter values that the built-in queries do not use."""

import pytest

from tests.samples import make_df, readings
from wearline.operators import dashboard, forecasts
from wearline.operators.labels import (
    compute_engine_lifetimes,
    label_in_service,
    compute_service_lifetimes,
)
from wearline.session import create_small_dataframe


@pytest.fixture(scope="module")
def telemetry(spark):
    return make_df(spark, readings({1: [1, 2, 3], 2: [4, 8, 8], 3: [1]}))


@pytest.fixture(scope="module")
def lives(spark, telemetry):
    return compute_service_lifetimes(
        telemetry,
        create_small_dataframe(
            spark, [(1, 10), (2, 200)], "engine_id bigint, final_rul bigint"
        ),
    )


@pytest.mark.parametrize(
    ("engine_id", "curve"), [(2, [(1, 204), (2, 200), (3, 200)]), (3, []), (77, [])]
)
def test_rul_trend_for_selected_engine(telemetry, lives, engine_id, curve):
    trend = dashboard.engine_rul_trend(
        telemetry, dashboard.summarize_fleet(lives), engine_id
    )
    assert sorted(trend.select("point_no", "rul").collect()) == curve


@pytest.mark.parametrize(
    ("priorities", "kept"),
    [
        (["Low"], [(2, 4, 204)]),
        (["Low", "High Risk"], [(1, 3, 10), (2, 4, 204)]),
        ([], []),
    ],
)
def test_filters_preserve_labels_computed_from_full_series(
    telemetry, lives, priorities, kept
):
    filtered = dashboard.filter_fleet(telemetry, lives, priorities, cycle_range=(3, 4))
    assert sorted(filtered.select("engine_id", "cycle", "rul").collect()) == kept


@pytest.mark.parametrize(
    ("chosen", "bins"),
    [
        ("true", [(0, 10.0, 107.0, 3), (1, 107.0, 204.0, 3)]),
        ("cycle = 8", [(0, 200.0, 200.0, 2), (1, 200.0, 200.0, 0)]),
    ],
)
def test_rul_histogram_with_two_bins(telemetry, lives, chosen, bins):
    assert (
        dashboard.rul_histogram(
            label_in_service(telemetry, lives).filter(chosen), bins=2
        ).collect()
        == bins
    )


def test_truncated_worklist_breaks_ties_by_lowest_engine_id(spark, lives):
    schema = "forecast_id bigint, engine_id bigint, cycle bigint, predicted_rul double"
    log = create_small_dataframe(
        spark, [(1, 3, 1, 9.0), (2, 2, 8, 9.0), (3, 2, 4, 1.0), (4, 1, 3, 50.0)], schema
    )
    assert forecasts.build_maintenance_worklist(log, lives, length=1).collect() == [
        (1, 2, 8, 8, 9.0, "Critical")
    ]
