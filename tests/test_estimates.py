"""Check that approximate aggregates and random splits stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.samples import make_edge_case_tables, write_tables
from tests.support import get_shared_data_dir, fetch_sql_rows
from wearline.operators import sketches
from wearline.queries import estimates, features
from wearline.queries.definitions import (
    HEALTH_STATUS_CASE,
    IN_SERVICE_CTE,
    EVALUATED_FORECASTS_CTE,
    LABELLED_CTE,
    render_for_each,
    unpivot_sql,
)
from wearline.schema import CHANNELS

RANK_ERROR = 0.005


@pytest.fixture(scope="module", params=["shared", "edge cases", "empty"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "shared":
        return get_shared_data_dir("sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        make_edge_case_tables() if request.param == "edge cases" else {},
    )


def assert_quantiles(estimated, probabilities, values) -> None:
    values = sorted(values)
    tolerance = RANK_ERROR * len(values) + 1
    assert list(estimated) == sorted(estimated)
    for value, probability in zip(estimated, probabilities, strict=True):
        low_rank = bisect_left(values, value)
        high_rank = bisect_right(values, value)
        assert (
            low_rank < high_rank
            and low_rank - tolerance
            <= probability * len(values)
            <= high_rank + tolerance
        )


def assert_test_share_near_one_fifth(splits) -> None:
    assert (
        abs(sum(split == "test" for split in splits) - len(splits) / 5)
        <= 1.6 * len(splits) ** 0.5 + 1
    )


def test_approx_monthly_activity(spark, data_dir):
    monthly_sql = """SELECT '{name}', date_trunc('month', recorded_at)::DATE, count(*), count(DISTINCT engine_id),
                       count(DISTINCT (engine_id, cycle))
                FROM {name} WHERE engine_id NOTNULL AND cycle NOTNULL AND recorded_at NOTNULL GROUP BY ALL"""
    exact_rows = sorted(
        fetch_sql_rows(
            data_dir,
            render_for_each(
                monthly_sql, ["train_telemetry", "test_telemetry"], " UNION ALL "
            ),
        )
    )
    for actual, expected in zip(
        sorted(estimates.approx_active_engines(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05
        )


def test_approx_rul_deciles(spark, data_dir):
    ruls = [
        rul
        for (rul,) in fetch_sql_rows(
            data_dir, f"WITH {IN_SERVICE_CTE} SELECT rul FROM in_service"
        )
    ]
    deciles = sorted(estimates.approx_rul_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in deciles] == [
        (percentile, len(ruls)) for percentile in range(10, 100, 10) if ruls
    ]
    assert_quantiles(
        [row.rul for row in deciles], [row.percentile / 100 for row in deciles], ruls
    )


def test_approx_sensor_quantiles(spark, data_dir):
    values_sql = f"""WITH {LABELLED_CTE} SELECT {HEALTH_STATUS_CASE}, channel, count(*), list(value)
                 FROM {unpivot_sql("labelled", CHANNELS)} WHERE value NOTNULL GROUP BY ALL ORDER BY 1, 2"""
    quantile_rows = sorted(estimates.approx_sensor_quantiles(spark, data_dir).collect())
    for actual, expected in zip(
        quantile_rows, fetch_sql_rows(data_dir, values_sql), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert_quantiles(actual[3:], [0.05, 0.5, 0.95], expected[3])


def test_approx_error_quantiles(spark, data_dir):
    errors_sql = f"WITH {EVALUATED_FORECASTS_CTE} SELECT model_version, list(abs(predicted_rul - rul)) FROM judged GROUP BY ALL"
    errors = dict(fetch_sql_rows(data_dir, errors_sql))
    quantile_rows = estimates.approx_error_quantiles(spark, data_dir).collect()
    assert {row.model_version: row.n_forecasts for row in quantile_rows} == {
        key: len(errors[key]) for key in errors
    }
    for row in quantile_rows:
        assert_quantiles(row[2:], [0.5, 0.9, 0.99], errors[row.model_version])


def test_quantiles_stay_accurate_after_two_level_sketch_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 4)
    probabilities = [0.01, 0.5, 0.99]
    [row] = sketches.quantiles(
        spark.range(500_000, numPartitions=16), [], ["id"], probabilities
    ).collect()
    assert row.n_values == 500_000
    assert_quantiles(row.quantiles, probabilities, range(500_000))


def test_row_split_ratio_is_uniform_across_table(spark, data_dir):
    rows = features.split_rows(spark, data_dir).toPandas().sort_values("reading_id")
    assert [(len(rows),)] == fetch_sql_rows(
        data_dir, f"WITH {LABELLED_CTE} SELECT count(*) FROM labelled"
    )
    largest_engine_splits = rows.split[rows.engine_id.isin(rows.engine_id.mode())]
    for splits in [
        rows.split,
        largest_engine_splits,
        *np.array_split(rows.split.to_numpy(), 10),
    ]:
        assert_test_share_near_one_fifth(splits)


def test_each_engine_is_assigned_to_one_split(spark, data_dir):
    engine_splits = sorted(
        features.split_engines(spark, data_dir)
        .select("engine_id", "split")
        .distinct()
        .collect()
    )
    assert len(engine_splits) == len(dict(engine_splits))
    splits = [split for _, split in engine_splits]
    for subset in [splits, *np.array_split(splits, 2)]:
        assert_test_share_near_one_fifth(subset)
