"""Test the memory budget for model fitting and the number of passes over the training data."""

import time
from dataclasses import replace

import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests.samples import SMALL_FOREST
from tests.support import assert_same_rows, read_csv_records
from wearline.models.fitting import TrainingSet, repartition_for_training
from wearline.models.model import RulModel
from wearline.models.pruning import prune_forest
from wearline.plans import training
from wearline.schema import MODEL_FEATURES
from wearline.session import get_executor_heap_bytes
from wearline.sources.files import write_csv

LOW_FIT_MEMORY_CONF = {"spark.wearline.fitHeapShare": "1e-9"}


@pytest.fixture
def fits_at_once(monkeypatch):
    """Record the number of concurrent fits shortly after each fit starts."""
    active_fits = []
    concurrency_counts = []
    original_fit = RandomForestRegressor.fit

    def fit_with_tracking(estimator, train_df):
        active_fits.append(estimator)
        try:
            time.sleep(0.2)
            concurrency_counts.append(len(active_fits))
            return original_fit(estimator, train_df)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_with_tracking)
    return concurrency_counts


def test_folds_fit_sequentially_with_same_results_under_low_memory(
    small_features, tmp_path, configure, fits_at_once
):
    parallel_df = training.validate_by_engine(
        small_features, str(tmp_path / "together"), SMALL_FOREST
    )
    configure(LOW_FIT_MEMORY_CONF)
    sequential_df = training.validate_by_engine(
        small_features, str(tmp_path / "in_turns"), SMALL_FOREST
    )

    assert max(fits_at_once[:5]) > 1 and fits_at_once[5:] == [1] * 5
    assert_same_rows(sequential_df.collect(), parallel_df.collect())


def test_published_model_and_folds_fit_sequentially_under_low_memory(
    spark, small_features, tmp_path, configure, fits_at_once
):
    configure(LOW_FIT_MEMORY_CONF)
    training.train_and_evaluate(small_features, str(tmp_path), SMALL_FOREST)

    metrics = training.read_metrics(spark, str(tmp_path)).first()
    assert fits_at_once == [1] * 6
    assert metrics.n_rows == small_features.count() and metrics.cv_rmse > 0


def test_training_job_scores_every_row_under_low_memory(
    spark, small_features, tmp_path, configure, fits_at_once
):
    configure(LOW_FIT_MEMORY_CONF)
    write_csv(small_features, str(tmp_path), "features")
    job_dirs = [str(tmp_path / name) for name in ("features", "model", "out")]
    training.train_and_score_fleet(spark, *job_dirs, SMALL_FOREST)

    assert fits_at_once == [1] * 6
    assert (
        len(read_csv_records(tmp_path / "out/fleet_predictions"))
        == small_features.count()
    )


def test_fits_reserve_memory_for_transfers_between_executors(
    spark, small_features, configure, fits_at_once
):
    cached_bytes = small_features.count() * (
        100 + 4 * (len(MODEL_FEATURES) + SMALL_FOREST.trees)
    )
    configure(
        {
            "spark.wearline.fitHeapShare": str(
                3 * cached_bytes / get_executor_heap_bytes(spark)
            )
        }
    )
    with repartition_for_training(small_features) as train_df:
        TrainingSet.of(train_df, MODEL_FEATURES).fit_each([SMALL_FOREST, SMALL_FOREST])

    assert fits_at_once == [1, 1]


def test_tuning_fits_one_forest_per_leaf_size(small_features, tmp_path, fits_at_once):
    trials_df = training.tune_forest(small_features, str(tmp_path), SMALL_FOREST)
    assert len(fits_at_once) == 2 and trials_df.filter("test_rmse > 0").count() == 6


def test_pruned_forest_matches_forest_trained_to_same_depth(
    spark, small_features, tmp_path
):
    with repartition_for_training(small_features) as train_df:
        grid = [replace(SMALL_FOREST, max_depth=depth) for depth in (2, 6, 10)]
        *shallower_models, deepest_model = TrainingSet.of(
            train_df, MODEL_FEATURES
        ).fit_each(grid)

    for expected in shallower_models:
        prune_forest(spark, deepest_model, expected.settings.max_depth).save(
            spark, str(tmp_path)
        )
        pruned = RulModel.load(spark, str(tmp_path))
        assert (
            pruned.settings == expected.settings
            and pruned.members[0].getMaxDepth() == expected.settings.max_depth
        )
        assert pruned.importances() == pytest.approx(expected.importances())
        assert (
            pruned.predict(small_features).collect()
            == expected.predict(small_features).collect()
        )
    with pytest.raises(ValueError):
        prune_forest(spark, deepest_model, 11)
