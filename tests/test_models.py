"""Tests for model training, persistence and validation on a small fleet."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import avg, expr, rand

from tests.samples import SMALL_FOREST, make_df, make_small_fleet
from tests.support import assert_same_rows
from wearline.models import settings
from wearline.models.fitting import (
    CONCURRENT_FITS_SETTING,
    TrainingSet,
    repartition_for_training,
)
from wearline.models.linear import RIDGE_PENALTY, fit_ridge_weights
from wearline.models.model import NoTrainingRowsError, RulModel
from wearline.operators.labels import select_usable_readings
from wearline.operators.scaling import (
    Scaler,
    compute_column_moments,
    compute_leave_group_out_moments,
)
from wearline.plans.training import train_vector_model
from wearline.schema import MODEL_FEATURES, SENSORS

GROUPED_FOREST = replace(SMALL_FOREST, trees=50, max_depth=3)


def fit(features, model_settings=SMALL_FOREST) -> RulModel:
    with repartition_for_training(features) as train_df:
        return TrainingSet.of(train_df, MODEL_FEATURES).fit(model_settings)


def predictions(model, features) -> dict[int, float]:
    return dict(model.predict(features).select("reading_id", "predicted_rul").collect())


def test_training_is_independent_of_row_order(small_features):
    shuffled = small_features.orderBy(rand(1)).repartition(3)
    assert predictions(fit(shuffled, GROUPED_FOREST), small_features) == predictions(
        fit(small_features, GROUPED_FOREST), small_features
    )


@pytest.mark.parametrize(
    "chosen", [GROUPED_FOREST, settings.BoostingSettings(trees=3, max_depth=2)]
)
def test_save_replaces_previous_model_and_preserves_predictions(
    spark, small_features, model_dir, tmp_path, chosen
):
    RulModel.load(spark, model_dir).save(spark, str(tmp_path))
    model = fit(small_features, chosen)
    model.save(spark, str(tmp_path))

    loaded = RulModel.load(spark, str(tmp_path))

    assert (loaded.settings, loaded.scaler, loaded.features) == (
        chosen,
        model.scaler,
        MODEL_FEATURES,
    )
    assert predictions(loaded, small_features) == predictions(model, small_features)


def test_uncommitted_model_is_not_loaded(spark, tmp_path):
    (tmp_path / "version=1").mkdir()
    with pytest.raises(FileNotFoundError):
        RulModel.load(spark, str(tmp_path))


def test_model_fitted_on_empty_data_predicts_null_and_cannot_be_saved(
    spark, small_features, model_dir
):
    model = fit(small_features.where("false"))

    assert set(predictions(model, small_features).values()) == {None}
    assert model.importances() == dict.fromkeys(MODEL_FEATURES, 0.0)
    with pytest.raises(NoTrainingRowsError):
        model.save(spark, model_dir)


def test_default_forest_uses_expected_hyperparameters(spark):
    estimators = settings.FULL_FOREST.estimators()
    assert [estimator.getNumTrees() for estimator in estimators] == [
        200 / len(estimators)
    ] * len(estimators)
    assert len({estimator.getSeed() for estimator in estimators}) == len(estimators)
    for estimator in estimators:
        assert (estimator.getMaxDepth(), estimator.getMinInstancesPerNode()) == (20, 4)
        assert (
            estimator.getMinWeightFractionPerNode(),
            estimator.getSubsamplingRate(),
        ) == (0, 1)


@pytest.fixture
def fitted_rows(monkeypatch):
    """Record the input row count of each RandomForestRegressor.fit call."""
    row_counts = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, train_df):
        row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    return row_counts


def test_each_ensemble_member_is_fitted_on_all_training_rows(
    small_features, fitted_rows, configure
):
    configure({CONCURRENT_FITS_SETTING: "1"})
    model = fit(small_features, GROUPED_FOREST)

    assert fitted_rows == [small_features.count()] * 2
    assert [member.getMinInstancesPerNode() for member in model.members] == [4, 4]
    assert sum(model.importances().values()) == pytest.approx(1)


def test_vector_model_and_imputation_means_use_all_usable_rows(
    spark, tmp_path, fitted_rows
):
    telemetry = make_df(
        spark, [*make_small_fleet(), {"reading_id": 0, "cycle": 1, "sensor_2": 1e9}]
    )

    model = train_vector_model(telemetry, str(tmp_path), SMALL_FOREST)

    usable = select_usable_readings(telemetry, SENSORS)
    assert fitted_rows == [usable.count()]
    means = usable.agg(*map(avg, [*SENSORS, "cycle"])).first()
    assert [scale.mean_value for scale in model.scaler.scales] == pytest.approx(
        list(means)
    )


def test_leave_group_out_moments_match_direct_computation(small_features):
    df = small_features.withColumn("side", expr("engine_id DIV 8"))
    pooled, _ = compute_leave_group_out_moments(df, MODEL_FEATURES, "side", [1, 2])
    direct = compute_column_moments(df.where("side <> 1"), MODEL_FEATURES)

    assert_same_rows(
        *(
            [(name, *vars(stats).values()) for name, stats in moments.items()]
            for moments in (pooled, direct)
        )
    )
    assert (pooled["op_setting_3"].mean, pooled["op_setting_3"].variance) == (
        100.1,
        0.0,
    )


def test_scaler_round_trips_through_table(spark, small_features):
    scaler = Scaler.from_moments(compute_column_moments(small_features, MODEL_FEATURES))
    assert Scaler.from_table(scaler.to_table(spark).orderBy("feature")) == scaler


def test_ridge_weights_match_direct_least_squares_solution(small_features):
    dataset = small_features.toPandas()
    inputs = dataset[list(MODEL_FEATURES)].astype(float)
    imputed = inputs.fillna(inputs.mean())
    standardized = (imputed - imputed.mean()) / imputed.std(ddof=0)
    standardized.loc[:, inputs.nunique() < 2] = 0.0
    design_matrix = np.vstack(
        [
            standardized,
            math.sqrt(RIDGE_PENALTY * len(dataset)) * np.eye(len(MODEL_FEATURES)),
        ]
    )
    target = np.concatenate(
        [dataset.rul - dataset.rul.mean(), np.zeros(len(MODEL_FEATURES))]
    )
    solution, *_ = np.linalg.lstsq(design_matrix, target)

    moments = compute_column_moments(small_features, MODEL_FEATURES)
    weights = dict(fit_ridge_weights(small_features, moments).collect())

    assert_same_rows(
        weights.items(),
        [("intercept", dataset.rul.mean()), *zip(MODEL_FEATURES, solution)],
    )
    assert weights["op_setting_3"] == weights["sensor_21"] == 0
    assert fit_ridge_weights(small_features.where("false"), moments).isEmpty()
