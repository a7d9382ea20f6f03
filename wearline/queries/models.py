"""Train, validate and apply remaining useful life (RUL) models. Calls share a model only if given its path."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wearline.models import validation
from wearline.models.fitting import repartition_for_training
from wearline.models.linear import fit_ridge_weights
from wearline.models.settings import QUICK_FOREST, BoostingSettings, ForestSettings
from wearline.operators.dashboard import build_drilldown_cards
from wearline.operators.features import compute_feature_moments, training_features
from wearline.operators.labels import select_usable_readings
from wearline.operators.splits import two_sided_share
from wearline.plans import delivery, ingest, serving, training
from wearline.plans.telemetry import store_telemetry
from wearline.queries.inputs import (
    read_labels,
    read_service_summary,
    read_training_features,
    train_and_save_forest,
)
from wearline.schema import MODEL_FEATURES, READING_KEYS
from wearline.session import run_concurrently
from wearline.sources.tables import read_table
from wearline.workspace import generate_shared_path


def train_and_score_fleet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Write the feature file, train a model on it and score every run-to-failure reading."""
    job_dir = output_dir or generate_shared_path(spark, "training")
    ingest.write_feature_file(read_table(spark, data_dir, "train_telemetry"), job_dir)
    feature_dir = f"{job_dir}/{ingest.FEATURE_FILE_NAME}"
    return training.train_and_score_fleet(
        spark, feature_dir, f"{job_dir}/model", job_dir, settings
    ).drop(*MODEL_FEATURES)


def model_metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Train a random forest and return the accuracy, cross-validation and maintenance metrics saved with it."""
    job_dir = output_dir or generate_shared_path(spark, "training")
    training.train_and_evaluate(
        read_training_features(spark, data_dir), f"{job_dir}/model", settings
    )
    return training.read_metrics(spark, f"{job_dir}/model")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Rank features by random forest importance and write the ranking as CSV."""
    job_dir = output_dir or generate_shared_path(spark, "training")
    model = training.train_model(
        read_training_features(spark, data_dir), f"{job_dir}/model", settings
    )
    return training.write_importances(spark, model, f"{job_dir}/model")


def cross_validate_rul(
    spark: SparkSession, data_dir: str, settings: ForestSettings = QUICK_FOREST
) -> DataFrame:
    """Run row-level five-fold cross-validation of the random forest and return the error per fold."""
    with repartition_for_training(read_training_features(spark, data_dir)) as features:
        return validation.cross_validate(features, MODEL_FEATURES, settings)


def cross_validate_by_engine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Return an out-of-fold prediction for every reading, with folds grouped by engine."""
    job_dir = output_dir or generate_shared_path(spark, "validation")
    return training.validate_by_engine(
        read_training_features(spark, data_dir), job_dir, settings
    )


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Compare six hyperparameter combinations on held-out engines and save the best random forest."""
    job_dir = output_dir or generate_shared_path(spark, "training")
    return training.tune_forest(
        read_training_features(spark, data_dir), f"{job_dir}/model", settings
    )


def sensor_elimination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Return the error at each feature elimination step and save the smallest model that remains accurate."""
    job_dir = output_dir or generate_shared_path(spark, "training")
    return training.eliminate_sensors(
        read_training_features(spark, data_dir), f"{job_dir}/model", settings
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Score the updated telemetry with the saved and retrained models, promoting the retrained one if better."""
    job_dir = output_dir or generate_shared_path(spark, "training")
    existing, updates = (
        read_table(spark, data_dir, name)
        for name in ("train_telemetry", "telemetry_updates")
    )
    test_fraction = two_sided_share(
        select_usable_readings(existing.union(updates)),
        settings.test_share,
        settings.seed,
    )
    engine_split_settings = replace(
        settings, split_by="engine_id", test_share=test_fraction
    )
    model_dir, _ = run_concurrently(
        spark,
        lambda: train_and_save_forest(spark, data_dir, job_dir, engine_split_settings),
        lambda: store_telemetry(existing, job_dir),
    )
    return delivery.retrain_and_promote(updates, job_dir, model_dir)


def boosted_rul_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train gradient-boosted trees and score every run-to-failure reading."""
    job_dir = output_dir or generate_shared_path(spark, "training")
    return training.train_boosted(
        read_training_features(spark, data_dir), f"{job_dir}/model", job_dir, settings
    )


def linear_rul_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression for RUL and return its intercept and standardized coefficients."""
    telemetry = read_table(spark, data_dir, "train_telemetry")
    features = training_features(telemetry)
    return fit_ridge_weights(features, compute_feature_moments(telemetry, features))


def score_fleet_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Predict the RUL and risk level for every entry in the valid JSON requests."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    model_dir = model_dir or train_and_save_forest(spark, data_dir, job_dir, settings)
    requests = read_table(spark, data_dir, "fleet_requests")
    return serving.score_fleet_requests(requests, model_dir, job_dir).drop(
        *MODEL_FEATURES
    )


def score_requests_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Predict RUL for complete request entries and report the first missing feature of each incomplete one."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    model_dir = model_dir or train_and_save_forest(spark, data_dir, job_dir, settings)
    return serving.score_requests_strictly(
        read_table(spark, data_dir, "fleet_requests"), model_dir, job_dir
    )


def score_vector_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Return a response for every vector request, using a saved random forest trained on raw sensors and cycle."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    if not model_dir:
        model_dir = f"{job_dir}/positional_model"
        training.train_vector_model(
            read_table(spark, data_dir, "train_telemetry"), model_dir, settings
        )
    return serving.score_vector_requests(
        read_table(spark, data_dir, "vector_requests"), model_dir, job_dir
    )


def score_service_fleet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Predict the RUL of every in-service engine from its latest reading."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    model_dir = model_dir or train_and_save_forest(spark, data_dir, job_dir, settings)
    telemetry = read_table(spark, data_dir, "test_telemetry")
    labels = read_labels(spark, data_dir)
    return serving.score_service_fleet(telemetry, labels, model_dir, job_dir)


def live_engine_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Build a drill-down card for every labelled engine, using a new prediction instead of a logged forecast."""
    predictions = score_service_fleet(spark, data_dir, output_dir, model_dir, settings)
    return build_drilldown_cards(
        read_service_summary(spark, data_dir), predictions
    ).drop("used_fallback")


def rescore_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Score every in-service reading with both the in-memory model and its reloaded copy for comparison."""
    job_dir = output_dir or generate_shared_path(spark, "serving")
    in_memory_model = training.train_model(
        read_training_features(spark, data_dir), f"{job_dir}/model", settings
    )
    features = serving.build_service_features(
        read_table(spark, data_dir, "test_telemetry"), read_labels(spark, data_dir)
    )
    in_memory_predictions = in_memory_model.predict(features).withColumnRenamed(
        "predicted_rul", "unsaved_rul"
    )
    predictions = serving.score_service_history(
        in_memory_predictions, f"{job_dir}/model", job_dir
    )
    return predictions.select(
        *READING_KEYS,
        "rul",
        "predicted_rul",
        "unsaved_rul",
        "prediction_error",
        "risk_level",
    )
