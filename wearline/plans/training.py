"""Jobs that train, evaluate and save a model, and score every cycle of the fleet."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, struct

from wearline.functions.draws import SEED, TEST_SHARE
from wearline.functions.values import clamp_rul
from wearline.models import validation
from wearline.models.fitting import (
    SERIAL_FIT_PARTITION_ROWS,
    TrainingSet,
    repartition_for_training,
)
from wearline.models.model import RulModel
from wearline.models.settings import (
    FULL_FOREST,
    BoostingSettings,
    ForestSettings,
    Settings,
)
from wearline.operators.features import get_feature_columns
from wearline.operators.forecasts import count_by_risk_level, with_error_and_risk
from wearline.operators.labels import (
    compute_engine_lifetimes,
    label_rul,
    select_usable_readings,
)
from wearline.operators.metrics import (
    build_maintenance_aggregates,
    build_regression_aggregates,
)
from wearline.schema import READING_KEYS, SENSORS
from wearline.session import run_concurrently, create_small_dataframe
from wearline.sources.files import (
    read_feature_file,
    read_json,
    write_csv,
    write_json,
    write_parquet,
)
from wearline.workspace import materialize

METRICS_SCHEMA = """n_rows bigint, test_rows bigint, train_rmse double, test_rmse double, test_mae double, test_r2 double,
             cv_rmse double, cv_std double, bias double, bias_pct double, early_detection_rate double,
             over_maintenance bigint, under_maintenance bigint, rows_flagged bigint, annual_savings double"""


def fit_model(features: DataFrame, settings: Settings = FULL_FOREST) -> RulModel:
    """Fit a model on the training split of a feature table, as defined by ``settings``."""
    with repartition_for_training(features) as df:
        return TrainingSet.of(
            df.filter(settings.split() == "train"), get_feature_columns(features)
        ).fit(settings)


def train_model(
    features: DataFrame, model_dir: str, settings: Settings = FULL_FOREST
) -> RulModel:
    """Fit a model with :func:`fit_model` and save it to ``model_dir``."""
    model = fit_model(features, settings)
    model.save(features.sparkSession, model_dir)
    return model


def train_and_evaluate(
    features: DataFrame,
    model_dir: str,
    settings: ForestSettings = FULL_FOREST,
    cross_validate: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model like :func:`train_model`, and write its metrics and feature importances alongside it.

    Returns the predictions used to compute the metrics. If ``output_dir`` is set, they come from
    :func:`predict_fleet`, so no row is scored twice. The final fit runs concurrently with the five cross-validation
    fits, memory permitting. If ``cross_validate`` is False, ``cv_rmse`` and ``cv_std`` are null.

    Scoring starts only after all fits finish: its file buffers compete for heap, and its long-running tasks would
    displace training tasks from the executors that cache their data.
    """
    spark = features.sparkSession
    feature_cols = get_feature_columns(features)

    def score_and_evaluate(
        model: RulModel, df: DataFrame
    ) -> tuple[DataFrame, Row, Row]:
        scored = (
            predict_fleet(features, model, output_dir)
            if output_dir
            else _score_features(df, model)
        )
        aggs = [count("*").alias("n_rows"), *build_regression_aggregates()]
        maintenance_agg = struct(*build_maintenance_aggregates()).alias("upkeep")
        train = scored.filter("split = 'train'")
        test = scored.filter("split = 'test'")
        return scored, *run_concurrently(
            spark, train.agg(*aggs).first, test.agg(*aggs, maintenance_agg).first
        )

    def fit_and_save(df: DataFrame) -> RulModel:
        model = TrainingSet.of(
            df.filter(settings.split() == "train"), feature_cols
        ).fit(settings)
        model.save(spark, model_dir)
        write_importances(spark, model, model_dir)
        return model

    def run_cv(df: DataFrame) -> Sequence[float | None]:
        if not cross_validate:
            return None, None
        fold_metrics = validation.cross_validate(
            df.filter(settings.split() == "train"), feature_cols, settings
        )
        write_csv(fold_metrics, model_dir, "cross_validation")
        return fold_metrics.select("cv_rmse", "cv_std").first()

    with repartition_for_training(features) as partitioned:
        model, cv_metrics = run_concurrently(
            spark, partial(fit_and_save, partitioned), partial(run_cv, partitioned)
        )
        predictions, train_metrics, test_metrics = score_and_evaluate(
            model, partitioned
        )
    row_counts = (train_metrics.n_rows + test_metrics.n_rows, test_metrics.n_rows)
    scores = (
        train_metrics.rmse,
        test_metrics.rmse,
        test_metrics.mae,
        test_metrics.r2,
        *cv_metrics,
    )
    write_json(
        create_small_dataframe(
            spark, [(*row_counts, *scores, *test_metrics.upkeep)], METRICS_SCHEMA
        ),
        model_dir,
        "metrics",
    )
    return predictions


def read_metrics(spark: SparkSession, model_dir: str) -> DataFrame:
    return read_json(spark, f"{model_dir}/metrics", METRICS_SCHEMA)


def write_importances(
    spark: SparkSession, model: RulModel, model_dir: str
) -> DataFrame:
    importances = model.importance_table(spark)
    write_csv(
        importances.select("feature", "importance"), model_dir, "feature_importance"
    )
    return importances


def predict_fleet(features: DataFrame, model: RulModel, output_dir: str) -> DataFrame:
    """Score a feature table and write the predictions and the row count per risk level.

    The predictions are materialized once to a shared table, which is returned to avoid re-parsing the CSV.
    """
    predictions = materialize(
        _score_features(features, model), "predictions", measurements=True
    )
    run_concurrently(
        features.sparkSession,
        lambda: write_csv(predictions, output_dir, "fleet_predictions"),
        lambda: write_csv(
            count_by_risk_level(predictions), output_dir, "risk_level_counts"
        ),
    )
    return predictions


def parse_feature_file(spark: SparkSession, feature_dir: str) -> DataFrame:
    """Materialize a feature file as a shared table so that repeated reads do not re-parse it."""
    return materialize(
        read_feature_file(spark, feature_dir), "features", measurements=True
    )


def train_and_score_fleet(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    output_dir: str,
    settings: ForestSettings = FULL_FOREST,
    cross_validate: bool = True,
) -> DataFrame:
    """Train, evaluate and score on a feature file with arbitrary feature columns. Returns the fleet predictions."""
    return train_and_evaluate(
        parse_feature_file(spark, feature_dir),
        model_dir,
        settings,
        cross_validate,
        output_dir,
    )


def train_on_feature_file(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    output_dir: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Run :func:`train_and_score_fleet` with a custom test share and no cross-validation, for feature experiments."""
    run_settings = replace(settings, test_share=test_share, seed=seed)
    return train_and_score_fleet(
        spark, feature_dir, model_dir, output_dir, run_settings, cross_validate=False
    )


def train_vector_model(
    telemetry: DataFrame, model_dir: str, settings: Settings = FULL_FOREST
) -> RulModel:
    """Fit the model for positional requests (all raw sensors, then the cycle) on all usable readings.

    If there are no usable readings, no model is saved, so requests keep receiving the fallback response.
    """
    labelled = label_rul(
        select_usable_readings(telemetry, SENSORS), compute_engine_lifetimes(telemetry)
    )
    features = labelled.selectExpr(
        *READING_KEYS, "rul", *SENSORS, "double(cycle) AS time_in_cycles"
    )
    model = fit_model(features, replace(settings, test_share=0))
    if model.members:
        model.save(telemetry.sparkSession, model_dir)
    return model


def train_boosted(
    features: DataFrame, model_dir: str, output_dir: str, settings: BoostingSettings
) -> DataFrame:
    """Fit and save a gradient-boosted tree model, score every row and write the test metrics.

    Unlike a random forest, boosting can predict a negative RUL, so predictions are clamped at zero.
    """
    model = train_model(features, model_dir, settings)
    scored = model.predict(features.withColumn("split", settings.split()))
    clamped = scored.select(
        *READING_KEYS,
        "rul",
        "split",
        clamp_rul(col("predicted_rul")).alias("predicted_rul"),
    )
    predictions = write_parquet(clamped, output_dir, "boosted_predictions")
    write_json(
        predictions.filter("split = 'test'").agg(*build_regression_aggregates()),
        model_dir,
        "test_accuracy",
    )
    return predictions


def validate_by_engine(
    features: DataFrame, output_dir: str, settings: Settings = FULL_FOREST
) -> DataFrame:
    """Run group k-fold cross-validation by engine and write the out-of-fold predictions and per-fold errors."""
    with repartition_for_training(features) as df:
        scored = validation.out_of_fold_predictions(
            df, get_feature_columns(features), settings, "engine_id"
        )
        output_df = scored.select(
            *READING_KEYS, "rul", "fold", "predicted_rul", "baseline_rul"
        )
        predictions = write_parquet(output_df, output_dir, "out_of_fold_predictions")
    write_csv(validation.fold_errors(predictions), output_dir, "fold_errors")
    return predictions.drop("baseline_rul")


def tune_forest(
    features: DataFrame, model_dir: str, settings: ForestSettings = FULL_FOREST
) -> DataFrame:
    """Grid search over tree depth and leaf size, and save the best forest with the search results."""
    with repartition_for_training(features) as df:
        best_model, grid_results = validation.tune_forest(
            df, get_feature_columns(features), settings
        )
    best_model.save(features.sparkSession, model_dir)
    return write_csv(grid_results, model_dir, "tuning")


def eliminate_sensors(
    features: DataFrame, model_dir: str, settings: ForestSettings = FULL_FOREST
) -> DataFrame:
    """Save the forest that maintains accuracy with the fewest features, along with each feature elimination step."""
    with repartition_for_training(features, SERIAL_FIT_PARTITION_ROWS) as df:
        reduced_model, steps = validation.eliminate_features(
            df, get_feature_columns(features), settings
        )
    reduced_model.save(features.sparkSession, model_dir)
    return write_csv(steps, model_dir, "elimination")


def _score_features(features: DataFrame, model: RulModel) -> DataFrame:
    return with_error_and_risk(
        model.predict(features.withColumn("split", model.settings.split()))
    )
