"""Shared query inputs derived from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wearline.models.settings import QUICK_FOREST, ForestSettings
from wearline.operators.dashboard import summarize_fleet
from wearline.operators.features import training_features
from wearline.operators.forecasts import (
    join_ground_truth,
    get_successful_forecasts,
    get_failure_cycles,
)
from wearline.operators.labels import compute_service_lifetimes, select_usable_readings
from wearline.plans.training import train_model
from wearline.sources.tables import read_table
from wearline.sources.text import parse_label_lines
from wearline.workspace import generate_shared_path


def read_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_features(read_table(spark, data_dir, "train_telemetry"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_label_lines(read_table(spark, data_dir, "rul_lines"))


def read_service_fleet(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the in-service reading keys and the per-engine lifetimes from ``compute_service_lifetimes``."""
    readings = select_usable_readings(read_table(spark, data_dir, "test_telemetry"))
    return readings, compute_service_lifetimes(readings, read_labels(spark, data_dir))


def read_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lifetimes = read_service_fleet(spark, data_dir)
    return summarize_fleet(lifetimes)


def read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_failure_cycles(read_table(spark, data_dir, "train_telemetry"))


def read_evaluated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful forecasts for engines that have since failed, joined with the ground-truth RUL."""
    successful_forecasts = get_successful_forecasts(
        read_table(spark, data_dir, "forecast_log")
    )
    return join_ground_truth(successful_forecasts, read_failures(spark, data_dir))


def train_and_save_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = QUICK_FOREST,
) -> str:
    """Train and save a random forest on the run-to-failure fleet and return the model directory."""
    model_dir = f"{output_dir or generate_shared_path(spark, 'training')}/model"
    train_model(read_training_features(spark, data_dir), model_dir, settings)
    return model_dir
