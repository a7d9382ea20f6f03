"""Low-cost monitoring queries: approximate distinct counts and quantiles computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import sketches
from wearline.operators.labels import (
    compute_engine_lifetimes,
    label_rul,
    select_usable_readings,
)
from wearline.plans.dashboard import labelled_readings
from wearline.queries.inputs import read_evaluated_forecasts, read_service_fleet
from wearline.schema import CHANNELS
from wearline.sources.tables import read_table


def approx_active_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active engines and distinct cycles flown per month."""
    sources = ("train_telemetry", "test_telemetry")
    return sketches.estimate_monthly_activity(
        {name: read_table(spark, data_dir, name) for name in sources}
    )


def approx_rul_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of remaining useful life (RUL) across all labelled in-service readings."""
    return sketches.estimate_rul_deciles(
        labelled_readings(*read_service_fleet(spark, data_dir))
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each channel by health status."""
    telemetry = read_table(spark, data_dir, "train_telemetry")
    return sketches.estimate_sensor_quantiles(
        label_rul(
            select_usable_readings(telemetry, CHANNELS),
            compute_engine_lifetimes(telemetry),
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical and tail forecast error of each logged model."""
    return sketches.estimate_error_quantiles(read_evaluated_forecasts(spark, data_dir))
