"""Shared fixtures: a local Spark session, a small model, and config overrides that force large-table code paths."""

import pytest
from pyspark.sql import SparkSession

from tests.samples import SMALL_FOREST, make_df, make_small_fleet
from tests.support import LARGE_DATA_CONF, restore_settings
from wearline.operators.features import training_features
from wearline.plans.training import train_model
from wearline.workspace import materialize


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Reduce compilation overhead, which exceeds execution time on tables this small.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    restore_settings(spark, original_conf)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def small_features(spark):
    return materialize(
        training_features(make_df(spark, make_small_fleet())), "features"
    )


@pytest.fixture(scope="session")
def model_dir(small_features, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("model"))
    train_model(small_features, output_dir, SMALL_FOREST)
    return output_dir
