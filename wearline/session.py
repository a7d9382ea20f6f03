"""SparkSession setup for the CLI, and helpers for submitting work to any session."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Applied only to keys not already set by spark-submit or spark-defaults.conf.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "wearline") -> SparkSession:
    """Build a session with the web UI disabled. The deployment sets the master, memory and checkpoint directory."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    defaults = dict(SESSION_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    deployment_conf = SparkConf()
    for key, value in defaults.items():
        if not deployment_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_executor_heap_bytes(spark: SparkSession) -> int:
    """Return the total heap size of the application's current executors, in bytes."""
    sc = spark._jsc.sc()
    if is_local(spark):
        return sc.getConf().getSizeAsBytes("spark.driver.memory", "1g")
    # Exclude the driver, which getExecutorMemoryStatus also lists.
    num_executors = max(1, sc.getExecutorMemoryStatus().size() - 1)
    return num_executors * sc.getConf().getSizeAsBytes("spark.executor.memory", "1g")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores, and return their results."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as one per feature or fold.

    Arrow transfers the data directly to the JVM, whereas a plain list would start Python workers on every read.
    """
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)
