"""Intermediate tables in a directory shared by all executors.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor loss, and
downstream reads benefit from column pruning.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wearline.session import is_local
from wearline.sources import filesystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Directories registered for cleanup in each active scratch scope, outermost first.
_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


def generate_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path accessible to all executors."""
    return f"{_shared_folder(spark).rstrip('/')}/wearline-{purpose}-{uuid.uuid4().hex}"


def allocate_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path, cleaned up by the innermost :func:`scratch_scope`. Requires an active scope."""
    scratch_dir = generate_shared_path(spark, purpose)
    _scratch_scopes.get()[-1].append(scratch_dir)
    return scratch_dir


def materialize(
    rows: DataFrame,
    purpose: str,
    outlive_scope: bool = False,
    measurements: bool = False,
) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame backed by the written table.

    The innermost :func:`scratch_scope` deletes the table on exit. Set ``outlive_scope`` when the table is that
    block's result, to defer cleanup to the enclosing scope, if any.
    Set ``measurements`` to disable dictionary encoding, since measurement values have high cardinality.
    """
    spark = rows.sparkSession
    table_dir = generate_shared_path(spark, purpose)
    rows.write.mode("errorifexists").option(
        "parquet.enable.dictionary", not measurements
    ).parquet(table_dir)
    cleanup_scopes = (
        _scratch_scopes.get()[:-1] if outlive_scope else _scratch_scopes.get()
    )
    if cleanup_scopes:
        cleanup_scopes[-1].append(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved so lost partitions can be recomputed."""
    # Identical plans share a cache entry. A unique, always-true filter stops one job from unpersisting another's data.
    isolated_df = rows.filter(f"'{uuid.uuid4().hex}' IS NOT NULL")
    try:
        yield isolated_df.persist(level)
    finally:
        isolated_df.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` and :func:`allocate_scratch_dir` added to this scope."""
    scratch_dirs: list[str] = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), scratch_dirs))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for scratch_dir in scratch_dirs:
            fs, path = filesystem.resolve_hadoop_path(spark, scratch_dir)
            fs.delete(path, True)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wearline-", ignore_cleanup_errors=True)
