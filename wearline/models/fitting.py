"""Deterministic model training: the same rows always produce the same trees."""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from threading import Condition

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from wearline.models.model import RulModel, build_feature_vector
from wearline.models.settings import Settings
from wearline.operators.scaling import Moments, Scaler, compute_column_moments
from wearline.schema import READING_KEYS
from wearline.session import get_executor_heap_bytes, run_concurrently
from wearline.workspace import cached

# Every task returns split statistics for all active nodes, so small tables train faster with fewer tasks.
_SMALL_PARTITION_ROWS = 25_000
_SMALL_TABLE_PARTITIONS = 8
_LARGE_PARTITION_ROWS = 1_000_000

# Sequential fits use smaller partitions, since no other job can use the cores left idle by straggler tasks.
SERIAL_FIT_PARTITION_ROWS = 500_000

# Limit concurrent fits, since each one caches its own copy of the training data.
CONCURRENT_FITS_SETTING = "spark.wearline.concurrentFits"
DEFAULT_CONCURRENT_FITS = 6

# Fraction of executor heap available to those copies, cached or in transit: two thirds of Spark's storage memory limit.
FIT_HEAP_SHARE_SETTING = "spark.wearline.fitHeapShare"
DEFAULT_FIT_HEAP_SHARE = 0.4

# Each cached row takes four objects, with an integer for each feature's bin and each tree's bootstrap sample count.
_ROW_OBJECT_BYTES = 100
_INTEGER_BYTES = 4

# A task whose preferred executor is busy runs elsewhere and fetches its entire partition. The sender and receiver then
# hold roughly the same amount again in transfer buffers, which Spark does not track and cannot spill.
_TRANSFER_OVERHEAD_FACTOR = 2

log = logging.getLogger(__name__)

_running_fit_bytes: list[int] = []
_fit_finished = Condition()


def repartition_for_training(
    features: DataFrame, partition_rows: int = _LARGE_PARTITION_ROWS
) -> AbstractContextManager[DataFrame]:
    """Cache the data in balanced partitions with deterministic contents and row order.

    Spark draws bootstrap samples by partition and row position. This layout makes the model reproducible
    regardless of the cluster, input file layout or executor loss. Rows with similar RUL follow similar paths
    through a tree, so sorting by RUL also makes each pass a third faster.

    The cache is disk-only, which leaves executor memory for the copy that a fit scans at every tree level.
    """
    n_rows = features.count()
    n_waves = math.ceil(n_rows / (partition_rows * _SMALL_TABLE_PARTITIONS))
    n_partitions = max(
        1,
        min(
            math.ceil(n_rows / _SMALL_PARTITION_ROWS), n_waves * _SMALL_TABLE_PARTITIONS
        ),
    )
    repartitioned = features.repartition(
        n_partitions, "reading_id"
    ).sortWithinPartitions("rul", *READING_KEYS)
    return cached(repartitioned, StorageLevel.DISK_ONLY)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled data with its fitted imputation and scaling parameters, reusable across fits."""

    rows: DataFrame
    scaler: Scaler
    n_rows: int
    mean_rul: float

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "TrainingSet":
        return cls.from_moments(df, compute_column_moments(df, [*features, "rul"]))

    @classmethod
    def from_moments(
        cls, df: DataFrame, moments: Mapping[str, Moments]
    ) -> "TrainingSet":
        """Build a training set from precomputed moments.

        ``moments`` must cover ``rul`` and the features, in model order, computed over exactly the rows of ``df``.
        """
        feature_moments = dict(moments)
        label_moments = feature_moments.pop("rul")
        return cls(
            df,
            Scaler.from_moments(feature_moments).repeatable(),
            label_moments.n_present,
            label_moments.mean,
        )

    def fit(self, settings: Settings) -> RulModel:
        return self.fit_each([settings])[0]

    def fit_each(self, grid: Sequence[Settings]) -> list[RulModel]:
        """Fit one model per ``grid`` entry on the full training set. If the set is empty, the models have no trees."""
        if self.n_rows == 0:
            log.warning("there are no labelled rows to train on")
            return [RulModel(self.scaler, settings, ()) for settings in grid]
        estimator_groups = [settings.estimators() for settings in grid]
        # Cache the input, since an estimator scans it three times before building the first node.
        with cached(
            self.rows.select(build_feature_vector(self.scaler), "rul"),
            StorageLevel.DISK_ONLY,
        ) as train_df:
            fit_tasks = [
                partial(self._fit_member, estimator, train_df)
                for estimator in chain(*estimator_groups)
            ]
            fitted = iter(run_concurrently(self.rows.sparkSession, *fit_tasks))
        return [
            RulModel(self.scaler, settings, tuple(islice(fitted, len(group))))
            for settings, group in zip(grid, estimator_groups)
        ]

    def _fit_member(self, estimator: Estimator, train_df: DataFrame) -> Model:
        n_subsamples = (
            estimator.getOrDefault("numTrees") if estimator.hasParam("numTrees") else 1
        )
        row_bytes = _ROW_OBJECT_BYTES + _INTEGER_BYTES * (
            len(self.scaler.features) + n_subsamples
        )
        with _reserve_fit_memory(
            train_df.sparkSession, self.n_rows * row_bytes * _TRANSFER_OVERHEAD_FACTOR
        ):
            return estimator.fit(train_df)


@contextmanager
def _reserve_fit_memory(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Block until a fit can reserve a concurrency slot and ``n_bytes``. A fit over the memory budget runs alone."""
    max_fits = int(
        spark.conf.get(CONCURRENT_FITS_SETTING, str(DEFAULT_CONCURRENT_FITS))
    )
    heap_fraction = float(
        spark.conf.get(FIT_HEAP_SHARE_SETTING, str(DEFAULT_FIT_HEAP_SHARE))
    )

    def has_capacity() -> bool:
        free_bytes = heap_fraction * get_executor_heap_bytes(spark) - sum(
            _running_fit_bytes
        )
        return not _running_fit_bytes or (
            len(_running_fit_bytes) < max_fits and n_bytes <= free_bytes
        )

    with _fit_finished:
        _fit_finished.wait_for(has_capacity)
        _running_fit_bytes.append(n_bytes)
    try:
        yield
    finally:
        with _fit_finished:
            _running_fit_bytes.remove(n_bytes)
            _fit_finished.notify_all()
