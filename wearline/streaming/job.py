"""Shared support for streaming jobs: checkpointing, idempotent batch writes and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.workspace import scratch_scope

# Deduplication state holds every ID ever seen, which would outgrow the default on-heap state store.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in one directory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Jobs write each batch as a
    numbered part and read only earlier parts, so a replay neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of :meth:`prepare` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. Without one, process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        with _use_state_store_defaults(stream.sparkSession):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch, batch_id)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first record per key, no matter how late duplicates arrive. Only keys are kept in state."""
    return stream.dropDuplicates([key])


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_STORE_DEFAULTS`` not already configured. A query copies them at startup."""
    with _query_start_lock:
        missing_configs = {
            key: value
            for key, value in STATE_STORE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in missing_configs.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in missing_configs:
                spark.conf.unset(key)
