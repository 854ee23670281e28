"""Base class and helpers for streaming jobs: file source, checkpointing and exactly-once batch writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from diurnal.sources.feed import FEED_SCHEMA
from diurnal.sources.versioned import CommitMarkers, VersionedTable

BATCH_MARKER = "batch"

# State grows with the feed, so store it on disk rather than on the heap. Explicit session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevents jobs started from different threads from mistaking each other's temporary defaults for session settings.
_SETTINGS_LOCK = threading.Lock()


class StreamJob(ABC):
    """A job that streams files from an input directory and stores its checkpoint and tables under `path`.

    After a failure, Spark retries the unfinished batch with the same batch ID. Each table commits that ID atomically
    with the batch's rows, so the batch is applied exactly once. The checkpoint and tables must therefore be kept
    together: to reprocess from scratch, use a new `path`.

    The number of state store partitions comes from `spark.sql.shuffle.partitions` on the first run. It is then fixed
    by the checkpoint, so size it for the feed's eventual volume.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the input stream. By default, reads feed messages from Parquet files."""
        return reader.schema(FEED_SCHEMA).parquet(input_dir)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval `every` (e.g. "1 minute"), or `availableNow` if unset."""
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(self.read(reader, input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
        )
        # A query copies the session configuration at startup, so the defaults only need to be set temporarily.
        with _temporary_conf_defaults(self.spark, STATE_DEFAULTS):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def _table(
        self,
        name: str,
        schema: str,
        partition_by: Column | None = None,
        rebalance: bool = True,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/{name}", schema, partition_by, rebalance
        )


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch has not yet been committed to the table."""
    return table.marks.get(BATCH_MARKER, -1) < batch_id


def batch_markers(batch_id: int) -> CommitMarkers:
    """Return the commit markers that record a batch as committed."""
    return {BATCH_MARKER: batch_id}


def append_idempotent(
    table: VersionedTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch unless it has already been committed to the table."""
    if is_batch_pending(table, batch_id):
        table.append(batch_df, batch_markers(batch_id))
    else:
        write_noop(batch_df)


def upsert_idempotent(
    table: VersionedTable, batch_df: DataFrame, keys: tuple[str, ...], batch_id: int
) -> None:
    """Upsert a batch unless it has already been committed to the table."""
    if is_batch_pending(table, batch_id):
        table.upsert(batch_df, keys, batch_markers(batch_id))
    else:
        write_noop(batch_df)


def write_noop(batch_df: DataFrame) -> None:
    """Evaluate a batch without storing it. A stateful query commits its state only when its output is consumed."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
