"""Base class and shared utilities for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from flowlens.functions.values import quoted
from flowlens.schema import TABLE_SCHEMAS
from flowlens.sources.storage import Location

_FILES_PER_BATCH = 10_000
_query_start_lock = threading.Lock()

# State may never expire, so use RocksDB to keep it on disk rather than on the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With fallocate, each state file preallocates far more disk space than it needs while being written.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Changelog checkpointing makes frequent micro-batches cheap, but every restart replays the changelog.
# Enable it only for long-running jobs; availableNow runs write snapshots that load without a replay.
_LONG_RUNNING_DEFAULTS = _STATE_DEFAULTS | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Streams files from an inbox folder and stores its checkpoint and output tables in ``folder``.

    After a restart, Spark replays an unfinished micro-batch with the same batch id. Table writes
    are idempotent per batch id, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def stream(self, inbox: Location) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    def start(self, inbox: Location, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep triggering at the ``every`` interval if given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _query_start_lock, _apply_state_defaults(
            self.spark, _LONG_RUNNING_DEFAULTS if every else _STATE_DEFAULTS
        ):
            return (
                self.stream(inbox)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", (self.folder / "checkpoint").path)
                .trigger(**trigger)
                .foreachBatch(self.process)
                .start()
            )


@contextmanager
def _apply_state_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys while a query starts and copies the session config."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that splits a large backlog across multiple micro-batches."""
    return spark.readStream.option("maxFilesPerTrigger", _FILES_PER_BATCH)


def read_table_stream(inbox: Location, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from a folder using the table's declared schema."""
    reader = create_inbox_reader(inbox.spark).schema(TABLE_SCHEMAS[table_name])
    return reader.option("recursiveFileLookup", True).parquet(inbox.literal)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, regardless of how late duplicates arrive. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key
    does not cause task skew. A row is emitted only if all its occurrences so far are in one micro-batch.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*map(quoted, stream_df.columns))
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .where("_new")
        .drop("_new")
    )


def consume_batch(batch_df: DataFrame) -> None:
    """Evaluate a replayed micro-batch whose output is already committed, so the state store is still updated."""
    batch_df.write.format("noop").mode("append").save()
