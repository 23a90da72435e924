"""Base classes that manage a streaming job's output folder, checkpoint and query lifecycle."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feeline.frames import empty_frame
from feeline.session import ROCKSDB_STATE_STORE, STATE_STORE_SETTING
from feeline.sources.scratch import cached
from feeline.sources.tables import Partitioning, Table

# Each micro-batch adds a folder to every partition it appends to. Compact at this threshold.
FOLDERS_PER_COMPACTION = 64

# Store state on executor disks, with a fixed memory limit shared across state partitions.
_ROCKSDB_SETTINGS = {
    STATE_STORE_SETTING: ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count costs a lookup on every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


def get_min_timestamp_literal(df: DataFrame, timestamp_col: str) -> str | None:
    """Return the minimum timestamp, if any, as a SQL literal that enables data skipping."""
    micros = df.selectExpr(f"unix_micros(min({timestamp_col}))").first()[0]
    return None if micros is None else f"timestamp_micros({micros})"


def collect_seen_partitions(batch_df: DataFrame) -> set[str]:
    """Collect the distinct values of ``seen_in``, the state that tracks each key's partitions."""
    return {
        partition
        for (partition,) in batch_df.selectExpr("explode(seen_in)").distinct().collect()
    }


class MicroBatchJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``folder``.

    Spark replays interrupted batches. Every write is tagged with its batch id, so tables that
    have already committed the batch skip it.
    """

    def __init__(self, stream_df: DataFrame, folder: str):
        self.stream = stream_df
        self.folder = folder
        self._tables: list[Table] = []

    @property
    def spark(self) -> SparkSession:
        return self.stream.sparkSession

    def start(self, trigger_interval: str) -> StreamingQuery:
        """Start a query that triggers every ``trigger_interval`` (e.g. '1 minute') until stopped."""
        return self._launch(self._writer().trigger(processingTime=trigger_interval))

    def drain(self) -> DataFrame:
        """Process all available input, stop, and return ``result()``."""
        self._launch(self._writer().trigger(availableNow=True)).awaitTermination()
        if not all(table.exists for table in self._tables):
            # No input has arrived yet, so process an empty batch to create the tables.
            self.process(self._no_rows(), None)
        return self.result()

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str | None) -> None:
        """Process one micro-batch, writing to each table once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far. Requires at least one completed micro-batch."""

    def _table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        self._tables.append(Table(self.spark, f"{self.folder}/{name}", partitioning))
        return self._tables[-1]

    def _no_rows(self) -> DataFrame:
        return empty_frame(self.spark, self.stream.schema)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.outputMode("update").foreachBatch(self._apply)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, f"batch-{batch_id}")
        for table in self._tables:
            table.compact(FOLDERS_PER_COMPACTION)


class StatefulJob(MicroBatchJob):
    """A streaming aggregation job. ``process`` receives the updated groups as a cached DataFrame.

    State grows with the input, and Spark's default state store keeps all of it on the heap. The
    query therefore uses RocksDB unless the session configures a provider. An existing checkpoint
    keeps the provider it was created with.
    """

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        conf = self.spark.conf
        # A query copies the session config at startup, so these settings can be unset afterwards.
        with _START_LOCK:
            if conf.get(STATE_STORE_SETTING, None):
                return writer.start()
            unset_keys = [
                key for key in _ROCKSDB_SETTINGS if conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    conf.set(key, _ROCKSDB_SETTINGS[key])
                return writer.start()
            finally:
                for key in unset_keys:
                    conf.unset(key)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query's session disables AQE, including skew handling, so the union moves the
        # batch to the job's session. State is committed only once the batch is fully consumed,
        # which eager caching guarantees even on a replay that skips all table writes.
        with cached(self._no_rows().union(batch_df)) as updates_df:
            super()._apply(updates_df, batch_id)
