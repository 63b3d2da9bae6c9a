"""Write a stream to a table store, committing each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waypost.runtime.checkpoints import is_local_mode, short_lived_pins
from waypost.sources.store import Change, TableStore

# Unless the session overrides these, keep state on disk in RocksDB and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a starting query clones the session."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and the default of 200 is excessive on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``step`` function that turns each micro-batch into table changes."""

    source: DataFrame
    step: Callable[[DataFrame, TableStore], Mapping[str, Change]]

    def start(self, store: TableStore, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. It triggers every ``interval``, or without one stops once caught up.

        The streaming checkpoint is kept inside the store. After a restart Spark may replay the last
        batch, so the batch id is checked against the store to keep commits idempotent.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if store.has_batch(f"stream-{batch_id}"):
                # Upstream stateful operators must still process the batch to rebuild their state.
                batch.write.format("noop").mode("append").save()
                return
            with short_lived_pins(store.spark):
                store.commit(f"stream-{batch_id}", **self.step(batch, store))

        writer = self.source.writeStream.foreachBatch(commit_batch).option(
            "checkpointLocation", f"{store.path}/stream"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _apply_state_defaults(self.source.sparkSession):
            return writer.start()

    def catch_up(self, store: TableStore) -> TableStore:
        """Process all available data and return the store."""
        self.start(store).awaitTermination()
        return store
