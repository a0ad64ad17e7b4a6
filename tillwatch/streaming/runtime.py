"""Start and supervise streaming queries."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.conventions import TRIGGER_INTERVAL
from tillwatch.functions.times import format_interval
from tillwatch.session import (
    changed_settings,
    use_default_settings,
    is_local,
    scheduler_pool,
)
from tillwatch.sources import storage
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.tables import WRITE_SETTINGS, batch_dir

ZERO_TRIGGER_INTERVAL = timedelta(0)

BatchWriter = Callable[[DataFrame, int], None]

_POLL_SECONDS, _WATCH_SECONDS = 0.05, 5
_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"

# Queries copy the session config at startup, so they must not modify it concurrently.
_QUERY_START_LOCK = Lock()

_QUERY_DEFAULTS = WRITE_SETTINGS | {
    # Merge sessions before the shuffle to avoid sending all of a hot key's rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A micro-batch is cached for seconds; compressing it costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# For queries whose state grows with traffic and would not fit in executor heap memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Runtime:
    """Checkpoint, trigger and state store configuration for streaming queries.

    With `drain`, a query processes all available data and terminates; otherwise it triggers every
    `interval` until stopped.

    The state partition count and state store provider are fixed in the checkpoint when a query
    first starts. `state_partitions` defaults to the number of shuffle partitions. State that grows
    with traffic is stored in RocksDB unless `state_on_heap` is set, which is faster but risks
    running out of memory.
    """

    spark: SparkSession
    checkpoint_dir: str
    interval: timedelta = TRIGGER_INTERVAL
    drain: bool = False
    state_partitions: int | None = None
    state_on_heap: bool = False

    def without_pause(self) -> "Runtime":
        """Return a copy with a zero trigger interval, so batches run back to back."""
        return replace(self, interval=ZERO_TRIGGER_INTERVAL)

    def folder(self, name: str) -> str:
        """Return the checkpoint directory for the named query."""
        return f"{self.checkpoint_dir}/{name}"

    def pinned(self, name: str, value: Any) -> Any:
        """Return a setting that checkpoints depend on, persisting `value` only on the first run."""
        return storage.pinned(self.spark, f"{self.folder(name)}.json", value)

    def appender(self, name: str, target: Endpoint, partition_col: str) -> BatchWriter:
        """Return the named query's `foreachBatch` function for idempotent appends to `target`."""
        owned_dirs = storage.OwnedDirectories(self.spark)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so include the query ID to keep names unique.
            query_id = json.loads(
                storage.read_text(self.spark, f"{self.folder(name)}/metadata")
            )["id"]
            if target.is_files:
                owned_dirs.release(batch_dir(target.path, f"{query_id}-{batch_id - 2}"))
                owned_dirs.claim(batch_dir(target.path, f"{query_id}-{batch_id}"))
            target.append_once(batch_df, f"{query_id}-{batch_id}", partition_col)

        return append_batch

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        large_state: bool = False,
        emits_on_watermark: bool = False,
    ) -> StreamingQuery:
        """Start a query, or resume it from the checkpoint for `name`.

        No-data micro-batches are only needed when `emits_on_watermark` is set; other queries evict
        state in the next batch that has data.
        """
        use_rocksdb = large_state and not self.state_on_heap
        defaults = _QUERY_DEFAULTS | (_ROCKSDB_STATE_SETTINGS if use_rocksdb else {})
        if is_local(self.spark):
            # State partitions are never coalesced, and a local session has a fixed core count.
            defaults[_SHUFFLE_PARTITIONS_CONF_KEY] = str(
                self.spark.sparkContext.defaultParallelism
            )
        overrides = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                emits_on_watermark
            ).lower()
        }
        if self.state_partitions:
            overrides[_SHUFFLE_PARTITIONS_CONF_KEY] = str(self.state_partitions)
        if self.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        with (
            _QUERY_START_LOCK,
            use_default_settings(self.spark, defaults),
            changed_settings(self.spark, overrides),
            scheduler_pool(self.spark, name),
        ):
            return writer.start(
                queryName=self.folder(name), checkpointLocation=self.folder(name)
            )


@contextmanager
def all_or_none() -> Iterator[list[StreamingQuery]]:
    """Yield a list for collecting started queries, and stop them all if the block raises."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    except BaseException:
        stop_all(queries)
        raise


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until each running query, in turn, has processed all available source data."""
    for query in queries:
        # Call twice: a source poll that began before this call can end the first wait early.
        query.processAllAvailable()
        query.processAllAvailable()


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Stop the queries. They can be resumed from their checkpoints."""
    for query in queries:
        query.stop()


def supervise(
    queries: Sequence[StreamingQuery],
    until_all_end: bool = False,
    monitor: Callable[[], None] = lambda: None,
) -> None:
    """Block until any query terminates (or all, with `until_all_end`), then stop the rest.

    Query failures are raised immediately. `monitor` is called every few seconds, and once more
    after shutdown unless a query has failed.
    """
    is_finished = all if until_all_end else any
    last_check = time.monotonic()
    try:
        while not is_finished(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            if time.monotonic() - last_check > _WATCH_SECONDS:
                monitor()
                last_check = time.monotonic()
    finally:
        stop_all(queries)
    monitor()
