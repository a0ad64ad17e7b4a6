"""Replay retained messages through the streaming jobs to rebuild outputs or test a change."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.conventions import WINDOW
from tillwatch.functions.times import to_micros
from tillwatch.schemas import MESSAGE_SCHEMA
from tillwatch.sources import storage, tables
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.versions import ManifestStore
from tillwatch.streaming.runtime import Runtime, supervise

BYTES_PER_CORE = 128 * 1024 * 1024

# Early in the year 10002: later than any window for an event with a four-digit year.
_MAX_TIMESTAMP_US = 253_466_000_000_000_000
_SEGMENT_COL = "segment"


@dataclass(frozen=True)
class Replay:
    """Replay Parquet tables, keyed by topic name, as streams ordered by their `clock` column.

    Rows not loaded by a previous run in the same `folder` are staged in segments of equal duration
    and published sequentially. The segment count is at least `min_segments` and grows with the
    input to target `BYTES_PER_CORE`. Queries process each segment, stop, and resume from their
    checkpoints for the next, so they never read a partial segment. An interrupted replay resumes
    where it stopped, and rerunning a completed one processes only new rows. The `identity` columns,
    together with `clock`, form the key used to skip rows that were already loaded.
    """

    spark: SparkSession
    folder: str
    topics: Mapping[str, str]
    min_segments: int = 1
    schema: StructType = MESSAGE_SCHEMA
    clock: str = "ingest_ts"
    identity: Sequence[str] = ("msg_partition", "msg_offset")

    @property
    def runtime(self) -> Runtime:
        """The drain-mode runtime that stores checkpoints under the replay directory."""
        return Runtime(self.spark, f"{self.folder}/checkpoints", drain=True)

    def source(self, topic: str) -> Endpoint:
        """Return the endpoint for a topic's source directory, creating the directory if needed."""
        storage.make_dir(self.spark, f"{self.folder}/topics/{topic}")
        return Endpoint(f"{self.folder}/topics/{topic}")

    def stream(self, topic: str) -> DataFrame:
        """Read a topic as a streaming DataFrame."""
        return self.source(topic).read_stream(self.spark, self.schema)

    def output(self, name: str) -> Endpoint:
        """Return the Parquet endpoint for the named replay output."""
        return Endpoint(f"{self.folder}/{name}")

    def play(
        self,
        start_queries: Callable[[Runtime], StreamingQuery | Sequence[StreamingQuery]],
    ) -> None:
        """Replay all rows, calling `start_queries` to start or resume queries for each segment."""

        def process_segment() -> None:
            started = start_queries(self.runtime)
            queries = [started] if isinstance(started, StreamingQuery) else started
            supervise(queries, until_all_end=True)

        self.publish(process_segment)

    def publish(self, on_published: Callable[[], None]) -> None:
        """Publish segments in order, calling `on_published` after each, or once if none remain."""
        pending_segments = defaultdict(dict)
        for load_id in self._loads():
            for topic in self.topics:
                staging_path = self._staged(topic, load_id)
                for index in tables.partitions(self.spark, staging_path, _SEGMENT_COL):
                    pending_segments[f"{load_id}-{index:06d}"][
                        topic
                    ] = f"{staging_path}/{_SEGMENT_COL}={index}"
        for segment in sorted(pending_segments):
            for topic, staging_path in pending_segments[segment].items():
                storage.move(
                    self.spark, staging_path, f"{self.source(topic).path}/{segment}"
                )
            on_published()
        if not pending_segments:
            on_published()

    def ended(self) -> "Replay":
        """Return a scratch replay with copied checkpoints that flushes open state to its outputs.

        Each topic gets an empty sentinel message with a far-future timestamp, which advances the
        watermark past all events and finalizes open windows, sessions and joins. The original
        replay is unaffected and can still accept new rows.
        """
        flush_replay = replace(
            self, folder=storage.create_scratch_dir(self.spark), topics={}
        )
        storage.copy(
            self.spark, self.runtime.checkpoint_dir, flush_replay.runtime.checkpoint_dir
        )
        sentinel_ts = timestamp_micros(lit(_MAX_TIMESTAMP_US)).alias(self.clock)
        for topic in self.topics:
            tables.append(
                self.spark.range(0, 1, 1, 1).select(sentinel_ts),
                flush_replay.source(topic).path,
            )
        return flush_replay

    def _loads(self) -> list[str]:
        """Stage rows from new input files as segments and return all load IDs in order."""
        manifests = ManifestStore(self.spark, self.folder)
        load_ids, files_by_topic = manifests.latest([[], {}])
        topic_dfs, total_bytes = {}, 0
        for topic, path in self.topics.items():
            known_files, files_by_topic[topic] = files_by_topic.get(
                topic, {}
            ), storage.list_data_files(self.spark, path)
            new_files = [
                file
                for file, metadata in files_by_topic[topic].items()
                if known_files.get(file) != metadata
            ]
            if new_files:
                topic_dfs[topic] = self._read(*new_files)
                total_bytes += sum(
                    files_by_topic[topic][file]["length"] for file in new_files
                )
            # Rewritten or compacted files can contain rows that were already loaded.
            if new_files and len(files_by_topic[topic]) - len(new_files) < len(
                known_files
            ):
                loaded_paths = [
                    self.source(topic).path,
                    *(self._staged(topic, load_id) for load_id in load_ids),
                ]
                loaded_df = self._read(
                    *filter(partial(storage.exists, self.spark), loaded_paths)
                )
                topic_dfs[topic] = topic_dfs[topic].join(
                    loaded_df, [*self.identity, self.clock], "anti"
                )
        if not topic_dfs:
            return load_ids

        bytes_per_segment = BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        num_segments = max(
            self.min_segments, math.ceil(total_bytes / bytes_per_segment)
        )
        segment_index = self._segment_of_row(
            reduce(DataFrame.unionByName, topic_dfs.values()), num_segments
        )
        load_id = f"{len(load_ids):06d}-{uuid.uuid4().hex[:8]}"
        for topic, df in topic_dfs.items():
            tables.append(
                df.withColumn(_SEGMENT_COL, segment_index),
                self._staged(topic, load_id),
                _SEGMENT_COL,
            )
        manifests.commit([[*load_ids, load_id], files_by_topic])
        return [*load_ids, load_id]

    def _segment_of_row(self, df: DataFrame, num_segments: int) -> Column:
        """Return each row's segment index. Boundaries fall mid-window to mimic live restarts."""
        if num_segments == 1:
            return lit(0)
        time_us = unix_micros(self.clock)
        start_us, end_us = df.agg(F.min(time_us), F.max(time_us)).fillna(0).first()
        segment_us = (end_us - start_us) // num_segments + 1
        window_us = to_micros(WINDOW)
        if segment_us > window_us:
            start_us = start_us - start_us % window_us + window_us // 2
            segment_us = segment_us - segment_us % window_us
        segment_index = floor((time_us - start_us) / segment_us)
        return greatest(least(segment_index, lit(num_segments - 1)), lit(0))

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _staged(self, topic: str, load_id: str) -> str:
        return f"{self.folder}/unpublished/{topic}/{load_id}"
