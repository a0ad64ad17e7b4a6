"""Streaming deduplication of redelivered payments."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    isnull,
    lag,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.conventions import ARRIVAL_ORDER
from tillwatch.functions.times import (
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
)
from tillwatch.operators import routing
from tillwatch.operators.dashboard import max_timestamp_subquery
from tillwatch.operators.metrics import gateway_metrics
from tillwatch.operators.ordered import first_per_key
from tillwatch.operators.skew import split_hot_keys
from tillwatch.schemas import (
    TIMESTAMP,
    MESSAGE_SCHEMA,
    PAYMENT_SCHEMA,
    PAYMENT_FIELDS,
    STRING,
    schema_of,
)
from tillwatch.sources.endpoints import Endpoint
from tillwatch.streaming.batches import BatchPartitionedTable, build_stateful_writer
from tillwatch.streaming.intake import on_time_events
from tillwatch.streaming.outputs import start_revision_log
from tillwatch.streaming.runtime import Runtime

DEDUP_TTL = timedelta(minutes=2)

DEDUPLICATED_PAYMENT_SCHEMA = StructType(
    [MESSAGE_SCHEMA["msg_partition"], MESSAGE_SCHEMA["msg_offset"], *PAYMENT_SCHEMA]
)
_DEDUP_STATE_SCHEMA = schema_of(event_id=STRING, last_seen=TIMESTAMP)
_METRIC_INPUT_COLS = ("gateway", "status", "amount")


def start_deduplication(
    routed: DataFrame, target: Endpoint, runtime: Runtime, memory: timedelta = DEDUP_TTL
) -> StreamingQuery:
    """Append the accepted payments, deduplicated by event ID with a TTL of `memory`.

    Every occurrence refreshes the TTL, even if dropped, so a repeatedly redelivered message stays
    suppressed. `dropDuplicatesWithinWatermark` would emit it again each time its state expired.
    """
    payments = routing.accepted(routed).select(*ARRIVAL_ORDER, *PAYMENT_FIELDS)
    state_table = BatchPartitionedTable(
        runtime.spark, runtime.folder("recent_ids"), _DEDUP_STATE_SCHEMA
    )
    writer = build_stateful_writer(
        payments, partial(drop_recent, memory=memory), state_table, target
    )
    return runtime.start("deduplication", writer)


def drop_recent(
    payments: DataFrame, recent: DataFrame, memory: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's deduplicated payments and the next state: the unexpired event IDs."""
    period = period_start("ingest_ts", memory)
    new_occurrences = payments.withColumns(
        {"period": period, "last_seen": col("ingest_ts")}
    )
    occurrences = new_occurrences.unionByName(recent, allowMissingColumns=True)
    regular_rows, hot_rows = split_hot_keys(occurrences, ["event_id"])
    deduplicated = _drop_duplicates_within_ttl(regular_rows, memory).union(
        _drop_duplicates_within_ttl(hot_rows, memory)
    )

    expiry_cutoff = shift_timestamp(
        max_timestamp_subquery(occurrences, "last_seen"), -memory
    )
    next_state = (
        occurrences.filter(col("last_seen") >= expiry_cutoff)
        .groupBy("event_id")
        .agg(F.max("last_seen").alias("last_seen"))
    )
    return deduplicated, next_state


def _drop_duplicates_within_ttl(occurrences: DataFrame, memory: timedelta) -> DataFrame:
    """Keep payments whose ID was not seen in the preceding `memory`. State rows have no period.

    Within a period of one TTL, only an ID's first occurrence can be kept. Reducing each period to
    that row and the last-seen time makes a large number of duplicates as cheap as a single one.
    """
    last_seen = F.max("last_seen").alias("last_copy")
    event_window = Window.partitionBy("event_id").orderBy(asc_nulls_first("period"))
    return (
        first_per_key(occurrences, ["event_id", "period"], ARRIVAL_ORDER, last_seen)
        .withColumn(
            "pause", micros_between(lag("last_copy").over(event_window), "ingest_ts")
        )
        .filter(
            isnotnull("period") & (isnull("pause") | (col("pause") > to_micros(memory)))
        )
        .select(*DEDUPLICATED_PAYMENT_SCHEMA.names)
    )


def drop_redeliveries(routed: DataFrame) -> DataFrame:
    """Return the metric input columns of the accepted payments, with exact duplicates removed.

    The state holds each payment's SHA-256 digest and event time. Duplicates share an event time,
    so once it is too old to be accepted, no more duplicates can arrive and the state is evicted.
    """

    # Nested so it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    event_micros = unix_micros("event_timestamp")
    payload = struct(*PAYMENT_FIELDS).withField("event_timestamp", event_micros)
    digest = unhex(sha2(to_json(payload), 256)).alias("digest")
    payments = on_time_events(routed).select(
        digest, "event_timestamp", *_METRIC_INPUT_COLS
    )
    # Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be
    # shuffled to one task. Deduplicating each Arrow batch first leaves one in 10,000.
    pre_deduplicated = payments.mapInArrow(deduplicate_batches, payments.schema)
    return pre_deduplicated.dropDuplicates(["digest", "event_timestamp"])


def start_deduplicated_log(
    routed: DataFrame, target: Endpoint, runtime: Runtime
) -> StreamingQuery:
    """Log each update to a gateway's window metrics, counting exact duplicates once."""
    totals = gateway_metrics(drop_redeliveries(routed))
    return start_revision_log(
        "deduplicated_log", totals, target, runtime, large_state=True
    )
