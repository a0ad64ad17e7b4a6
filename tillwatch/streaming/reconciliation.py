"""Reconcile the order and payment streams.

Spark's stream-stream join fixes its state partitioning when the query first starts, so an order
ID that later becomes a hot key stays in one task. This module stores pending rows in a table
instead. Each micro-batch runs a regular batch join on order ID and time bucket, splitting the
keys that are currently skewed.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.conventions import ON_TIME
from tillwatch.functions.times import to_micros
from tillwatch.operators.reconciliation import (
    NO_ORDER,
    NO_PAYMENT,
    PAYMENT_DEADLINE,
    reconcile,
)
from tillwatch.schemas import TIMESTAMP, MONEY, STRING, schema_of
from tillwatch.sources.endpoints import Endpoint
from tillwatch.streaming.batches import BatchPartitionedTable, build_stateful_writer
from tillwatch.streaming.intake import Intake
from tillwatch.streaming.runtime import Runtime

OUTCOME_SCHEMA = schema_of(
    order_id=STRING,
    order_event_id=STRING,
    order_ts=TIMESTAMP,
    payment_event_id=STRING,
    payment_ts=TIMESTAMP,
    outcome=STRING,
)

# Rows with a null event time only track the high-water mark of their side's topic.
_PENDING_EVENT_SCHEMA = schema_of(
    side=STRING,
    ingest_ts=TIMESTAMP,
    order_id=STRING,
    event_id=STRING,
    event_timestamp=TIMESTAMP,
    amount=MONEY,
    currency=STRING,
)
_SIDES = ("order", "payment")
_MIN_TIMESTAMP_US = -(2**62)


def start_reconciliation(
    routed_orders: DataFrame,
    routed_payments: DataFrame,
    target: Endpoint,
    runtime: Runtime,
    within: timedelta = PAYMENT_DEADLINE,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Append matched pairs immediately, and unmatched rows once a match can no longer arrive."""
    accepted_ts = when(col("route") == ON_TIME, col("event_timestamp"))
    orders, payments = (
        routed.withColumns({"side": lit(side), "event_timestamp": accepted_ts})[
            _PENDING_EVENT_SCHEMA.names
        ]
        for side, routed in zip(_SIDES, (routed_orders, routed_payments))
    )
    state_table = BatchPartitionedTable(
        runtime.spark, runtime.folder("waiting_rows"), _PENDING_EVENT_SCHEMA
    )
    process_batch = partial(match_batch, within=within, allowance=intake.allowance)
    writer = build_stateful_writer(
        orders.union(payments), process_batch, state_table, target
    )
    return runtime.start("reconciliation", writer)


def match_batch(
    arrivals: DataFrame, waiting: DataFrame, within: timedelta, allowance: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the outcomes finalized by this batch and the pending rows for the next one.

    The watermark trails the slower topic by `allowance`; no subsequent event can be older. A row
    stays in state until the watermark passes it by `within`, so it is joined with all its matches.
    """
    is_new, side = col("is_new"), col("side")
    combined_df = arrivals.withColumn("is_new", lit(True)).union(
        waiting.select("*", lit(False))
    )
    max_ingest_us = F.max(unix_micros("ingest_ts")).alias("time")
    high_water_marks = combined_df.groupBy(side, is_new).agg(max_ingest_us).collect()

    def get_watermark(marks: list) -> int:
        times_by_side = (
            [mark.time for mark in marks if mark.side == name] for name in _SIDES
        )
        return min(
            max(times, default=_MIN_TIMESTAMP_US) for times in times_by_side
        ) - to_micros(allowance)

    prev_watermark = get_watermark(
        [mark for mark in high_water_marks if not mark.is_new]
    )
    watermark = get_watermark(high_water_marks)
    events = combined_df.filter(isnotnull("event_timestamp"))
    orders, payments = (events.filter(side == name) for name in _SIDES)
    outcomes = reconcile(orders, payments, within, keep=["is_new"], both=events)
    payment_us = unix_micros("payment_ts")
    outcome = col("outcome")
    should_emit = (
        when(
            outcome == NO_PAYMENT,
            unix_micros("order_ts") < watermark - to_micros(within),
        )
        .when(
            outcome == NO_ORDER,
            (payment_us < watermark)
            & (col("payment_is_new") | (payment_us >= prev_watermark)),
        )
        .otherwise(col("order_is_new") | col("payment_is_new"))
    )
    pending_events = events.filter(
        unix_micros("event_timestamp") >= watermark - to_micros(within)
    )
    high_water_marks_df = _get_high_water_marks(
        combined_df.sparkSession, high_water_marks
    )
    return (
        outcomes.filter(should_emit).select(*OUTCOME_SCHEMA.names),
        pending_events.unionByName(high_water_marks_df, allowMissingColumns=True),
    )


def _get_high_water_marks(spark: SparkSession, marks: list[Row]) -> DataFrame:
    """Return the latest `ingest_ts` for each `side` that has received a message."""
    structs = []
    for name in _SIDES:
        max_ingest_us = max(
            (mark.time for mark in marks if mark.side == name), default=None
        )
        ingest_ts = timestamp_micros(lit(max_ingest_us).cast("long"))
        structs.append(struct(lit(name).alias("side"), ingest_ts.alias("ingest_ts")))
    return spark.range(1, numPartitions=1).select(inline(array(*structs))).dropna()
