"""Streaming order queries: ingestion, metrics, checkout sessions and payment status."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    session_window,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType

from tillwatch.conventions import INVALID_SCHEMA
from tillwatch.functions.measures import is_failed_payment, succeeded
from tillwatch.functions.times import format_interval, utc_date
from tillwatch.operators import routing
from tillwatch.operators.metrics import order_metrics
from tillwatch.schemas import (
    COUNT,
    TIMESTAMP,
    MESSAGE_SCHEMA,
    MONEY_TOTAL,
    ORDER_FIELDS,
    STRING,
    schema_of,
)
from tillwatch.sources.endpoints import Endpoint
from tillwatch.streaming.batches import UpsertTable
from tillwatch.streaming.intake import on_time_events
from tillwatch.streaming.outputs import start_revision_log
from tillwatch.streaming.runtime import Runtime, all_or_none

SESSION_GAP = timedelta(minutes=5)

ORDER_LOG_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    currency=STRING,
    order_events=COUNT,
    total_amount=MONEY_TOTAL,
    total_items=COUNT,
    avg_amount=DoubleType(),
    loaded_at=TIMESTAMP,
)
SESSION_SCHEMA = schema_of(
    order_id=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    attempts=COUNT,
    failures=COUNT,
    is_paid=BooleanType(),
)
ORDER_STATUS_SCHEMA = schema_of(
    order_id=STRING,
    customer_id=STRING,
    order_ts=TIMESTAMP,
    attempts=COUNT,
    paid_ts=TIMESTAMP,
    order_state=STRING,
)


def start_order_intake(
    routed: DataFrame,
    archive: Endpoint,
    quarantine: Endpoint,
    log: Endpoint,
    runtime: Runtime,
) -> list[StreamingQuery]:
    """Archive accepted orders, quarantine rejected ones, and log order metrics per currency."""
    accepted_orders = routing.accepted(routed).select(
        *ORDER_FIELDS, utc_date("event_timestamp").alias("event_date")
    )
    rejected_orders = routing.rejected(routed).select(
        "reason", *MESSAGE_SCHEMA.names, utc_date("ingest_ts").alias("ingest_date")
    )
    totals = order_metrics(on_time_events(routed))
    writers = {
        "order_archive": archive.appender(accepted_orders, "event_date"),
        "order_quarantine": quarantine.appender(rejected_orders, "ingest_date"),
    }
    with all_or_none() as queries:
        queries.append(start_revision_log("order_log", totals, log, runtime))
        for name, writer in writers.items():
            queries.append(runtime.start(name, writer))
    return queries


def start_retry_sessions(
    routed: DataFrame, target: Endpoint, runtime: Runtime, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize payment attempts by order and append each session once the watermark closes it."""
    sessions = (
        on_time_events(routed)
        .groupBy("order_id", session_window("event_timestamp", format_interval(gap)))
        .agg(
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
            count("*").alias("attempts"),
            count_if(is_failed_payment()).alias("failures"),
            bool_or(succeeded()).alias("is_paid"),
        )
        .select(*SESSION_SCHEMA.names, utc_date("first_ts").alias("session_date"))
    )
    append_batch = runtime.appender("retry_sessions", target, "session_date")
    writer = sessions.writeStream.foreachBatch(append_batch)
    return runtime.start(
        "retry_sessions", writer, large_state=True, emits_on_watermark=True
    )


def order_status_table(
    spark: SparkSession, path: str, num_buckets: int = 64
) -> UpsertTable:
    """Return the table at `path` that stores each order's payment status."""
    return UpsertTable(
        spark, path, ORDER_STATUS_SCHEMA, "order_id", _merge_order_status, num_buckets
    )


def start_order_status(
    routed_orders: DataFrame,
    routed_payments: DataFrame,
    table: UpsertTable,
    runtime: Runtime,
) -> StreamingQuery:
    """Upsert all valid orders and payments, including late ones, into the order status table."""
    is_valid = col("route") != INVALID_SCHEMA
    event_ts = col("event_timestamp")
    orders = routed_orders.filter(is_valid).select(
        "order_id", "customer_id", event_ts.alias("order_ts"), lit(0).alias("attempts")
    )
    payments = routed_payments.filter(is_valid).select(
        "order_id",
        lit(1).alias("attempts"),
        when(succeeded(), event_ts).alias("paid_ts"),
    )
    facts = orders.unionByName(payments, allowMissingColumns=True)
    return runtime.start("order_status", facts.writeStream.foreachBatch(table.upsert))


def _merge_order_status(facts: DataFrame) -> DataFrame:
    earliest_order = F.min(
        when(isnotnull("order_ts"), struct("order_ts", "customer_id"))
    )
    order_state = (
        when(isnotnull("paid_ts"), "paid")
        .when(col("attempts") > 0, "unpaid")
        .otherwise("unattempted")
    )
    orders = facts.groupBy("order_id").agg(
        earliest_order["customer_id"].alias("customer_id"),
        earliest_order["order_ts"].alias("order_ts"),
        F.sum("attempts").alias("attempts"),
        F.min("paid_ts").alias("paid_ts"),
    )
    return orders.withColumn("order_state", order_state)
