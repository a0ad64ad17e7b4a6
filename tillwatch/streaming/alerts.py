"""Streaming gateway alerts: failure rates and bursts, health changes, spikes and silences."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    session_window,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from tillwatch.conventions import ARRIVAL_ORDER, GREEN, ON_TIME, WINDOW
from tillwatch.functions.measures import is_failed_payment
from tillwatch.functions.times import MINUTE, timestamp_literal, format_interval
from tillwatch.operators import routing
from tillwatch.operators.dashboard import gateway_health, max_timestamp_subquery
from tillwatch.operators.gateway_payments import MIN_BURST_LENGTH, MIN_TRAFFIC_GAP
from tillwatch.operators.gateway_trends import SPIKE_LOOKBACK_WINDOWS, volume_spikes
from tillwatch.operators.metrics import GATEWAY_WINDOW_KEYS, gateway_metrics
from tillwatch.operators.ordered import first_per_key, top_n_per_key, with_history
from tillwatch.operators.skew import salted_join
from tillwatch.operators.slices import balanced_slices, daily_slices
from tillwatch.schemas import COUNT, GATEWAY_LOG_SCHEMA, TIMESTAMP, STRING, schema_of
from tillwatch.sources.endpoints import Endpoint
from tillwatch.streaming.batches import BatchPartitionedTable, build_stateful_writer
from tillwatch.streaming.intake import on_time_events
from tillwatch.streaming.outputs import start_revision_log
from tillwatch.streaming.runtime import Runtime

_SLIDING_EXCLUDED_COLS = ("successful_payments", "total_amount", "avg_amount")
SLIDING_LOG_SCHEMA = StructType(
    [field for field in GATEWAY_LOG_SCHEMA if field.name not in _SLIDING_EXCLUDED_COLS]
)

BURST_ALERT_SCHEMA = schema_of(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    gateway=STRING,
    event_id=STRING,
    run_start_ts=TIMESTAMP,
    alert_ts=TIMESTAMP,
)
_BURST_STATE_SCHEMA = schema_of(
    ingest_ts=TIMESTAMP,
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    gateway=STRING,
    event_id=STRING,
    status=STRING,
)

HEALTH_ALERT_SCHEMA = schema_of(
    gateway=STRING,
    window_start=TIMESTAMP,
    previous_level=STRING,
    level=STRING,
    total_payments=COUNT,
    failure_rate=DoubleType(),
)
_HEALTH_STATE_SCHEMA = schema_of(gateway=STRING, window_start=TIMESTAMP, level=STRING)

_VOLUME_SCHEMA = schema_of(window_start=TIMESTAMP, gateway=STRING, total_payments=COUNT)
SPIKE_ALERT_SCHEMA = StructType([*_VOLUME_SCHEMA, *schema_of(baseline=DoubleType())])

SILENCE_ALERT_SCHEMA = schema_of(
    gateway=STRING, active_since=TIMESTAMP, silent_since=TIMESTAMP, payments=COUNT
)


def start_sliding_failure_rate(
    routed: DataFrame,
    target: Endpoint,
    runtime: Runtime,
    window: timedelta = WINDOW,
    slide: timedelta = MINUTE,
) -> StreamingQuery:
    """Log failure rates over sliding windows, so a window boundary cannot mask an incident."""
    totals = gateway_metrics(on_time_events(routed), window, slide=slide).drop(
        *_SLIDING_EXCLUDED_COLS
    )
    return start_revision_log("sliding_log", totals, target, runtime)


def start_burst_alerts(
    routed: DataFrame,
    target: Endpoint,
    runtime: Runtime,
    length: int = MIN_BURST_LENGTH,
) -> StreamingQuery:
    """Append an alert in the micro-batch where a gateway reaches `length` consecutive failures."""
    payments = routing.accepted(routed).select(*_BURST_STATE_SCHEMA.names)
    state_table = BatchPartitionedTable(
        runtime.spark, runtime.folder("open_runs"), _BURST_STATE_SCHEMA
    )
    writer = build_stateful_writer(
        payments, partial(find_bursts, length=length), state_table, target
    )
    return runtime.start("burst_alerts", writer)


def find_bursts(
    payments: DataFrame, open_runs: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's alerts and the next state: the first `length` failures of each open run."""
    combined = payments.withColumn("is_new", lit(True)).unionByName(
        open_runs.withColumn("is_new", lit(False))
    )
    slices = balanced_slices(payments, ["gateway"], ARRIVAL_ORDER)
    is_break = (~is_failed_payment()).cast("int")
    runs = with_history(
        combined, ["gateway"], ARRIVAL_ORDER, slices, totals={"run": is_break}
    )
    alerts = (
        top_n_per_key(
            runs.filter(is_failed_payment()),
            ["gateway", "run"],
            ARRIVAL_ORDER,
            length,
            "position",
        )
        .groupBy("gateway", "run")
        .agg(
            F.min("ingest_ts").alias("run_start_ts"),
            count_if(~col("is_new")).alias("known_before"),
            F.max(struct("position", *ARRIVAL_ORDER, "event_id")).alias("last"),
        )
        .filter((col("last.position") == length) & (col("known_before") < length))
        .select("gateway", "run_start_ts", "last.*")
        .withColumnRenamed("ingest_ts", "alert_ts")
    )

    arrival_key = struct(*ARRIVAL_ORDER)
    last_breaks = (
        combined.filter(~is_failed_payment())
        .groupBy("gateway")
        .agg(F.max(arrival_key).alias("last_break"))
    )
    failures = salted_join(
        combined.filter(is_failed_payment()),
        last_breaks,
        ["gateway"],
        "left",
        slices.is_cut,
    )
    trailing_failures = failures.filter(
        isnull("last_break") | (arrival_key > col("last_break"))
    )
    next_state = top_n_per_key(
        trailing_failures, ["gateway"], ARRIVAL_ORDER, length, "position"
    )
    return alerts.select(*BURST_ALERT_SCHEMA.names), next_state


def start_health_alerts(
    routed: DataFrame, target: Endpoint, runtime: Runtime, window: timedelta = WINDOW
) -> StreamingQuery:
    """Append an alert for each closed window in which a gateway's health level changed."""
    closed = gateway_health(gateway_metrics(on_time_events(routed), window))
    state_table = BatchPartitionedTable(
        runtime.spark, runtime.folder("last_levels"), _HEALTH_STATE_SCHEMA
    )
    writer = build_stateful_writer(closed, find_level_changes, state_table, target)
    return runtime.start("health_alerts", writer, emits_on_watermark=True)


def find_level_changes(
    closed: DataFrame, last_levels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the level changes in newly closed windows, and each gateway's latest level."""
    windows = closed.unionByName(last_levels, allowMissingColumns=True)
    slices = daily_slices("window_start")
    changes = (
        with_history(windows, ["gateway"], ["window_start"], slices, previous=["level"])
        .withColumn("previous_level", coalesce("previous.level", lit(GREEN)))
        .filter(isnotnull("total_payments") & (col("level") != col("previous_level")))
    )
    latest_levels = windows.groupBy("gateway").agg(
        F.max("window_start").alias("window_start"),
        max_by("level", "window_start").alias("level"),
    )
    return changes.select(*HEALTH_ALERT_SCHEMA.names), latest_levels


def start_spike_alerts(
    routed: DataFrame, target: Endpoint, runtime: Runtime
) -> StreamingQuery:
    """Append an alert for each closed window whose volume far exceeds the preceding windows."""
    closed = gateway_metrics(on_time_events(routed)).select(*_VOLUME_SCHEMA.names)
    state_table = BatchPartitionedTable(
        runtime.spark, runtime.folder("recent_volumes"), _VOLUME_SCHEMA
    )
    writer = build_stateful_writer(closed, find_spikes, state_table, target)
    return runtime.start("spike_alerts", writer, emits_on_watermark=True)


def find_spikes(closed: DataFrame, earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spikes in newly closed windows, and each gateway's first and latest windows."""
    windows = closed.unionByName(earlier)
    spikes = volume_spikes(windows).join(closed, list(GATEWAY_WINDOW_KEYS), "semi")
    first = first_per_key(windows, ["gateway"], ["window_start"])
    latest = top_n_per_key(
        windows, ["gateway"], [desc("window_start")], SPIKE_LOOKBACK_WINDOWS, "age"
    )
    return spikes, first.union(latest.drop("age")).distinct()


def start_silence_alerts(
    routed: DataFrame,
    target: Endpoint,
    runtime: Runtime,
    gap: timedelta = MIN_TRAFFIC_GAP,
    clock: datetime | Column | None = None,
) -> StreamingQuery:
    """Append an alert when a gateway has had no accepted payment for longer than `gap`.

    On every trigger, even one with no messages, each gateway's last arrival time is compared with
    `clock` or the latest arrival on the topic, whichever is later. For a live query, `clock`
    defaults to the wall clock, so a topic-wide outage is detected too. The `payments` count since
    `active_since` distinguishes an outage from a low-traffic gateway.
    """
    if clock is None:
        clock = lit(None).cast(TIMESTAMP) if runtime.drain else current_timestamp()
    rate_options = {"rowsPerBatch": 1, "numPartitions": 1}
    heartbeats = runtime.spark.readStream.format("rate-micro-batch").load(
        **rate_options
    )
    gateway = when(col("route") == ON_TIME, col("gateway")).alias("gateway")
    arrivals = routed.select(gateway, "ingest_ts").union(
        heartbeats.select(lit(None), timestamp_literal(clock))
    )
    state_table = BatchPartitionedTable(
        runtime.spark, runtime.folder("active_spells"), SILENCE_ALERT_SCHEMA
    )
    writer = build_stateful_writer(
        arrivals, partial(find_silences, gap=gap), state_table, target
    )
    return runtime.start("silence_alerts", writer)


def find_silences(
    arrivals: DataFrame, active: DataFrame, gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the ended and the active sessions. Rows with a null gateway only advance the clock."""
    new_sessions = arrivals.dropna().select("gateway", "ingest_ts", "ingest_ts", lit(1))
    sessions = (
        active.union(new_sessions)
        .groupBy("gateway", session_window("silent_since", format_interval(gap)))
        .agg(F.min("active_since"), F.max("silent_since"), F.sum("payments"))
        .drop("session_window")
        .toDF(*SILENCE_ALERT_SCHEMA.names)
    )
    has_ended = (
        col("silent_since") < max_timestamp_subquery(arrivals, "ingest_ts", gap)
    ).eqNullSafe(True)
    return sessions.filter(has_ended), sessions.filter(~has_ended)
