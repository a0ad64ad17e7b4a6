"""Jobs that replay retained messages through a streaming job and return its output.

Messages are replayed in at least `segments` segments, or more if the data volume requires it.
Queries restart from their checkpoints between segments; segment boundaries do not affect results.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.conventions import REQUIRED_PAYMENT_FIELDS, TRIGGER_INTERVAL
from tillwatch.functions.times import period_start, shift_timestamp
from tillwatch.operators.archive_quality import deduplicate
from tillwatch.operators.metrics import (
    GATEWAY_WINDOW_KEYS,
    REASON_WINDOW_KEYS,
    gateway_metrics,
    get_latest_revisions,
)
from tillwatch.operators.parsing import parse_dead_letters
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.storage import make_dir, new_shared_path
from tillwatch.sources.tables import TOPIC_TABLES, read_table, table_path
from tillwatch.sources.versions import latest_version
from tillwatch.streaming import (
    alerts,
    deduplication,
    monitor,
    orders,
    outputs,
    reconciliation,
    scoring,
    serving,
)
from tillwatch.streaming.intake import Intake
from tillwatch.streaming.monitor import MonitorConfig
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.runtime import (
    ZERO_TRIGGER_INTERVAL,
    Runtime,
    process_all_available,
    stop_all,
)


def payment_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Run the full monitor and compare its stored and logged row counts."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    config = MonitorConfig.in_folder(replay.source("payments"), replay.folder)
    replay.publish(lambda: monitor.run_monitor(spark, config, drain=True))
    return monitor.ledger(monitor.count_output_rows(spark, config))


def payment_monitor_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 2
) -> DataFrame:
    """Restart the monitor mid-window, then with no new data, and count rows in all four outputs."""
    replay = _create_replay(spark, data_dir, output_dir, max(segments, 2))
    config = MonitorConfig.in_folder(replay.source("payments"), replay.folder)
    replay.publish(lambda: monitor.run_monitor(spark, config, drain=True))
    monitor.run_monitor(spark, config, drain=True)
    return monitor.count_output_rows(spark, config)


def live_broker_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 2
) -> DataFrame:
    """Publish messages to a running monitor that measures lateness by processing time.

    Simulates `tillwatch monitor` on real endpoints, using directories in place of the topics and
    the warehouse. The monitor starts from the latest offset of an empty topic. Instead of the wall
    clock, each message's processing time is the first whole minute after its arrival.
    """
    replay = _create_replay(spark, data_dir, output_dir, max(segments, 2))
    config = MonitorConfig.in_folder(
        Endpoint(replay.source("payments").path, options={"startingOffsets": "latest"}),
        replay.folder,
        wall_clock=True,
        clock=lambda: shift_timestamp(
            period_start("ingest_ts", TRIGGER_INTERVAL), TRIGGER_INTERVAL
        ),
        trigger=ZERO_TRIGGER_INTERVAL,
    )
    queries = monitor.start_monitor(spark, config)
    try:
        replay.publish(lambda: process_all_available(queries))
    finally:
        stop_all(queries)
    return monitor.ledger(monitor.count_output_rows(spark, config))


def monitor_to_serving(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Run the monitor, late payment recovery and serving table updates end to end."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    config = MonitorConfig.in_folder(replay.source("payments"), replay.folder)
    config = replace(config, digest=True)
    make_dir(spark, config.gateway_log.path)
    revisions = config.gateway_log.read_stream(spark, schemas.GATEWAY_LOG_SCHEMA)
    path = f"{replay.folder}/current_metrics"
    runtime = Runtime(spark, config.checkpoint_dir, ZERO_TRIGGER_INTERVAL)
    serving_query = serving.start_current_metrics(revisions, path, runtime)
    try:
        replay.publish(lambda: monitor.run_monitor(spark, config, drain=True))
        bronze_metrics = monitor.recover(spark, config, keep_counts=True)
        process_all_available([serving_query])
    finally:
        serving_query.stop()

    serving_df = (
        serving.serving_table(spark, path)
        .read(schemas.GATEWAY_LOG_SCHEMA)
        .drop("loaded_at")
    )
    recovered_metrics = gateway_metrics(
        config.recovered.read(spark, schemas.PAYMENT_SCHEMA)
    )
    for name, metrics_df in {
        "bronze_rows": bronze_metrics,
        "recovered_payments": recovered_metrics,
    }.items():
        counts_df = metrics_df.select(
            *GATEWAY_WINDOW_KEYS, col("total_payments").alias(name)
        )
        joined_df = serving_df.join(counts_df, list(GATEWAY_WINDOW_KEYS), "left")
        serving_df = joined_df.select(
            *serving_df.columns, coalesce(name, lit(0)).alias(name)
        )
    return serving_df


def stream_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Stream valid, on-time payments into an append-only bronze table."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay)
    sink = replay.output("bronze")
    replay.play(partial(outputs.start_bronze, routed_df, sink))
    return sink.read(spark, schemas.PAYMENT_SCHEMA)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Stream invalid and late payments to the dead-letter sink and return the parsed records."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay)
    sink = replay.output("dead_letters")
    replay.play(partial(outputs.start_dead_letters, routed_df, sink))
    dead_letters = outputs.read_dead_letters(spark, sink)
    return parse_dead_letters(dead_letters, payload="letter_value").drop("is_malformed")


def stream_gateway_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Log running 5-minute metrics per gateway and return the latest revisions."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay, REQUIRED_PAYMENT_FIELDS)
    sink = replay.output("gateway_log")
    replay.play(partial(outputs.start_gateway_log, routed_df, sink))
    return get_latest_revisions(sink.read(spark, schemas.GATEWAY_LOG_SCHEMA))


def stream_dead_letter_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Log running 5-minute counts of rejected payments and return the latest revisions."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay, REQUIRED_PAYMENT_FIELDS)
    sink = replay.output("dead_letter_log")
    replay.play(partial(outputs.start_dead_letter_log, routed_df, sink))
    return get_latest_revisions(
        sink.read(spark, schemas.DEAD_LETTER_LOG_SCHEMA), REASON_WINDOW_KEYS
    )


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Deduplicate payments, dropping those whose event id was seen in the previous two minutes."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay)
    sink = replay.output("deduplicated_payments")
    replay.play(partial(deduplication.start_deduplication, routed_df, sink))
    return sink.read(spark, deduplication.DEDUPLICATED_PAYMENT_SCHEMA)


def stream_deduplicated_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Compute 5-minute gateway metrics, counting exact duplicates once."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay)
    sink = replay.output("deduplicated_log")
    replay.play(partial(deduplication.start_deduplicated_log, routed_df, sink))
    return get_latest_revisions(sink.read(spark, schemas.GATEWAY_LOG_SCHEMA)).drop(
        "loaded_at"
    )


def stream_sliding_failure_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Compute each gateway's failure rate over 5-minute windows that slide every minute."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay, REQUIRED_PAYMENT_FIELDS)
    sink = replay.output("sliding_log")
    replay.play(partial(alerts.start_sliding_failure_rate, routed_df, sink))
    return get_latest_revisions(sink.read(spark, alerts.SLIDING_LOG_SCHEMA)).drop(
        "loaded_at"
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Emit an alert as soon as a gateway reaches ten consecutive failures."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay, REQUIRED_PAYMENT_FIELDS)
    sink = replay.output("burst_alerts")
    replay.play(partial(alerts.start_burst_alerts, routed_df, sink))
    return sink.read(spark, alerts.BURST_ALERT_SCHEMA)


def stream_health_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Emit an alert when a gateway's health status improves or degrades in a finalized window."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    return _run_to_completion(
        replay, alerts.start_health_alerts, "health_alerts", alerts.HEALTH_ALERT_SCHEMA
    )


def stream_volume_spikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Emit an alert when a finalized window reaches 50 payments and twice the recent baseline."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    return _run_to_completion(
        replay, alerts.start_spike_alerts, "spike_alerts", alerts.SPIKE_ALERT_SCHEMA
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Emit an alert for ongoing gateway inactivity after 15 minutes without a payment."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    routed_df = _routed_payment_stream(replay, REQUIRED_PAYMENT_FIELDS)
    sink = replay.output("silence_alerts")
    replay.play(partial(alerts.start_silence_alerts, routed_df, sink))
    return sink.read(spark, alerts.SILENCE_ALERT_SCHEMA)


def stream_retry_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Sessionize each order's payment attempts using a 5-minute inactivity gap."""
    replay = _create_replay(spark, data_dir, output_dir, segments)
    return _run_to_completion(
        replay, orders.start_retry_sessions, "sessions", orders.SESSION_SCHEMA
    )


def stream_order_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Archive or quarantine each order message and compute 5-minute order metrics per currency."""
    replay = _create_replay(spark, data_dir, output_dir, segments, ["orders"])
    routed_df = _routed_order_stream(replay)
    metric_log = replay.output("order_log")
    archive = replay.output("order_archive")
    quarantine = replay.output("order_quarantine")
    replay.play(
        partial(orders.start_order_intake, routed_df, archive, quarantine, metric_log)
    )
    totals = get_latest_revisions(
        metric_log.read(spark, orders.ORDER_LOG_SCHEMA), ["window_start", "currency"]
    )
    return totals.drop("loaded_at")


def stream_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Reconcile the order and payment streams into matches, unpaid orders and orphan payments."""
    replay = _create_replay(spark, data_dir, output_dir, segments, TOPIC_TABLES)
    return _run_to_completion(
        replay,
        reconciliation.start_reconciliation,
        "outcomes",
        reconciliation.OUTCOME_SCHEMA,
        inputs=(_routed_order_stream, _routed_payment_stream),
    )


def stream_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Maintain a table of each order's payment status by upserting from both streams."""
    replay = _create_replay(spark, data_dir, output_dir, segments, TOPIC_TABLES)
    table = orders.order_status_table(spark, replay.output("order_status").path)
    replay.play(
        partial(
            orders.start_order_status,
            _routed_order_stream(replay),
            _routed_payment_stream(replay),
            table,
        )
    )
    return table.read()


def stream_current_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 1
) -> DataFrame:
    """Stream the gateway revision log into a serving table with one row per window and gateway."""
    source_paths = {"revisions": table_path(data_dir, "gateway_metric_log")}
    replay_dir = output_dir or new_shared_path(spark, "replay")
    replay = Replay(
        spark,
        replay_dir,
        source_paths,
        segments,
        schemas.GATEWAY_LOG_SCHEMA,
        "loaded_at",
        GATEWAY_WINDOW_KEYS,
    )
    path = f"{replay_dir}/current_metrics"
    replay.play(
        partial(serving.start_current_metrics, replay.stream("revisions"), path)
    )
    return serving.serving_table(spark, path).read(serving.CURRENT_METRICS_SCHEMA)


def stream_failure_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 1,
    reuse: bool = True,
) -> DataFrame:
    """Score each streamed payment's failure probability with a saved model trained on the archive.

    A new model version is trained only if none exists or `reuse` is False.
    """
    replay = _create_replay(spark, data_dir, output_dir, segments)
    model_path = f"{replay.folder}/live_failure_model"
    sink = replay.output("failure_scores")
    if not (reuse and latest_version(spark, model_path)):
        scoring.train(
            deduplicate(read_table(spark, data_dir, "payment_archive")), model_path
        )
    replay.play(
        partial(
            scoring.start_failure_scores,
            _routed_payment_stream(replay),
            model_path,
            sink,
        )
    )
    return sink.read(spark, scoring.FAILURE_SCORE_SCHEMA)


def _create_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    segments: int,
    topics: Iterable[str] = ("payments",),
) -> Replay:
    paths = {topic: table_path(data_dir, TOPIC_TABLES[topic]) for topic in topics}
    return Replay(
        spark, output_dir or new_shared_path(spark, "replay"), paths, segments
    )


def _routed_payment_stream(
    replay: Replay, fields: Sequence[str] | None = None
) -> DataFrame:
    return Intake().routed_payments(replay.stream("payments"), fields)


def _run_to_completion(
    replay: Replay,
    start_query: Callable[..., StreamingQuery],
    output_name: str,
    schema: StructType,
    inputs: Sequence[Callable] = (
        partial(_routed_payment_stream, fields=REQUIRED_PAYMENT_FIELDS),
    ),
) -> DataFrame:
    """Return a query's finalized output plus the rows it would flush if its input ended now."""

    def run_replay(current_replay: Replay) -> DataFrame:
        current_replay.play(
            partial(
                start_query,
                *(read(current_replay) for read in inputs),
                current_replay.output(output_name),
            )
        )
        return current_replay.output(output_name).read(current_replay.spark, schema)

    finalized_df = run_replay(replay)
    return finalized_df.union(run_replay(replay.ended()))


def _routed_order_stream(replay: Replay) -> DataFrame:
    return Intake().routed_orders(replay.stream("orders"))
