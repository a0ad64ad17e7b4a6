"""The monitoring application, which reads one payment stream and writes to four sinks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.conventions import (
    DASHBOARD_LOOKBACK,
    ON_TIME,
    REJECT_REASONS,
    REQUIRED_PAYMENT_FIELDS,
    TRIGGER_INTERVAL,
    WINDOW,
)
from tillwatch.functions.times import to_utc, utc_date
from tillwatch.operators import metrics
from tillwatch.operators.dashboard import build_panel
from tillwatch.operators.parsing import parse_dead_letters, parse_payments
from tillwatch.sources import storage
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.versions import ManifestStore
from tillwatch.streaming import alerts, deduplication, orders, outputs, recovery
from tillwatch.streaming.intake import Intake
from tillwatch.streaming.runtime import Runtime, all_or_none, supervise

# Optional outputs of the payment stream that a deployment can enable.
EXTRA_OUTPUTS = {
    "burst_alerts": alerts.start_burst_alerts,
    "health_alerts": alerts.start_health_alerts,
    "spike_alerts": alerts.start_spike_alerts,
    "silence_alerts": alerts.start_silence_alerts,
    "sliding_log": alerts.start_sliding_failure_rate,
    "deduplicated_payments": deduplication.start_deduplication,
    "deduplicated_log": deduplication.start_deduplicated_log,
    "retry_sessions": orders.start_retry_sessions,
}

_ENDPOINTS = ("source", "bronze", "dead_letters", "gateway_log", "dead_letter_log")
_METRIC_INPUT_FIELDS = ("event_timestamp", "gateway", "status", "amount")


@dataclass(frozen=True)
class MonitorConfig:
    """Deployment-specific settings for the monitor.

    By default, each output reads the source independently. With `journal`, the source is read and
    parsed once into a Parquet table next to the checkpoints, and the outputs stream from it.

    `digest` applies when there is no journal, and avoids storing a second copy of the payments. The
    two logs and the dead letters share one pass over the source by streaming from a table of the
    rejected records and only the metric inputs of accepted payments. It is fixed on first start.

    With `wall_clock`, which implies a journal, lateness is measured against the time a payment is
    first processed instead of its broker timestamp, so any backlog is late. `clock` supplies that
    processing time, and can be overridden to test the monitor on historical messages.

    `extras` maps each of the `EXTRA_OUTPUTS` to enable to its endpoint.
    """

    source: Endpoint
    bronze: Endpoint
    dead_letters: Endpoint
    gateway_log: Endpoint
    dead_letter_log: Endpoint
    checkpoint_dir: str
    trigger: timedelta = TRIGGER_INTERVAL
    window: timedelta = WINDOW
    intake: Intake = Intake()
    journal: bool = False
    wall_clock: bool = False
    clock: Callable[[], Column] = current_timestamp
    state_partitions: int | None = None
    extras: Mapping[str, Endpoint] = field(default_factory=dict)
    digest: bool = False

    def __post_init__(self) -> None:
        if unknown := sorted(self.extras.keys() - EXTRA_OUTPUTS.keys()):
            raise ValueError(
                f"Unknown extra outputs {unknown}; there are {list(EXTRA_OUTPUTS)}."
            )

    @property
    def recovered(self) -> Endpoint:
        """The endpoint for the late payments that `recover` has backfilled into bronze."""
        return Endpoint(f"{self.checkpoint_dir}/recovered_payments")

    @classmethod
    def in_folder(
        cls, source: Endpoint, base_dir: str, **settings: Any
    ) -> "MonitorConfig":
        """Create a config that stores checkpoints and all Parquet outputs under `base_dir`."""
        targets = {name: Endpoint(f"{base_dir}/{name}") for name in _ENDPOINTS[1:]}
        return cls(
            source=source,
            checkpoint_dir=f"{base_dir}/checkpoints",
            **(targets | settings),
        )

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> "MonitorConfig":
        """Create a config from its JSON form, where durations are given as `<name>_seconds`."""
        values = _parse_durations(settings)
        values.update(
            {name: Endpoint(**values[name]) for name in _ENDPOINTS if name in values}
        )
        values["intake"] = Intake(**_parse_durations(values.get("intake", {})))
        values["extras"] = {
            name: Endpoint(**spec) for name, spec in values.get("extras", {}).items()
        }
        return cls(**values)


def start_monitor(
    spark: SparkSession, config: MonitorConfig, drain: bool = False
) -> list[StreamingQuery]:
    """Start or resume all queries. With `drain`, they stop once the available data is processed."""
    runtime = Runtime(
        spark, config.checkpoint_dir, config.trigger, drain, config.state_partitions
    )
    backlog = runtime.pinned("skipped_backlog", config.source.backlog(spark))
    messages = config.source.read_stream(spark, skipped_files=backlog)
    intake = config.intake
    with all_or_none() as queries:
        if config.journal or config.wall_clock:
            # Read the clock once for all outputs. Otherwise a payment could be on time for the
            # dead-letter query but late for bronze a minute later, and be written to neither.
            now = config.clock() if config.wall_clock else col("ingest_ts")
            journal_query, events = _start_journal(
                messages.withColumn("judged_at", now), runtime
            )
            queries.append(journal_query)
            if drain:
                journal_query.awaitTermination()
            routed = intake.classified(intake.clocked(events), clock="judged_at")
            metrics_input = dead_letter_input = routed
        elif _reads_from_digest(config, runtime):
            routed = intake.routed_payments(messages)
            digest_query, entries = _start_digest(routed, runtime)
            queries.append(digest_query)
            if drain:
                digest_query.awaitTermination()
            metrics_input = dead_letter_input = intake.clocked(entries)
        else:
            routed = dead_letter_input = intake.routed_payments(messages)
            metrics_input = intake.routed_payments(messages, REQUIRED_PAYMENT_FIELDS)
        queries.append(
            outputs.start_gateway_log(
                metrics_input,
                config.gateway_log,
                runtime,
                config.window,
                config.recovered,
            )
        )
        queries.append(
            outputs.start_dead_letter_log(
                metrics_input,
                config.dead_letter_log,
                runtime,
                config.window,
                intake.max_future,
            )
        )
        queries.append(outputs.start_bronze(routed, config.bronze, runtime))
        queries.append(
            outputs.start_dead_letters(dead_letter_input, config.dead_letters, runtime)
        )
        for name, target in config.extras.items():
            queries.append(EXTRA_OUTPUTS[name](routed, target, runtime))
    return queries


def run_monitor(
    spark: SparkSession, config: MonitorConfig, drain: bool = False
) -> None:
    """Run the application. If any query stops or fails, stop them all so that none lags silently.

    If a lagging partition delivers payments for windows already evicted from the gateway log's
    state, those windows are recomputed from bronze.
    """

    def recompute_windows(arrival_ts: datetime) -> None:
        since = str((arrival_ts - config.intake.max_delay - config.window).date())
        recovery.correct_undercounted_windows(
            spark, config.bronze, config.gateway_log, config.window, since
        )

    queries = start_monitor(spark, config, drain)
    queries_by_name = {query.name.rpartition("/")[2]: query for query in queries}
    pending_recounts = ManifestStore(spark, f"{config.checkpoint_dir}/due_recounts")
    drop_monitor = recovery.WatermarkDropMonitor(
        queries_by_name["gateway_log"],
        queries_by_name["bronze"],
        drain,
        pending_recounts,
        recompute_windows,
    )
    supervise(queries, drain, drop_monitor)


def recover(
    spark: SparkSession, config: MonitorConfig, keep_counts: bool = False
) -> DataFrame:
    """Backfill late payments missing from bronze and correct undercounted gateway log windows.

    This is idempotent and safe to run alongside the monitor. It returns the gateway metrics
    computed from bronze; with `keep_counts`, using them does not rescan bronze.
    """
    dead_letters = outputs.read_dead_letters(spark, config.dead_letters)
    recovery.recover_late_payments(
        dead_letters, config.recovered, config.bronze, config.checkpoint_dir
    )
    return recovery.correct_undercounted_windows(
        spark, config.bronze, config.gateway_log, config.window, keep_counts=keep_counts
    )


def read_dashboard_panels(
    spark: SparkSession, config: MonitorConfig, as_of: datetime
) -> dict[str, DataFrame]:
    """Return the four dashboard panels by title, read from the two logs' recent date partitions."""
    since = str((to_utc(as_of) - DASHBOARD_LOOKBACK).date())
    gateway_log = config.gateway_log.read_since(
        spark, schemas.GATEWAY_LOG_SCHEMA, "window_date", since
    )
    dead_letter_log = config.dead_letter_log.read_since(
        spark, schemas.DEAD_LETTER_LOG_SCHEMA, "window_date", since
    )
    return {
        "Failure rate": build_panel(gateway_log, "failure_rate", as_of),
        "Amount": build_panel(gateway_log, "total_amount", as_of),
        "Payments": build_panel(gateway_log, "total_payments", as_of),
        "Dead letters": build_panel(
            dead_letter_log, "event_count", as_of, "reason", REJECT_REASONS
        ),
    }


def count_output_rows(spark: SparkSession, config: MonitorConfig) -> DataFrame:
    """Return a `row_count` per `sink`, window, and gateway or reject reason."""
    dead_letters = outputs.read_dead_letters(spark, config.dead_letters)
    rejects = parse_dead_letters(
        dead_letters, ["event_timestamp", "reason"], "letter_value"
    )
    gateway_log = config.gateway_log.read(spark, schemas.GATEWAY_LOG_SCHEMA)
    dead_letter_log = config.dead_letter_log.read(spark, schemas.DEAD_LETTER_LOG_SCHEMA)
    bronze = config.bronze.read(spark, schemas.PAYMENT_SCHEMA)
    dead_letter_counts = metrics.dead_letter_metrics(
        rejects, config.window, config.intake.max_future
    )

    gateway_cols = ("window_start", "gateway", "total_payments")
    reason_cols = ("window_start", "reason", "event_count")
    counts = {
        "bronze": metrics.gateway_metrics(bronze, config.window).select(*gateway_cols),
        "dead_letters": dead_letter_counts.select(*reason_cols),
        "gateway_log": metrics.get_latest_revisions(gateway_log).select(*gateway_cols),
        "dead_letter_log": (
            metrics.get_latest_revisions(
                dead_letter_log, metrics.REASON_WINDOW_KEYS
            ).select(*reason_cols)
        ),
    }
    labelled = [df.select(lit(sink), "*") for sink, df in counts.items()]
    return reduce(DataFrame.union, labelled).toDF(
        "sink", "window_start", "label", "row_count"
    )


def ledger(counts: DataFrame) -> DataFrame:
    """Sum `count_output_rows` into stored and logged rows per window and route. They must match."""
    sink = col("sink")
    row_count = col("row_count")
    route = when(sink.isin("bronze", "gateway_log"), ON_TIME).otherwise(col("label"))
    is_stored = sink.isin("bronze", "dead_letters")
    return counts.groupBy("window_start", route.alias("route")).agg(
        F.sum(when(is_stored, row_count).otherwise(0)).alias("stored_rows"),
        F.sum(when(is_stored, 0).otherwise(row_count)).alias("logged_rows"),
    )


def _start_journal(
    messages: DataFrame, runtime: Runtime
) -> tuple[StreamingQuery, DataFrame]:
    """Start journaling every parsed message. Return the query and a stream of the journal."""
    events = parse_payments(messages)
    entries = events.withColumns(
        {
            "msg_value": when(col("is_malformed"), col("msg_value")),
            "ingest_date": utc_date("ingest_ts"),
        }
    )
    journal = Endpoint(runtime.folder("journal_entries"))
    storage.make_dir(runtime.spark, journal.path)
    query = runtime.without_pause().start(
        "journal", journal.appender(entries, "ingest_date")
    )
    return query, journal.read_stream(runtime.spark, events.schema)


def _reads_from_digest(config: MonitorConfig, runtime: Runtime) -> bool:
    """Return whether to use the digest. Fixed on first start, as switching would double-count."""
    if storage.exists(runtime.spark, runtime.folder("gateway_log")):
        return storage.exists(runtime.spark, runtime.folder("digest"))
    return config.digest


def _start_digest(
    routed: DataFrame, runtime: Runtime
) -> tuple[StreamingQuery, DataFrame]:
    """Start storing the log and dead-letter inputs. Return the query and a stream of the digest.

    Rejected records are partitioned separately, so a filter on `route` can skip whole files.
    """
    is_reject = col("route") != ON_TIME
    fields = [
        name if name in _METRIC_INPUT_FIELDS else when(is_reject, col(name)).alias(name)
        for name in schemas.PAYMENT_FIELDS
    ]
    malformed_payload = when(col("is_malformed"), col("msg_value")).alias("msg_value")
    entries = routed.select(
        "route", "ingest_ts", "is_malformed", malformed_payload, *fields
    )
    partition_cols = {"ingest_date": utc_date("ingest_ts"), "is_reject": is_reject}
    digest = Endpoint(runtime.folder("digest_entries"))
    storage.make_dir(runtime.spark, digest.path)
    writer = digest.appender(entries.withColumns(partition_cols)).partitionBy(
        *partition_cols
    )
    query = runtime.without_pause().start("digest", writer)
    return query, digest.read_stream(runtime.spark, entries.schema)


def _parse_durations(settings: Mapping[str, Any]) -> dict[str, Any]:
    converted = {}
    for name, value in settings.items():
        if name.endswith("_seconds") and value is not None:
            value = timedelta(seconds=value)
        converted[name.removesuffix("_seconds")] = value
    return converted
