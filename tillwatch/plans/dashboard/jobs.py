"""Jobs that compute window metrics and serve dashboard queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.conventions import GATEWAYS, REJECT_REASONS, REQUIRED_PAYMENT_FIELDS
from tillwatch.operators import dashboard, metrics, parsing, routing
from tillwatch.sources.tables import read_table


def gateway_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the 5-minute metrics of every gateway from the payment archive."""
    return metrics.gateway_metrics(read_table(spark, data_dir, "payment_archive"))


def dead_letter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the 5-minute counts of rejected payments per reason from the dead letters."""
    dead_letters = read_table(spark, data_dir, "dead_letter_messages")
    rejects = parsing.parse_dead_letters(dead_letters, ["event_timestamp", "reason"])
    return metrics.dead_letter_metrics(rejects)


def metric_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the gateway revision log that a 60-second trigger would write for the messages."""
    return metrics.simulate_metric_revisions(
        _parse_on_time_payments(read_table(spark, data_dir, "payment_messages"))
    )


def latest_gateway_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of every window in the gateway metric log."""
    return metrics.get_latest_revisions(
        read_table(spark, data_dir, "gateway_metric_log")
    )


def latest_dead_letter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of every window in the dead-letter metric log."""
    log = read_table(spark, data_dir, "dead_letter_metric_log")
    return metrics.get_latest_revisions(log, metrics.REASON_WINDOW_KEYS)


def recent_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return current metrics for the last 30 minutes, including gateways without a panel."""
    log = read_table(spark, data_dir, "gateway_metric_log")
    return metrics.get_latest_revisions(dashboard.filter_recent_windows(log, as_of))


def failure_rate_by_gateway(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the panel of failure rate per main gateway and window for the last 30 minutes."""
    return dashboard.build_panel(
        read_table(spark, data_dir, "gateway_metric_log"), "failure_rate", as_of
    )


def amount_by_gateway(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the panel of amount processed per main gateway and window for the last 30 minutes."""
    return dashboard.build_panel(
        read_table(spark, data_dir, "gateway_metric_log"), "total_amount", as_of
    )


def payments_by_gateway(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the panel of payment attempts per main gateway and window for the last 30 minutes."""
    log = read_table(spark, data_dir, "gateway_metric_log")
    return dashboard.build_panel(log, "total_payments", as_of)


def dead_letters_by_reason(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the panel of rejected payments per reason and window for the last 30 minutes."""
    log = read_table(spark, data_dir, "dead_letter_metric_log")
    return dashboard.build_panel(log, "event_count", as_of, "reason", REJECT_REASONS)


def messages_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the failure-rate panel from raw messages, by default as of the latest `ingest_ts`."""
    messages = read_table(spark, data_dir, "payment_messages")
    window_metrics = metrics.gateway_metrics(_parse_on_time_payments(messages))
    recent_windows = dashboard.filter_recent_windows(
        window_metrics, as_of or dashboard.max_timestamp_subquery(messages, "ingest_ts")
    )
    return dashboard.pivot_to_series(
        recent_windows, "gateway", GATEWAYS, "failure_rate"
    )


def gateway_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every gateway window as green, amber or red by its current failure rate."""
    return dashboard.gateway_health(latest_gateway_metrics(spark, data_dir))


def dashboard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct what the dashboard showed at each past refresh, for incident review."""
    return dashboard.replay_refreshes(read_table(spark, data_dir, "gateway_metric_log"))


def dead_letter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of payment traffic that was rejected in each window."""
    return dashboard.rejected_share(
        latest_gateway_metrics(spark, data_dir),
        latest_dead_letter_metrics(spark, data_dir),
    )


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gateway metrics by hour and day, with weighted rates and unhealthy window counts."""
    return dashboard.rollup(latest_gateway_metrics(spark, data_dir))


def _parse_on_time_payments(messages: DataFrame) -> DataFrame:
    events = parsing.parse_payments(messages, REQUIRED_PAYMENT_FIELDS)
    return routing.accepted(routing.classify(events))
