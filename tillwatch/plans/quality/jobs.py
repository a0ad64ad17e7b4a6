"""Data quality jobs for the topics, the payment archive and the metric logs."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.conventions import REQUIRED_PAYMENT_FIELDS
from tillwatch.operators import (
    archive_quality,
    delivery,
    log_audit,
    metrics,
    parsing,
    routing,
    topic_quality,
)
from tillwatch.plans.dashboard.jobs import (
    dead_letter_metrics,
    latest_dead_letter_metrics,
)
from tillwatch.schemas import ORDER_SCHEMA, ORDER_FIELDS, PAYMENT_FIELDS
from tillwatch.sources.tables import read_table, read_topics


def reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid payment messages by missing required fields, to help debug producers."""
    return topic_quality.count_reject_causes(_read_payment_events(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing payload fields and JSON types with the declared schemas."""
    messages = topic_quality.union_topics(read_topics(spark, data_dir))
    return topic_quality.detect_schema_drift(
        messages, {"payments": PAYMENT_FIELDS, "orders": ORDER_FIELDS}
    )


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute broker arrival delay percentiles for valid payments, per gateway and hour."""
    valid_df, _ = routing.split_valid(_read_payment_events(spark, data_dir))
    return topic_quality.compute_delay_percentiles(valid_df)


def late_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejections and resulting failure rate for each candidate lateness threshold."""
    valid_df, _ = routing.split_valid(_read_payment_events(spark, data_dir))
    return topic_quality.sweep_lateness_thresholds(valid_df)


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows a plain 2-minute event-time watermark would drop per streaming metric."""
    return topic_quality.simulate_watermark_drops(
        routing.classify(_read_payment_events(spark, data_dir))
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and key skew per partition and window, for sizing and rekeying topics."""
    return topic_quality.compute_partition_load(
        topic_quality.union_topics(read_topics(spark, data_dir))
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit message keys that are missing or differ from the payload id, breaking per-key order."""
    topics = read_topics(spark, data_dir)
    payments = parsing.parse_payments(topics["payments"], ["order_id"])
    orders = parsing.decode(topics["orders"], ORDER_SCHEMA, ["customer_id"])
    audits = {
        "payments": delivery.audit_message_keys(payments, "order_id"),
        "orders": delivery.audit_message_keys(orders, "customer_id"),
    }
    return topic_quality.union_topics(audits)


def partition_clock_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far arrival times are out of order per partition, for sizing the watermark."""
    return delivery.measure_out_of_order_arrivals(
        topic_quality.union_topics(read_topics(spark, data_dir))
    )


def redelivery_memory_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the redeliveries streaming deduplication would catch and miss for each state TTL."""
    on_time_df = routing.accepted(
        routing.classify(_read_payment_events(spark, data_dir))
    )
    return delivery.sweep_dedup_ttl(on_time_df)


def deduplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment archive by event id and count the copies of each event."""
    return archive_quality.deduplicate(read_table(spark, data_dir, "payment_archive"))


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered events inflate daily counts, amounts and failure rates."""
    return archive_quality.duplicate_inflation(
        read_table(spark, data_dir, "payment_archive")
    )


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived event ids with conflicting records, where deduplication would lose data."""
    return archive_quality.conflicting_events(
        read_table(spark, data_dir, "payment_archive")
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived payments per day that violate each of the producers' value constraints."""
    return archive_quality.domain_violations(
        read_table(spark, data_dir, "payment_archive")
    )


def misspelled_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gateway names with uppercase or padding, and the traffic dashboards miss as a result."""
    return archive_quality.misspelled_gateways(
        read_table(spark, data_dir, "payment_archive")
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amount is an outlier for their currency."""
    return archive_quality.amount_outliers(
        read_table(spark, data_dir, "payment_archive")
    )


def audit_metrics_against_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published gateway counts with counts recomputed from the archive, per window."""
    return log_audit.compare_counts(
        metrics.get_latest_revisions(read_table(spark, data_dir, "gateway_metric_log")),
        metrics.gateway_metrics(read_table(spark, data_dir, "payment_archive")),
    )


def audit_dead_letter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published reject counts with counts recomputed from dead letters, per window."""
    return log_audit.compare_reject_counts(
        latest_dead_letter_metrics(spark, data_dir),
        dead_letter_metrics(spark, data_dir),
    )


def metric_log_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions in either log whose cumulative count decreased, indicating state loss."""
    return log_audit.find_count_regressions(
        read_table(spark, data_dir, "gateway_metric_log"),
        read_table(spark, data_dir, "dead_letter_metric_log"),
    )


def metric_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure window settling time and how often an early revision is a false alarm."""
    return log_audit.compute_settling_stats(
        read_table(spark, data_dir, "gateway_metric_log")
    )


def _read_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "payment_messages")
    return parsing.parse_payments(messages, REQUIRED_PAYMENT_FIELDS)
