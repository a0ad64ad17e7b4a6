"""Jobs that build or repair tables under `output_dir`. Input tables are never modified."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators import maintenance, retention, silver
from tillwatch.operators.dead_letters import recoverable_payments
from tillwatch.operators.parsing import parse_dead_letters, parse_orders, parse_payments
from tillwatch.schemas import PAYMENT_FIELDS
from tillwatch.sources.storage import fingerprint, new_shared_path
from tillwatch.sources.tables import read_table, table_path

RETENTION_CUTOFF = datetime(2025, 3, 7, tzinfo=timezone.utc)


def backfill_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess all retained messages into date-partitioned bronze and dead-letter tables."""
    base_path = output_dir or new_shared_path(spark, "backfill")
    messages = read_table(spark, data_dir, "payment_messages")
    return maintenance.backfill(
        messages, f"{base_path}/bronze", f"{base_path}/dead_letters"
    )


def quarantine_future_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine payments dated over two minutes ahead, which would otherwise count as on time."""
    path = f"{output_dir or new_shared_path(spark, 'quarantine')}/future_payments"
    quarantined = maintenance.quarantine_future(
        read_table(spark, data_dir, "payment_messages"), path
    )
    message_cols = ("msg_partition", "msg_offset", "ingest_ts")
    return quarantined.select(
        *message_cols, "event_id", "gateway", "event_timestamp", "lead_us"
    )


def compact_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the payment archive by date, dropping exact duplicates, and verify the row counts."""
    path = f"{output_dir or new_shared_path(spark, 'compaction')}/compacted_archive"
    return maintenance.compact_payments(
        read_table(spark, data_dir, "payment_archive"), path
    )


def compact_metric_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the gateway metric log by date, dropping no-op revisions."""
    path = f"{output_dir or new_shared_path(spark, 'compaction')}/compacted_gateway_log"
    return maintenance.compact_log(
        read_table(spark, data_dir, "gateway_metric_log"), path
    )


def merge_backlog_into_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert on-time messages into a stored copy of the archive, skipping existing events."""
    path = f"{output_dir or new_shared_path(spark, 'backlog')}/merged_archive"
    maintenance.create_table_if_missing(
        read_table(spark, data_dir, "payment_archive"), path
    )
    return maintenance.merge_backlog(
        read_table(spark, data_dir, "payment_messages"), path
    )


def replay_late_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently replay late payments from the dead letters into a stored copy of the archive."""
    path = f"{output_dir or new_shared_path(spark, 'recovery')}/recovered_archive"
    archive = read_table(spark, data_dir, "payment_archive")
    late_payments = recoverable_payments(
        read_table(spark, data_dir, "dead_letter_messages")
    )
    maintenance.create_table_if_missing(
        archive.withColumn("origin", lit("archive")), path
    )
    return maintenance.insert_new_events(
        late_payments.withColumn("origin", lit("replay")), path
    )


def restate_gateway_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gateway metrics, then restate the windows affected by recovered late payments."""
    path = f"{output_dir or new_shared_path(spark, 'restatement')}/gateway_metrics"
    archive = read_table(spark, data_dir, "payment_archive")
    late_payments = recoverable_payments(
        read_table(spark, data_dir, "dead_letter_messages")
    )
    version = fingerprint(spark, table_path(data_dir, "payment_archive"))
    return maintenance.restate_metrics(archive, version, late_payments, path)


def silver_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load usable payments from the archive, dead letters and topic into the silver table.

    Payments are deduplicated and enriched with their order as of the payment time.
    """
    path = f"{output_dir or new_shared_path(spark, 'silver')}/silver"
    read = partial(read_table, spark, data_dir)
    archive_df, dead_letter_df, topic_df = (
        payments.select(*PAYMENT_FIELDS, lit(origin).alias("origin"))
        for origin, payments in {
            "archive": read("payment_archive"),
            "letter": parse_dead_letters(read("dead_letter_messages")),
            "topic": parse_payments(read("payment_messages")),
        }.items()
    )
    silver.load(archive_df.union(dead_letter_df), read("order_archive"), path)
    return silver.load(topic_df, parse_orders(read("order_messages")), path)


def expire_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Delete the orders that ended before the cutoff from stored archives and dead letters."""
    sources = {
        name: read_table(spark, data_dir, name)
        for name in retention.RETENTION_TIME_COLUMNS
    }
    return retention.delete_expired(
        sources, output_dir or new_shared_path(spark, "retention"), cutoff
    )
