"""Output sinks for the monitor. Each runs as a separate query with its own checkpoint."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.conventions import WINDOW
from tillwatch.functions.times import utc_date
from tillwatch.operators import metrics, routing
from tillwatch.operators.dead_letters import build_dead_letters
from tillwatch.schemas import (
    DEAD_LETTER_LOG_SCHEMA,
    TIMESTAMP,
    MESSAGE_SCHEMA,
    PAYMENT_SCHEMA,
    PAYMENT_FIELDS,
    STRING,
    schema_of,
)
from tillwatch.session import cached
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.versions import DatePartitionedTable
from tillwatch.streaming.intake import on_time_events
from tillwatch.streaming.runtime import BatchWriter, Runtime

STORED_DEAD_LETTER_SCHEMA = schema_of(
    letter_key=STRING, letter_value=STRING, ingest_ts=TIMESTAMP
)


def start_bronze(
    routed: DataFrame, target: Endpoint, runtime: Runtime
) -> StreamingQuery:
    """Append all accepted payments, including redeliveries, partitioned by event date."""
    return start_archiving("bronze", routing.accepted(routed), target, runtime)


def start_archiving(
    query_name: str, payments: DataFrame, target: Endpoint, runtime: Runtime
) -> StreamingQuery:
    """Append a stream of payments to `target`, partitioned by event date.

    File targets are written with `foreachBatch` because the metadata log of Spark's file sink
    would make readers ignore files added by other writers.
    """
    output_df = payments.select(
        *PAYMENT_FIELDS, utc_date("event_timestamp").alias("event_date")
    )
    if not target.is_files:
        return runtime.start(query_name, target.appender(output_df))
    append_batch = runtime.appender(query_name, target, "event_date")
    return runtime.start(query_name, output_df.writeStream.foreachBatch(append_batch))


def start_dead_letters(
    routed: DataFrame, target: Endpoint, runtime: Runtime
) -> StreamingQuery:
    """Write invalid and late payments to the dead-letter sink with a zero trigger interval."""
    writer = target.appender(
        format_dead_letters(routing.rejected(routed), target), "ingest_date"
    )
    return runtime.without_pause().start("dead_letters", writer)


def format_dead_letters(rejected_df: DataFrame, target: Endpoint) -> DataFrame:
    """Format rejected payments for `target`: Kafka key/value pairs or rows with `ingest_date`."""
    dead_letters = build_dead_letters(rejected_df)
    if target.is_topic:
        return dead_letters.select("letter_key", "letter_value").toDF("key", "value")
    return dead_letters.withColumn("ingest_date", utc_date("ingest_ts"))


def read_dead_letters(spark: SparkSession, target: Endpoint) -> DataFrame:
    """Read dead letters from `target`. For a topic, `ingest_ts` is their publish time."""
    if not target.is_topic:
        return target.read(spark, STORED_DEAD_LETTER_SCHEMA)
    string_cols = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return (
        target.read(spark, MESSAGE_SCHEMA)
        .select(*string_cols, "ingest_ts")
        .toDF(*STORED_DEAD_LETTER_SCHEMA.names)
    )


def start_gateway_log(
    routed: DataFrame,
    target: Endpoint,
    runtime: Runtime,
    window: timedelta = WINDOW,
    recovered: Endpoint | None = None,
) -> StreamingQuery:
    """Append a revision for each gateway window update. The watermark evicts closed windows.

    Every revision includes the window's payments from the `recovered` directory.
    """
    append_batch = _make_log_appender("gateway_log", target, runtime)

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        spark = totals.sparkSession
        if not (recovered and recovered.dates(spark, "event_date")):
            append_batch(metrics.to_gateway_log(totals), batch_id)
            return
        with cached(totals):
            since = totals.agg(F.min(utc_date("window_start")).cast("string")).first()[
                0
            ]
            late_df = recovered.read_since(
                spark, PAYMENT_SCHEMA, "event_date", since or str(date.max)
            )
            append_batch(
                metrics.to_gateway_log(
                    metrics.add_payments_to_totals(totals, late_df, window)
                ),
                batch_id,
            )

    running_totals = metrics.aggregate_gateway_totals(on_time_events(routed), window)
    return runtime.start(
        "gateway_log", _build_revision_writer(running_totals).foreachBatch(write_batch)
    )


def start_dead_letter_log(
    routed: DataFrame,
    target: Endpoint,
    runtime: Runtime,
    window: timedelta = WINDOW,
    max_future: timedelta | None = None,
) -> StreamingQuery:
    """Append a revision whenever a window's count of rejected records changes.

    Rejected records can be arbitrarily old, so windows never close and their number depends on
    what producers send. Counts are therefore stored in a date-partitioned table instead of
    streaming state, and each batch reads and rewrites only the affected partitions.
    """
    append_batch = _make_log_appender("dead_letter_log", target, runtime)
    counts_table = DatePartitionedTable(
        runtime.spark, runtime.folder("dead_letter_counts"), "window_date"
    )
    group_keys = ["window_date", "window_start", "window_end", "reason"]
    agg_funcs = {"event_count": F.sum, "loaded_at": F.max, "batch_id": F.max}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = metrics.dead_letter_metrics(
            batch_df, window, max_future, by=("reason", "loaded_at")
        )
        with cached(
            _with_window_date(new_counts).withColumn(
                "batch_id", lit(batch_id).cast("long")
            )
        ) as new_counts:
            dates = counts_table.dates_of(new_counts)
            if counts_table.label() != str(batch_id):
                grouped = (
                    counts_table.read(new_counts.schema, dates)
                    .unionByName(new_counts)
                    .groupBy(*group_keys)
                )
                agg_exprs = [
                    agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
                ]
                counts_table.replace_dates(
                    dates, grouped.agg(*agg_exprs), label=str(batch_id)
                )
            revisions = counts_table.read(new_counts.schema, dates).filter(
                col("batch_id") == batch_id
            )
            append_batch(revisions.select(*DEAD_LETTER_LOG_SCHEMA.names), batch_id)

    rejected_df = routing.rejected(routed).select(
        "event_timestamp", "ingest_ts", "reason"
    )
    timestamped_df = metrics.with_loaded_at(rejected_df, current_timestamp())
    return runtime.start(
        "dead_letter_log", timestamped_df.writeStream.foreachBatch(write_batch)
    )


def start_revision_log(
    query_name: str,
    totals: DataFrame,
    target: Endpoint,
    runtime: Runtime,
    large_state: bool = False,
) -> StreamingQuery:
    """Append each updated row of a streaming aggregate with its `loaded_at` timestamp."""
    writer = _build_revision_writer(totals).foreachBatch(
        _make_log_appender(query_name, target, runtime)
    )
    return runtime.start(query_name, writer, large_state)


def append_revisions(revisions: DataFrame, target: Endpoint, batch_name: str) -> None:
    """Append revisions once per `batch_name`. File targets are partitioned by window date."""
    target.append_once(_with_window_date(revisions), batch_name, "window_date")


def _build_revision_writer(totals: DataFrame) -> DataStreamWriter:
    """Build an update-mode writer that sets `loaded_at` to the batch timestamp.

    Spark checkpoints the timestamp before running the batch, so retries produce the same revisions.
    """
    return metrics.with_loaded_at(totals, current_timestamp()).writeStream.outputMode(
        "update"
    )


def _make_log_appender(
    query_name: str, target: Endpoint, runtime: Runtime
) -> BatchWriter:
    """Return a batch writer that appends revisions as one file per date.

    Batches have few revisions, so repartitioning avoids a small file per state partition.
    """
    append_batch = runtime.appender(query_name, target, "window_date")
    return lambda revisions, batch_id: append_batch(
        _with_window_date(revisions).repartition("window_date"), batch_id
    )


def _with_window_date(df: DataFrame) -> DataFrame:
    return df.withColumn("window_date", utc_date("window_start"))
