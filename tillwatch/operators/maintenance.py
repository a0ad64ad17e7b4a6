"""Idempotent jobs that write or repair stored tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    lit,
    struct,
    when,
)

from tillwatch.conventions import ARRIVAL_ORDER, MAX_DELAY, ON_TIME, WINDOW
from tillwatch.functions.measures import money_sum
from tillwatch.functions.times import period_start, utc_date
from tillwatch.operators import routing
from tillwatch.operators.metrics import GATEWAY_WINDOW_KEYS, gateway_metrics
from tillwatch.operators.ordered import first_per_key, with_history
from tillwatch.operators.parsing import parse_payments
from tillwatch.operators.skew import broadcast_join_if_small
from tillwatch.operators.slices import balanced_slices
from tillwatch.schemas import MESSAGE_SCHEMA, PAYMENT_SCHEMA, PAYMENT_FIELDS
from tillwatch.sources import storage, tables
from tillwatch.sources.versions import DatePartitionedTable, store


def backfill(messages: DataFrame, bronze_path: str, dead_letter_path: str) -> DataFrame:
    """Route all messages to the bronze and dead letter tables and summarise their contents.

    Both tables are partitioned by `event_date` and fully overwritten. Dead letters retain their
    reason, topic position and payload.
    """
    payload = when(col("route") != ON_TIME, col("msg_value"))
    routed = tables.materialize(
        routing.classify(parse_payments(messages)).withColumns(
            {
                "msg_value": payload,
                "event_date": utc_date(routing.effective_event_time()),
            }
        )
    )
    on_time = routing.accepted(routed).select(*PAYMENT_FIELDS, "event_date")
    bronze = store(on_time, bronze_path, "event_date")
    dead_letters = store(routing.rejected(routed), dead_letter_path, "event_date")

    columns = ["event_date", "event_id", "amount"]
    return (
        bronze.select(*columns, lit(ON_TIME).alias("route"))
        .unionByName(dead_letters.select(*columns, col("reason").alias("route")))
        .groupBy("event_date", "route")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_events"),
            money_sum("amount").alias("total_amount"),
        )
    )


def quarantine_future(
    messages: DataFrame, path: str, max_future: timedelta = MAX_DELAY
) -> DataFrame:
    """Write valid future-dated messages and their payloads by `ingest_date`; return the table."""
    valid_payments, _ = routing.split_valid(parse_payments(messages))
    future_dated = routing.filter_future_dated(valid_payments, max_future).select(
        *MESSAGE_SCHEMA.names,
        *PAYMENT_FIELDS,
        "lead_us",
        utc_date("ingest_ts").alias("ingest_date"),
    )
    return store(future_dated, path, "ingest_date")


def compact_payments(payments: DataFrame, path: str) -> DataFrame:
    """Write deduplicated payments by `event_date`; return before and after stats per partition."""
    compacted = store(_with_event_date(payments.distinct()), path, "event_date")
    stats_before = (
        _with_event_date(payments)
        .groupBy("event_date")
        .agg(count("*").alias("rows_before"))
    )
    stats_after = compacted.groupBy("event_date").agg(
        count("*").alias("rows_after"),
        money_sum("amount").alias("total_amount"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )
    return stats_before.join(stats_after, "event_date", "full")


def compact_log(log: DataFrame, path: str) -> DataFrame:
    """Write the gateway log without unchanged revisions, partitioned by `window_date`.

    Point-in-time queries give the same metrics on the compacted log as on the full one. Returns
    before and after stats per partition.
    """
    order_cols = ["loaded_at"]
    metric_cols = [
        name for name in log.columns if name not in (*GATEWAY_WINDOW_KEYS, *order_cols)
    ]
    dated_log = log.withColumn("window_date", utc_date("window_start"))
    slices = balanced_slices(log, GATEWAY_WINDOW_KEYS, order_cols)
    revisions = with_history(
        dated_log.distinct(),
        GATEWAY_WINDOW_KEYS,
        order_cols,
        slices,
        previous=metric_cols,
    )
    changes = revisions.filter(~equal_null("previous", struct(*metric_cols))).drop(
        "previous"
    )

    compacted = store(changes, path, "window_date")
    stats_before = dated_log.groupBy("window_date").agg(count("*").alias("rows_before"))
    stats_after = compacted.groupBy("window_date").agg(
        count("*").alias("rows_after"),
        count_distinct(*GATEWAY_WINDOW_KEYS).alias("windows"),
    )
    return stats_before.join(stats_after, "window_date", "full")


def create_table_if_missing(events: DataFrame, path: str) -> None:
    """Write `events` as a date-partitioned table, unless an earlier run completed one at `path`."""
    spark = events.sparkSession
    marker_path = f"{path}/_COPIED"
    if storage.exists(spark, marker_path):
        return
    if any(name[0] not in "._" for name in storage.list_dir(spark, path)):
        raise FileExistsError(f"{path} holds data that is not a finished copy.")
    tables.append(_with_event_date(events), path, "event_date")
    storage.create_marker_file(spark, marker_path)


def insert_new_events(events: DataFrame, path: str) -> DataFrame:
    """Append events whose id is not in any partition of the table; return the updated table.

    `events` must have one row per id. Existing ids are deduplicated before the shuffle, in case
    the table holds many duplicates.
    """
    spark = events.sparkSession
    existing_ids = (
        tables.read_or_empty(spark, path, events.schema).select("event_id").distinct()
    )
    tables.append(
        _with_event_date(events.join(existing_ids, "event_id", "anti")),
        path,
        "event_date",
    )
    return tables.read_or_empty(spark, path, events.schema)


def merge_backlog(messages: DataFrame, archive_path: str) -> DataFrame:
    """Insert the first on-time message of each event not yet archived; return counts per date."""
    on_time = routing.accepted(routing.classify(parse_payments(messages)))
    candidates = tables.materialize(on_time.select(*ARRIVAL_ORDER, *PAYMENT_FIELDS))
    archive = tables.read_or_empty(messages.sparkSession, archive_path, PAYMENT_SCHEMA)
    counts_before = tables.materialize(
        _count_by_date(existing_rows=archive, offered=candidates)
    )
    deduplicated = first_per_key(candidates, ["event_id"], ARRIVAL_ORDER).select(
        *PAYMENT_FIELDS
    )
    counts_after = _count_by_date(
        final_rows=insert_new_events(deduplicated, archive_path)
    )
    inserted_count = col("final_rows") - col("existing_rows")
    return (
        counts_before.join(counts_after, "event_date", "left")
        .fillna(0, "final_rows")
        .select(
            "event_date",
            "existing_rows",
            inserted_count.alias("inserted_rows"),
            (col("offered") - inserted_count).alias("skipped_rows"),
            "final_rows",
        )
    )


def restate_metrics(
    archive: DataFrame, archive_version: str, late_payments: DataFrame, path: str
) -> DataFrame:
    """Upsert the windows affected by late payments missing from the archive; return the table.

    Affected windows are recomputed from the payments rather than adjusted by a delta, which makes
    the job idempotent. The first run initialises the table with the archive's metrics. If
    `archive_version` changes, those metrics and their corrections are replaced in a single step.
    """
    table = DatePartitionedTable(archive.sparkSession, path, "window_date")
    recovered = tables.materialize(
        late_payments.join(archive.select("event_id").distinct(), "event_id", "anti")
    )
    if not table.exists():
        table.replace(
            _compute_restated_metrics(archive, recovered.limit(0)), archive_version
        )
    elif table.label() != archive_version:
        return table.replace(
            _compute_restated_metrics(archive, recovered), archive_version
        ).drop("window_date")
    window_start = period_start("event_timestamp", WINDOW).alias("window_start")
    affected_windows = recovered.select(window_start, "gateway").distinct()
    affected_payments = broadcast_join_if_small(
        archive.select("*", window_start), affected_windows, GATEWAY_WINDOW_KEYS, "semi"
    )
    restated = _compute_restated_metrics(
        affected_payments.drop("window_start"), recovered
    )

    def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, list(GATEWAY_WINDOW_KEYS), "anti").unionByName(
            updates
        )

    table.upsert(restated, merge_updates)
    return table.read(restated.schema).drop("window_date")


def _compute_restated_metrics(archived: DataFrame, recovered: DataFrame) -> DataFrame:
    payments = archived.unionByName(
        recovered.withColumn("is_recovered", lit(True)), allowMissingColumns=True
    )
    recovered_count = col("recovered_payments")
    action = (
        when(recovered_count == 0, "unchanged")
        .when(recovered_count == col("total_payments"), "inserted")
        .otherwise("updated")
    )
    metrics = gateway_metrics(
        payments, extra={"recovered_payments": count("is_recovered")}
    )
    return metrics.withColumns(
        {"action": action, "window_date": utc_date("window_start")}
    )


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("event_timestamp"))


def _count_by_date(**named_dfs: DataFrame) -> DataFrame:
    """Count rows per event date, with one count column per named DataFrame."""
    tagged_dfs = [
        _with_event_date(df).select("event_date", lit(name).alias("side"))
        for name, df in named_dfs.items()
    ]
    count_aggs = [count_if(col("side") == name).alias(name) for name in named_dfs]
    return (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("event_date").agg(*count_aggs)
    )
