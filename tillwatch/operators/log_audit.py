"""Reconciliation and data quality checks for the metrics published in the revision logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    when,
)

from tillwatch.conventions import RED_RATE
from tillwatch.functions.times import micros_between, utc_date
from tillwatch.operators.metrics import GATEWAY_WINDOW_KEYS, REASON_WINDOW_KEYS
from tillwatch.operators.ordered import with_history
from tillwatch.operators.slices import balanced_slices


def compare_counts(logged: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Reconcile logged window counts with those recomputed from the archive, adding a `verdict`."""

    def select_counts(metrics: DataFrame, prefix: str) -> DataFrame:
        return metrics.select(
            *GATEWAY_WINDOW_KEYS,
            col("total_payments").alias(f"{prefix}_total"),
            col("failed_payments").alias(f"{prefix}_failed"),
        )

    totals_match = col("logged_total") == col("archived_total")
    failures_match = col("logged_failed") == col("archived_failed")
    verdict = (
        when(isnull("archived_total"), "log_only")
        .when(isnull("logged_total"), "archive_only")
        .when(totals_match & failures_match, "equal")
        .otherwise("differs")
    )
    joined = select_counts(logged, "logged").join(
        select_counts(recomputed, "archived"), [*GATEWAY_WINDOW_KEYS], "full"
    )
    return joined.withColumn("verdict", verdict)


def compare_reject_counts(logged: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Reconcile logged reject counts with stored dead letter counts, adding `unlogged_count`."""
    combined = logged.withColumnRenamed("event_count", "logged_count").unionByName(
        recomputed.withColumnRenamed("event_count", "stored_count"),
        allowMissingColumns=True,
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("logged_count", "stored_count")
    ]
    unlogged_count = col("stored_count") - col("logged_count")
    return (
        combined.groupBy(*REASON_WINDOW_KEYS)
        .agg(*sums)
        .withColumn("unlogged_count", unlogged_count)
    )


def find_count_regressions(
    gateway_log: DataFrame, dead_letter_log: DataFrame
) -> DataFrame:
    """Find revisions whose cumulative count decreased, meaning that the writer lost its state."""

    def select_counts(
        log: DataFrame, log_name: str, label_col: str, count_col: str
    ) -> DataFrame:
        return log.select(
            lit(log_name).alias("log_name"),
            "window_start",
            col(label_col).alias("label"),
            "loaded_at",
            col(count_col).alias("new_count"),
        )

    revisions = select_counts(
        gateway_log, "gateway_log", "gateway", "total_payments"
    ).unionByName(
        select_counts(dead_letter_log, "dead_letter_log", "reason", "event_count")
    )
    keys = ["log_name", "window_start", "label"]
    order_cols = ["loaded_at"]
    slices = balanced_slices(revisions, keys, order_cols)
    with_previous = with_history(
        revisions.distinct(),
        keys,
        order_cols,
        slices,
        previous=[*order_cols, "new_count"],
    )
    return with_previous.filter(col("new_count") < col("previous.new_count")).select(
        *keys,
        "loaded_at",
        col("previous.loaded_at").alias("previous_loaded_at"),
        col("previous.new_count").alias("previous_count"),
        "new_count",
    )


def compute_settling_stats(log: DataFrame, red_rate: float = RED_RATE) -> DataFrame:
    """Summarise the time to each window's final revision and false alarms, per gateway and day."""
    is_final_red = col("final_rate") >= red_rate
    window_stats = log.groupBy(*GATEWAY_WINDOW_KEYS).agg(
        count_distinct("loaded_at").alias("revisions"),
        F.max("failure_rate").alias("peak_rate"),
        max_by("failure_rate", "loaded_at").alias("final_rate"),
        max_by(micros_between("window_end", "loaded_at"), "loaded_at").alias(
            "settle_us"
        ),
    )
    return window_stats.groupBy(
        "gateway", utc_date("window_start").alias("window_date")
    ).agg(
        count("*").alias("windows"),
        F.sum("revisions").alias("revisions"),
        count_if(is_final_red).alias("red_windows"),
        count_if((col("peak_rate") >= red_rate) & ~is_final_red).alias("false_alarms"),
        F.max("settle_us").alias("max_settle_us"),
    )
