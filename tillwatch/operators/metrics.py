"""Windowed metrics and their revision logs.

The aggregations support both batch and streaming input. They are sums and counts, which Spark
partially aggregates before the shuffle, so a high-volume gateway causes no skew.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, struct

from tillwatch.conventions import TRIGGER_INTERVAL, WINDOW
from tillwatch.functions.measures import (
    is_failed_payment,
    money_sum,
    alias_columns,
    succeeded,
)
from tillwatch.functions.times import (
    timestamp_literal,
    format_interval,
    period_start,
    shift_timestamp,
)
from tillwatch.operators.routing import effective_event_time

GATEWAY_WINDOW_KEYS = ("window_start", "gateway")
REASON_WINDOW_KEYS = ("window_start", "reason")


def gateway_metrics(
    payments: DataFrame,
    window: timedelta = WINDOW,
    by: Sequence[str] = ("gateway",),
    slide: timedelta | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute volume, amount and failure rate per event-time window and gateway.

    All rows are counted, including duplicates. Timeouts count towards the total only. Amounts are
    summed over all statuses and currencies; use `by=("gateway", "currency")` to separate
    currencies. `slide` enables sliding windows, and `extra` adds further aggregates.
    """
    agg_exprs = _payment_agg_exprs() | dict(extra or {})
    windows = _aggregate_by_window(
        payments, "event_timestamp", window, by, agg_exprs, slide
    )
    return windows.select(
        "window_start", "window_end", *by, *_log_metric_columns(), *(extra or {})
    )


def aggregate_gateway_totals(
    payments: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Compute the exact counts and sums behind `gateway_metrics`, for incremental updates."""
    return _aggregate_by_window(
        payments, "event_timestamp", window, ["gateway"], _payment_agg_exprs()
    )


def add_payments_to_totals(
    totals: DataFrame, payments: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Add `payments` to the output of `aggregate_gateway_totals`, for existing windows only."""
    increments = aggregate_gateway_totals(payments, window).select(
        *GATEWAY_WINDOW_KEYS, struct("*").alias("more")
    )
    sums = {
        name: coalesce(col(name) + col("more")[name], name)
        for name in _payment_agg_exprs()
    }
    return (
        totals.join(increments, list(GATEWAY_WINDOW_KEYS), "left")
        .withColumns(sums)
        .drop("more")
    )


def to_gateway_log(revisions: DataFrame) -> DataFrame:
    """Convert totals with a `loaded_at` column to the gateway log schema."""
    return revisions.select(
        "window_start", "window_end", "gateway", *_log_metric_columns(), "loaded_at"
    )


def dead_letter_metrics(
    rejects: DataFrame,
    window: timedelta = WINDOW,
    max_future: timedelta | None = None,
    by: Sequence[str] = ("reason",),
) -> DataFrame:
    """Count rejects per window and reason, using ingestion time if the event time is unusable."""
    timestamped = rejects.select(
        effective_event_time(max_future).alias("filed_at"), *by
    )
    return _aggregate_by_window(
        timestamped, "filed_at", window, by, {"event_count": count("*")}
    )


def order_metrics(orders: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Aggregate order event counts, amounts and items per event-time window and currency."""
    agg_exprs = {
        "order_events": count("*"),
        "total_amount": money_sum("amount"),
        "total_items": F.sum("items_count"),
    }
    windows = _aggregate_by_window(
        orders, "event_timestamp", window, ["currency"], agg_exprs
    )
    avg_amount = col("total_amount").cast("double") / col("order_events")
    return windows.withColumn("avg_amount", avg_amount).drop("window_end")


def simulate_metric_revisions(
    payments: DataFrame,
    window: timedelta = WINDOW,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Compute the cumulative revisions that a stream would log at the given trigger interval."""
    batched = with_loaded_at(
        payments,
        shift_timestamp(period_start("ingest_ts", trigger_interval), trigger_interval),
    )
    agg_exprs = _payment_agg_exprs()
    increments = _aggregate_by_window(
        batched, "event_timestamp", window, ["gateway", "loaded_at"], agg_exprs
    )
    running_spec = Window.partitionBy(*GATEWAY_WINDOW_KEYS).orderBy("loaded_at")
    return to_gateway_log(
        increments.withColumns(
            {name: F.sum(name).over(running_spec) for name in agg_exprs}
        )
    )


def with_loaded_at(metrics: DataFrame, loaded_at: datetime | Column) -> DataFrame:
    """Add the `loaded_at` timestamp that readers use to order revisions."""
    return metrics.withColumn("loaded_at", timestamp_literal(loaded_at))


def get_latest_revisions(
    log: DataFrame, keys: Sequence[str] = GATEWAY_WINDOW_KEYS, **overrides: Column
) -> DataFrame:
    """Return the latest revision per key; `overrides` replaces the aggregate for named columns.

    Revisions are cumulative, so every reader of a log must apply this first. Revisions with the
    same load time are duplicates, so each column can be selected independently in a hash aggregate.
    """
    latest_exprs = {
        name: max_by(name, "loaded_at") for name in log.columns if name not in keys
    }
    return (
        log.groupBy(*keys)
        .agg(*alias_columns(latest_exprs | overrides))
        .select(*log.columns)
    )


def _aggregate_by_window(
    df: DataFrame,
    time_col: str,
    window: timedelta,
    by: Sequence[str],
    agg_exprs: Mapping[str, Column],
    slide: timedelta | None = None,
) -> DataFrame:
    time_window = F.window(
        time_col, format_interval(window), format_interval(slide or window)
    )
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return (
        df.groupBy(time_window, *by)
        .agg(*alias_columns(agg_exprs))
        .select(*alias_columns(bounds), *by, *agg_exprs)
    )


def _payment_agg_exprs() -> dict[str, Column]:
    return {
        "total_payments": count("*"),
        "successful_payments": count_if(succeeded()),
        "failed_payments": count_if(is_failed_payment()),
        "total_amount": F.sum("amount"),
    }


def _log_metric_columns() -> list[Column]:
    """Return the log's metric columns. Amounts are summed exactly and cast to double only here."""
    payment_count = col("total_payments")
    amount = col("total_amount").cast("double")
    return [
        payment_count,
        col("successful_payments"),
        col("failed_payments"),
        amount.alias("total_amount"),
        (amount / payment_count).alias("avg_amount"),
        (col("failed_payments") / payment_count).alias("failure_rate"),
    ]
