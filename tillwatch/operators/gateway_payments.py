"""Gateway analyses that require payment-level data from the archive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    try_divide,
    when,
)

from tillwatch.conventions import TIMEOUT, WINDOW
from tillwatch.functions.measures import (
    is_failed_payment,
    money_sum,
    alias_columns,
    succeeded,
)
from tillwatch.functions.times import to_micros, micros_between, period_start, utc_date
from tillwatch.operators.ordered import (
    top_n_per_key,
    with_history,
    with_trailing_totals,
)
from tillwatch.operators.slices import balanced_slices, daily_slices

MIN_BURST_LENGTH = 10
MIN_TRAFFIC_GAP = timedelta(minutes=15)


def failure_bursts(
    payments: DataFrame, min_length: int = MIN_BURST_LENGTH, window: timedelta = WINDOW
) -> DataFrame:
    """Find runs of at least `min_length` consecutive failures per gateway and window.

    Each run is identified by the running count of non-failures before it (gaps and islands).
    """
    keys = ["gateway", "window_start"]
    order_cols = ["event_timestamp", "event_id", "status"]
    window_start = period_start("event_timestamp", window)
    slices = balanced_slices(
        payments.withColumn("window_start", window_start), keys, order_cols
    )
    events = payments.groupBy("gateway", *order_cols).agg(count("*").alias("copies"))
    events = events.withColumn("window_start", window_start)
    non_failure_count = when(is_failed_payment(), 0).otherwise(col("copies"))
    return (
        with_history(
            events, keys, order_cols, slices, totals={"run": non_failure_count}
        )
        .filter(is_failed_payment())
        .groupBy(*keys, "run")
        .agg(
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
            F.sum("copies").alias("run_length"),
        )
        .filter(col("run_length") >= min_length)
        .drop("run")
    )


def find_traffic_gaps(
    payments: DataFrame, min_gap: timedelta = MIN_TRAFFIC_GAP
) -> DataFrame:
    """Find gaps longer than `min_gap` between consecutive payments of a gateway.

    Such a gap cannot fit inside a time bucket of length `min_gap`, so only the first and last
    timestamp of each bucket need to be sorted.
    """
    buckets = payments.groupBy("gateway", period_start("event_timestamp", min_gap)).agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )
    slices = daily_slices("first_ts")
    with_previous = with_history(
        buckets, ["gateway"], ["first_ts"], slices, previous=["last_ts"]
    )
    gaps = with_previous.select(
        "gateway",
        col("previous.last_ts").alias("silence_start"),
        col("first_ts").alias("silence_end"),
        micros_between("previous.last_ts", "first_ts").alias("silence_us"),
    )
    return gaps.filter(col("silence_us") > to_micros(min_gap))


def trailing_failure_rate(
    payments: DataFrame, lookback: timedelta = WINDOW
) -> DataFrame:
    """Compute each gateway's failure rate over the `lookback` before each payment timestamp."""
    counts = payments.groupBy("gateway", "event_timestamp").agg(
        count("*").alias("payments"), count_if(is_failed_payment()).alias("failures")
    )
    totals = {"prior_payments": col("payments"), "prior_failures": col("failures")}
    return (
        with_trailing_totals(
            counts, ["gateway"], "event_timestamp", totals, lookback, like=payments
        )
        .withColumn(
            "prior_failure_rate", try_divide("prior_failures", "prior_payments")
        )
        .drop("payments", "failures")
    )


def top_failure_reasons(payments: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` failure reasons per gateway and day, with their share of its failures."""
    keys = ["event_date", "gateway"]
    reason_counts = (
        payments.filter(is_failed_payment() & isnotnull("gateway"))
        .groupBy(
            utc_date("event_timestamp").alias("event_date"), "gateway", "failure_reason"
        )
        .agg(count("*").alias("failures"))
    )
    order_cols = [desc("failures"), asc_nulls_last("failure_reason")]
    totals = reason_counts.groupBy(*keys).agg(F.sum("failures").alias("all_failures"))
    share = col("failures") / col("all_failures")
    return (
        top_n_per_key(reason_counts, keys, order_cols, n, "reason_rank")
        .join(totals, keys)
        .select(
            *keys, "reason_rank", "failure_reason", "failures", share.alias("share")
        )
    )


def currency_summary(payments: DataFrame) -> DataFrame:
    """Aggregate attempts and amounts per currency by day and gateway, with subtotals and totals."""
    count_aggs = {
        "attempts": count("*"),
        "successes": count_if(succeeded()),
        "failures": count_if(is_failed_payment()),
        "timeouts": count_if(col("status") == TIMEOUT),
    }
    amount_aggs = {
        "attempted_amount": F.sum("amount"),
        "collected_amount": F.sum(when(succeeded(), col("amount"))),
    }
    keys = ["currency", "event_date", "gateway"]
    dated_payments = payments.withColumn("event_date", utc_date("event_timestamp"))
    base_totals = dated_payments.groupBy(*keys).agg(
        *alias_columns(count_aggs | amount_aggs)
    )

    by_day = grouping("event_date") == 0
    by_gateway = grouping("gateway") == 0
    grain = (
        when(by_day & by_gateway, "day_gateway")
        .when(by_day, "day")
        .when(by_gateway, "gateway")
        .otherwise("total")
    )
    grouping_sets = [
        keys,
        ["currency", "event_date"],
        ["currency", "gateway"],
        ["currency"],
    ]
    summary = base_totals.groupingSets(grouping_sets, *keys).agg(
        grain.alias("grain"),
        *[F.sum(name).alias(name) for name in count_aggs],
        *[money_sum(name).alias(name) for name in amount_aggs],
    )
    return summary.select("grain", *keys, *count_aggs, *amount_aggs)
