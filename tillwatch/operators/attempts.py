"""Payment attempt analysis per order: outcomes, double charges and retries.

An attempt is a distinct archive row, so exact redeliveries count once. The archive can be heavily
skewed by order id, so no operator here collects a hot order's attempts in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tillwatch.conventions import FAILURE, TIMEOUT
from tillwatch.functions.measures import is_failed_payment, money_sum, succeeded
from tillwatch.operators.ordered import first_per_key, with_history
from tillwatch.operators.skew import split_hot_keys
from tillwatch.operators.slices import Slicing, balanced_slices, no_slicing
from tillwatch.schemas import MONEY_TOTAL
from tillwatch.session import get_shuffle_partitions

ATTEMPT_ORDER = ("event_timestamp", "event_id", "status", "gateway")

_CURVE_ROWS_PER_CHUNK = 100_000


def distinct_attempts(payments: DataFrame) -> DataFrame:
    """Return one row per attempt, with its order id and sort columns."""
    return payments.distinct().select("order_id", *ATTEMPT_ORDER)


def with_attempt_history(payments: DataFrame) -> DataFrame:
    """Return each attempt with `was_paid` (whether the order was already paid) and `previous`.

    `previous` holds the gateway and status of the order's preceding attempt.
    """
    success = succeeded().cast("int")
    slices = balanced_slices(payments, ["order_id"], ATTEMPT_ORDER[:2])

    def add_history(df: DataFrame, slicing: Slicing) -> DataFrame:
        return with_history(
            distinct_attempts(df),
            ["order_id"],
            ATTEMPT_ORDER,
            slicing,
            previous=["gateway", "status"],
            totals={"successes": success},
        )

    regular_df, hot_df = split_hot_keys(payments, ["order_id"], slices.is_cut)
    attempts = add_history(regular_df, no_slicing()).union(add_history(hot_df, slices))
    return attempts.withColumn("was_paid", col("successes") > success).drop("successes")


def attempts_until_paid(payments: DataFrame) -> DataFrame:
    """Return each order's attempts up to and including its first success."""
    return with_attempt_history(payments).filter(~col("was_paid"))


def order_outcomes(payments: DataFrame) -> DataFrame:
    """Summarise each order's attempt and gateway counts, final outcome and payment time."""
    regular_df, hot_df = split_hot_keys(payments, ["order_id"])
    return _aggregate_outcomes(regular_df).union(_aggregate_outcomes(hot_df))


def _aggregate_outcomes(payments: DataFrame) -> DataFrame:
    per_gateway = (
        distinct_attempts(payments)
        .groupBy("order_id", "gateway")
        .agg(
            count("*").alias("attempts"),
            count_if(is_failed_payment()).alias("failures"),
            F.min("event_timestamp").alias("first_ts"),
            F.max(struct(*ATTEMPT_ORDER)).alias("last"),
            F.min(when(succeeded(), col("event_timestamp"))).alias("paid_ts"),
        )
    )
    last_attempt = F.max("last")
    return per_gateway.groupBy("order_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        count("*").alias("gateways"),
        F.min("first_ts").alias("first_ts"),
        last_attempt["event_timestamp"].alias("last_ts"),
        last_attempt["status"].alias("last_status"),
        last_attempt["gateway"].alias("last_gateway"),
        F.min("paid_ts").alias("paid_ts"),
    )


def double_charges(payments: DataFrame) -> DataFrame:
    """Find orders with multiple successful charges in one currency, and the overcharged amount.

    Charges are deduplicated by payment id, so a redelivered event is not counted twice.
    """
    charge_keys = ["order_id", "currency", "payment_id"]
    successes = (
        payments.filter(succeeded())
        .select(*charge_keys, "event_timestamp", "amount")
        .dropna()
    )
    first_amount = min_by("amount", struct("event_timestamp", "payment_id"))
    return (
        first_per_key(successes, charge_keys, ["event_timestamp"])
        .groupBy("order_id", "currency")
        .agg(
            count("*").alias("charges"),
            money_sum("amount").alias("charged_amount"),
            (money_sum("amount") - first_amount)
            .cast(MONEY_TOTAL)
            .alias("excess_amount"),
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
        )
        .filter(col("charges") > 1)
    )


def failover(payments: DataFrame) -> DataFrame:
    """Compute the retry success rate after a failure or timeout for each gateway pair."""
    return (
        with_attempt_history(payments)
        .filter(col("previous.status").isin(FAILURE, TIMEOUT))
        .groupBy(
            col("previous.gateway").alias("from_gateway"),
            col("previous.status").alias("from_status"),
            col("gateway").alias("to_gateway"),
        )
        .agg(count("*").alias("retries"), count_if(succeeded()).alias("recovered"))
        .withColumn("recovery_rate", col("recovered") / col("retries"))
    )


def recovery_curve(
    payments: DataFrame, chunk_rows: int = _CURVE_ROWS_PER_CHUNK
) -> DataFrame:
    """Count the orders that reached each attempt number and those paid on that attempt.

    Orders are grouped by attempt count. With n attempts there are at most sqrt(2n) distinct
    counts, so the unpartitioned window is safe. The attempt numbers in between are generated in
    parallel chunks, because a single stuck order can make the curve very long.
    """
    depth_counts = (
        attempts_until_paid(payments)
        .groupBy("order_id")
        .agg(count("*").alias("depth"), count_if(succeeded()).alias("paid"))
        .groupBy("depth")
        .agg(count("*").alias("orders"), F.sum("paid").alias("paid"))
    )
    asc_window = Window.orderBy("depth")
    desc_window = Window.orderBy(desc("depth"))
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges = depth_counts.select(
        "depth",
        "paid",
        (lag("depth", default=0).over(asc_window) + 1).alias("start"),
        F.sum("orders").over(desc_window).alias("orders_reaching"),
        (F.sum("paid").over(asc_window) - col("paid")).alias("paid_sooner"),
        F.sum("orders").over(full_window).alias("all_orders"),
    )
    chunk_end = least(col("start") + (chunk_rows - 1), "depth")
    orders_paid = when(col("attempt_no") == col("depth"), col("paid")).otherwise(0)
    paid_share = (col("paid_sooner") + orders_paid) / col("all_orders")
    return (
        ranges.withColumn("start", explode(sequence("start", "depth", lit(chunk_rows))))
        .repartition(get_shuffle_partitions(payments.sparkSession), "start")
        .withColumn("attempt_no", explode(sequence("start", chunk_end)))
        .select(
            "attempt_no",
            "orders_reaching",
            orders_paid.alias("orders_paid"),
            (orders_paid / col("orders_reaching")).alias("success_rate"),
            paid_share.alias("cumulative_paid_share"),
        )
    )
