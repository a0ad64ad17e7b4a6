"""Reconcile orders with their subsequent payments."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillwatch.functions.times import period_index, shift_timestamp
from tillwatch.operators.skew import (
    SALT_COLS,
    find_frequent_values,
    build_hot_key_predicate,
    salt_count,
    salted_join,
    with_salts,
)
from tillwatch.session import get_shuffle_partitions

PAYMENT_DEADLINE = timedelta(minutes=5)

MATCHED = "matched"
MISMATCH = "mismatch"
NO_PAYMENT = "no_payment"
NO_ORDER = "no_order"

_BUCKET_KEYS = ("order_id", "period")


def prepare_join_side(
    events: DataFrame, prefix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `order_id`, plus the reconciliation and `keep` columns renamed with `prefix`."""
    return events.select(
        "order_id",
        col("event_id").alias(f"{prefix}_event_id"),
        col("event_timestamp").alias(f"{prefix}_ts"),
        col("amount").alias(f"{prefix}_amount"),
        col("currency").alias(f"{prefix}_currency"),
        *(col(name).alias(f"{prefix}_{name}") for name in keep),
    )


def outcome() -> Column:
    """Return the reconciliation outcome for a row of the order-payment outer join."""
    same_amount = col("order_amount").eqNullSafe(col("payment_amount"))
    same_currency = col("order_currency").eqNullSafe(col("payment_currency"))
    return (
        when(isnull("payment_ts"), NO_PAYMENT)
        .when(isnull("order_ts"), NO_ORDER)
        .when(same_amount & same_currency, MATCHED)
        .otherwise(MISMATCH)
    )


def salted_outer_join(
    orders: DataFrame,
    payments: DataFrame,
    keys: tuple[str, ...],
    time_condition: Column,
) -> DataFrame:
    """Full outer join two already salted DataFrames, coalescing each of `keys` into one column."""
    join_keys = (*keys, *SALT_COLS)
    key_conditions = [
        col(f"orders.{name}") == col(f"payments.{name}") for name in join_keys
    ]
    joined = orders.alias("orders").join(
        payments.alias("payments"), [*key_conditions, time_condition], "full"
    )
    return joined.select(
        *[coalesce(f"orders.{name}", f"payments.{name}").alias(name) for name in keys],
        *[
            name
            for name in (*orders.columns, *payments.columns)
            if name not in join_keys
        ],
    )


def reconcile(
    orders: DataFrame,
    payments: DataFrame,
    within: timedelta = PAYMENT_DEADLINE,
    keep: Sequence[str] = (),
    both: DataFrame | None = None,
) -> DataFrame:
    """Join each order to all its payments made at most `within` later, keeping unmatched rows.

    Most order IDs use a plain outer join. IDs that are hot on either side are joined per time
    bucket of length `within`, so rows far apart in time are never compared. Buckets that are
    still skewed are salted. The columns in `keep` are passed through from both sides.

    If both inputs come from one table, pass it as `both` to detect hot IDs in a single scan.
    """
    all_orders = prepare_join_side(orders, "order", keep)
    payments = prepare_join_side(payments, "payment", keep)
    is_joinable = isnotnull("order_id") & isnotnull("order_ts")
    orders = all_orders.filter(is_joinable)
    key_hash = xxhash64("order_id")
    if both is None:
        both = orders.select("order_id").union(payments.select("order_id"))
    hot_hashes = find_frequent_values(both, key_hash)
    is_hot = key_hash.isin(hot_hashes)

    order_bucket = period_index("order_ts", within)
    payment_bucket = period_index("payment_ts", within)
    buckets = when(is_hot, array(order_bucket, order_bucket + 1)).otherwise(lit([0]))
    bucketed_orders = orders.withColumn("period", explode(buckets))
    bucketed_payments = payments.withColumn(
        "period", when(is_hot, payment_bucket).otherwise(0)
    )
    has_order_skew, has_payment_skew = (
        is_hot & build_hot_key_predicate(df, _BUCKET_KEYS) if hot_hashes else is_hot
        for df in (bucketed_orders, bucketed_payments)
    )
    num_partitions = get_shuffle_partitions(orders.sparkSession)
    salt_counts = salt_count(has_order_skew, num_partitions), salt_count(
        has_payment_skew, num_partitions
    )
    time_condition = col("payment_ts").between(
        col("order_ts"), shift_timestamp("order_ts", within)
    )
    joined = salted_outer_join(
        *with_salts(bucketed_orders, bucketed_payments, *salt_counts),
        _BUCKET_KEYS,
        time_condition,
    )

    # A replicated row may match in another bucket or salt, so one unmatched replica is not
    # conclusive. Check those rows separately.
    is_unmatched_replica = (isnull("payment_ts") & is_hot) | (
        isnull("order_ts") & has_order_skew
    )
    order_times = orders.filter(is_hot).select("order_id", "order_ts")
    payment_times = payments.filter(is_hot).select("order_id", "payment_ts")
    unmatched_orders = _find_unmatched(
        orders.filter(is_hot), col("order_ts"), within, payment_times, has_order_skew
    )
    replicated_payments = bucketed_payments.filter(has_order_skew)
    # Without hot IDs nothing is replicated, so skip hot bucket detection.
    is_hot_bucket = None if hot_hashes else is_hot
    unmatched_payments = _find_unmatched(
        replicated_payments,
        shift_timestamp("payment_ts", -within),
        within,
        order_times,
        is_hot_bucket,
    )

    outcomes = joined.filter(~is_unmatched_replica)
    for unmatched in (
        unmatched_orders,
        unmatched_payments,
        all_orders.filter(~is_joinable),
    ):
        outcomes = outcomes.unionByName(unmatched, allowMissingColumns=True)
    labelled = outcomes.withColumn("outcome", outcome())
    return labelled.drop("period", "order_currency", "payment_currency")


def _find_unmatched(
    df: DataFrame,
    start: Column,
    within: timedelta,
    candidate_times: DataFrame,
    is_hot: Column | None = None,
) -> DataFrame:
    """Return rows whose order ID has no candidate between `start` and `start + within`.

    Avoids a many-to-many join by checking only two candidates: the last in the time bucket
    containing `start` and the first in the next bucket.
    """
    time = col("time")
    bucket_offset = col("ahead")
    bucket_bounds = (
        candidate_times.toDF("order_id", "time")
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "order_id", (period_index(time, within) - bucket_offset).alias("period")
        )
        .agg(
            F.max(when(bucket_offset == 0, time)).alias("last_here"),
            F.min(when(bucket_offset == 1, time)).alias("first_next"),
        )
    )
    has_match = (col("last_here") >= start) | (
        col("first_next") <= shift_timestamp(start, within)
    )
    bucketed = df.withColumn("period", period_index(start, within))
    joined = salted_join(bucketed, bucket_bounds, _BUCKET_KEYS, "left", is_hot)
    return joined.filter(~has_match.eqNullSafe(True)).select(*df.columns)
