"""Order and customer analytics based on payment activity.

Where possible, payments are aggregated to one row per order before being joined to orders.
Otherwise, hot join keys are salted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    isnotnull,
    lit,
    when,
)

from tillwatch.conventions import INVALID_SCHEMA, LATE_ARRIVAL, RED_RATE, WINDOW
from tillwatch.functions.measures import is_failed_payment, money_sum, succeeded
from tillwatch.functions.times import HOUR, to_micros, micros_between, period_start
from tillwatch.operators.attempts import distinct_attempts
from tillwatch.operators.metrics import GATEWAY_WINDOW_KEYS, gateway_metrics
from tillwatch.operators.ordered import (
    first_per_key,
    top_n_per_key,
    with_trailing_totals,
)
from tillwatch.operators.parsing import parse_dead_letters
from tillwatch.operators.percentiles import exact_percentiles
from tillwatch.operators.reconciliation import PAYMENT_DEADLINE
from tillwatch.operators.skew import (
    build_hot_key_predicate,
    broadcast_join_if_small,
    salted_join,
)
from tillwatch.sources.tables import materialize


def get_complete_orders(order_events: DataFrame) -> DataFrame:
    """Return the earliest event with no null fields for each order ID."""
    return first_per_key(order_events.dropna(), ["order_id"], ["event_timestamp"])


def build_checkout_funnel(
    orders: DataFrame,
    payments: DataFrame,
    payment_deadline: timedelta = PAYMENT_DEADLINE,
) -> DataFrame:
    """Compute funnel stage counts and the median time to payment per hour and currency.

    The stages are created, attempted, paid and paid promptly (within `payment_deadline`).
    Payments that precede their order are ignored.
    """
    created_orders = orders.select(
        "order_id", "currency", col("event_timestamp").alias("order_ts")
    )
    attempts = payments.select(
        "order_id", "event_timestamp", succeeded().alias("succeeded")
    )
    wait_us = micros_between("order_ts", "event_timestamp")
    order_progress = (
        salted_join(attempts, created_orders, ["order_id"], "right")
        .groupBy(
            "order_id", period_start("order_ts", HOUR).alias("hour_start"), "currency"
        )
        .agg(
            (count_if(wait_us >= 0) > 0).alias("is_attempted"),
            F.min(when((wait_us >= 0) & col("succeeded"), wait_us)).alias("wait_us"),
        )
    )
    stages = {
        "created": lit(True),
        "attempted": col("is_attempted"),
        "paid": isnotnull("wait_us"),
        "paid_promptly": col("wait_us") <= to_micros(payment_deadline),
    }
    return exact_percentiles(
        order_progress,
        ["hour_start", "currency"],
        col("wait_us"),
        {"median_wait_us": 50},
        stages,
    )


def find_unpaid_orders(
    orders: DataFrame, payments: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return orders with no archived successful payment, using dead letters to explain why."""
    payment_status = payments.groupBy("order_id").agg(
        bool_or(succeeded()).alias("is_paid")
    )
    reason = col("reason")
    rejection_counts = (
        parse_dead_letters(dead_letters, ["order_id", "reason", "status"])
        .groupBy("order_id")
        .agg(
            count_if((reason == LATE_ARRIVAL) & succeeded()).alias("late_successes"),
            count_if(reason == INVALID_SCHEMA).alias("invalid_letters"),
        )
    )
    explanation = (
        when(col("late_successes") > 0, "paid_late")
        .when(col("invalid_letters") > 0, "rejected_invalid")
        .when(isnotnull("invalid_letters") | isnotnull("is_paid"), "not_successful")
        .otherwise("never_attempted")
    )
    return (
        orders.join(payment_status, "order_id", "left")
        .filter(~col("is_paid").eqNullSafe(True))
        .join(rejection_counts, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "amount",
            "currency",
            explanation.alias("explanation"),
        )
    )


def compute_incident_impact(
    payments: DataFrame,
    order_events: DataFrame,
    min_failure_rate: float = RED_RATE,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Count affected orders, affected customers and recovered orders per incident.

    An incident is a gateway window with a failure rate of at least `min_failure_rate`.
    """
    keys = list(GATEWAY_WINDOW_KEYS)
    incident_windows = gateway_metrics(payments, window).filter(
        col("failure_rate") >= min_failure_rate
    )
    failures = payments.filter(is_failed_payment()).select(
        period_start("event_timestamp", window).alias("window_start"),
        "gateway",
        "order_id",
        "event_timestamp",
    )
    affected_orders = materialize(
        broadcast_join_if_small(failures, incident_windows.select(*keys), keys, "semi")
        .groupBy(*keys, "order_id")
        .agg(
            count("*").alias("failures"), F.max("event_timestamp").alias("last_failure")
        )
    )

    last_successes = (
        payments.filter(succeeded())
        .groupBy("order_id")
        .agg(F.max("event_timestamp").alias("last_success"))
    )
    order_counts = (
        affected_orders.join(last_successes, "order_id", "left")
        .groupBy(*keys)
        .agg(
            F.sum("failures").alias("failed_payments"),
            count("*").alias("affected_orders"),
            count_if(col("last_success") > col("last_failure")).alias(
                "recovered_orders"
            ),
        )
    )
    customer_counts = _count_customers_per_window(
        affected_orders.select(*keys, "order_id"), order_events
    )
    return order_counts.join(customer_counts, keys, "left").select(
        *keys,
        "failed_payments",
        "affected_orders",
        coalesce("customers", lit(0)).alias("affected_customers"),
        "recovered_orders",
    )


def _count_customers_per_window(
    affected_orders: DataFrame, order_events: DataFrame
) -> DataFrame:
    """Count the distinct `customers` of the affected orders in each gateway window.

    A hot order ID shared by many customers can appear in many windows. To limit join fan-out,
    each window uses the precomputed customer count of its largest hot order (`widest`) and
    enumerates only the customers outside that order.
    """
    keys = list(GATEWAY_WINDOW_KEYS)
    order_customers = order_events.select("order_id", "customer_id").dropna()
    is_hot = build_hot_key_predicate(order_customers, ["order_id"])
    hot_order_customers = (
        order_customers.filter(is_hot)
        .distinct()
        .withColumnRenamed("order_id", "widest")
    )
    hot_order_sizes = hot_order_customers.groupBy("widest").agg(
        count("*").alias("customers")
    )
    hot_orders = affected_orders.withColumnRenamed("order_id", "widest").join(
        hot_order_sizes, "widest"
    )
    largest_orders = top_n_per_key(
        hot_orders, keys, [desc("customers"), "widest"], 1, "place"
    )

    other_orders = salted_join(affected_orders, largest_orders, keys, "left").filter(
        ~equal_null("order_id", "widest")
    )
    other_customers = (
        salted_join(
            order_customers.distinct(), other_orders, ["order_id"], is_hot=is_hot
        )
        .select(*keys, "widest", "customer_id")
        .distinct()
        .join(hot_order_customers, ["widest", "customer_id"], "anti")
    )
    partial_counts = largest_orders.select(*keys, "customers").union(
        other_customers.select(*keys, lit(1))
    )
    return partial_counts.groupBy(*keys).agg(F.sum("customers").alias("customers"))


def build_customer_profiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate orders, spend, payment attempts and failures per customer and currency."""
    payment_stats = (
        distinct_attempts(payments)
        .groupBy("order_id")
        .agg(
            count("*").alias("attempts"),
            count_if(is_failed_payment()).alias("failures"),
            bool_or(succeeded()).alias("is_paid"),
        )
    )
    return (
        orders.join(payment_stats, "order_id", "left")
        .fillna(0, ["attempts", "failures"])
        .groupBy("customer_id", "currency")
        .agg(
            count("*").alias("order_count"),
            count_if("is_paid").alias("paid_orders"),
            money_sum("amount").alias("ordered_amount"),
            money_sum(when(col("is_paid"), col("amount"))).alias("paid_amount"),
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            F.min("event_timestamp").alias("first_order_ts"),
            F.max("event_timestamp").alias("last_order_ts"),
        )
    )


def find_high_velocity_orders(
    order_events: DataFrame,
    lookback: timedelta = timedelta(minutes=5),
    min_orders: int = 5,
) -> DataFrame:
    """Return complete orders whose customer placed at least `min_orders` in a trailing window.

    The window has length `lookback` and includes the order itself.
    """
    orders = get_complete_orders(order_events)
    orders_with_totals = with_trailing_totals(
        orders.select("order_id", "customer_id", "event_timestamp", "items_count"),
        ["customer_id"],
        "event_timestamp",
        {"recent_orders": lit(1), "recent_items": col("items_count").cast("long")},
        lookback,
        include_now=True,
        like=order_events,
    )
    return orders_with_totals.filter(col("recent_orders") >= min_orders).drop(
        "items_count"
    )
