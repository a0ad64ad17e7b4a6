"""Jobs that track orders across their payment attempts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import attempts, linked_orders, orders, reconciliation
from tillwatch.sources.tables import read_table


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with payments: matches, mismatches, unpaid orders and orphan payments."""
    order_events = read_table(spark, data_dir, "order_archive")
    return reconciliation.reconcile(order_events, _read_payments(spark, data_dir))


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's payment attempts into its history and current outcome."""
    return attempts.order_outcomes(_read_payments(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were actually charged more than once, with the amount overcharged."""
    return attempts.double_charges(_read_payments(spark, data_dir))


def gateway_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry success rate by the gateway that failed and the gateway tried next."""
    return attempts.failover(_read_payments(spark, data_dir))


def retry_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders recovered by each additional attempt, to help choose a retry limit."""
    return attempts.recovery_curve(_read_payments(spark, data_dir))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders transitively linked by shared payment ids, to be reconciled together."""
    return linked_orders.group_linked_orders(_read_payments(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly order funnel: attempted, paid and promptly paid."""
    return orders.build_checkout_funnel(
        _read_complete_orders(spark, data_dir), _read_payments(spark, data_dir)
    )


def unpaid_orders_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that look unpaid, distinguishing non-payment from dead-lettered payments."""
    dead_letters = read_table(spark, data_dir, "dead_letter_messages")
    return orders.find_unpaid_orders(
        _read_complete_orders(spark, data_dir),
        _read_payments(spark, data_dir),
        dead_letters,
    )


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and customers affected by each red gateway window, and orders paid later."""
    order_events = read_table(spark, data_dir, "order_archive")
    return orders.compute_incident_impact(_read_payments(spark, data_dir), order_events)


def customer_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend and payment issues per currency."""
    return orders.build_customer_profiles(
        _read_complete_orders(spark, data_dir), _read_payments(spark, data_dir)
    )


def customer_order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are at least their customer's fifth within five minutes."""
    return orders.find_high_velocity_orders(
        read_table(spark, data_dir, "order_archive")
    )


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_archive")


def _read_complete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.get_complete_orders(read_table(spark, data_dir, "order_archive"))
