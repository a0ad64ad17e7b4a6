"""Payment archive data quality checks: duplicates, conflicts, invalid values and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lower,
    trim,
    when,
)

from tillwatch.conventions import CURRENCIES, GATEWAYS, PAYMENT_EVENT_TYPE, STATUSES
from tillwatch.functions.measures import (
    is_failed_payment,
    from_cents,
    money_sum,
    to_cents,
)
from tillwatch.functions.times import utc_date
from tillwatch.operators.ordered import first_per_key
from tillwatch.operators.percentiles import exact_percentiles
from tillwatch.operators.skew import broadcast_join_if_small
from tillwatch.schemas import PAYMENT_FIELDS


def deduplicate(payments: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep the earliest row per `key`, with the original row count in `copies`."""
    return first_per_key(
        payments, [key], ["event_timestamp"], count("*").alias("copies")
    )


def duplicate_inflation(payments: DataFrame) -> DataFrame:
    """Measure how exact duplicates affect each gateway's daily count, amount and failure rate."""
    copies = col("copies")
    stored_failures = F.sum(when(is_failed_payment(), copies).otherwise(0))
    return (
        _count_distinct_versions(payments)
        .groupBy(utc_date("event_timestamp").alias("event_date"), "gateway")
        .agg(
            F.sum(copies).alias("stored_rows"),
            count("*").alias("distinct_rows"),
            money_sum(col("amount") * (copies - 1)).alias("excess_amount"),
            (stored_failures / F.sum(copies)).alias("stored_failure_rate"),
            (count_if(is_failed_payment()) / count("*")).alias("distinct_failure_rate"),
        )
    )


def conflicting_events(payments: DataFrame) -> DataFrame:
    """Find event ids with conflicting versions and list the fields that differ."""

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    fields = [
        when(has_conflict(name), name) for name in PAYMENT_FIELDS if name != "event_id"
    ]
    # Duplicate ids are rare, so find them by id first to avoid comparing every row in full.
    duplicate_ids = (
        payments.groupBy("event_id").count().filter(col("count") > 1).select("event_id")
    )
    return (
        _count_distinct_versions(
            broadcast_join_if_small(payments, duplicate_ids, ["event_id"], "semi")
        )
        .groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            concat_ws(",", *fields).alias("differing_fields"),
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
        )
        .filter(col("variants") > 1)
    )


def domain_violations(payments: DataFrame) -> DataFrame:
    """Count daily violations of each domain rule that validation does not enforce."""
    rules = {
        "unlisted_gateway": ~col("gateway").isin(*GATEWAYS),
        "unknown_status": ~col("status").isin(*STATUSES),
        "unknown_currency": isnull("currency") | ~col("currency").isin(*CURRENCIES),
        "wrong_event_type": ~col("event_type").eqNullSafe(PAYMENT_EVENT_TYPE),
        "missing_payment_id": isnull("payment_id"),
        "amount_not_positive": col("amount") <= 0,
        "reason_mismatch": is_failed_payment() == isnull("failure_reason"),
    }
    counts = [count_if(is_violated).alias(name) for name, is_violated in rules.items()]
    return (
        payments.groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(count("*").alias("checked_rows"), *counts)
        .unpivot(["event_date", "checked_rows"], list(rules), "rule_name", "violations")
        .select("event_date", "rule_name", "violations", "checked_rows")
    )


def misspelled_gateways(payments: DataFrame) -> DataFrame:
    """Find gateway names with uppercase letters or padding, and their share of gateway traffic.

    Metrics match names exactly, so these payments are missing from the gateway's panels.
    """
    spellings = payments.groupBy(
        lower(trim("gateway")).alias("meant_gateway"), "gateway"
    ).agg(count("*").alias("payments"), count_if(is_failed_payment()).alias("failures"))
    share = col("payments") / F.sum("payments").over(
        Window.partitionBy("meant_gateway")
    )
    is_misspelled = col("gateway") != col("meant_gateway")
    return spellings.withColumn("hidden_share", share).filter(is_misspelled)


def amount_outliers(payments: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find distinct payments more than `iqr_multiplier` IQRs outside their currency's quartiles."""
    with_currency = payments.filter(isnotnull("currency"))
    amount = col("amount")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = exact_percentiles(
        with_currency.distinct(), ["currency"], to_cents(amount), {"q1": 25, "q3": 75}
    ).withColumns({"q1": from_cents(q1), "q3": from_cents(q3)})
    margin = (q3 - q1) * iqr_multiplier
    return (
        broadcast_join_if_small(with_currency, quartiles, ["currency"])
        .filter(~amount.between(q1 - margin, q3 + margin))
        .distinct()
        .select("event_id", "event_timestamp", "gateway", "currency", amount, q1, q3)
    )


def _count_distinct_versions(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*PAYMENT_FIELDS).agg(count("*").alias("copies"))
