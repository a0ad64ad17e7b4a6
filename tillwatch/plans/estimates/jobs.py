"""Jobs that compute estimates from sketches or trained models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillwatch.models import anomalies, failure, routing_policy, segments
from tillwatch.models.eventual_success import eventual_success
from tillwatch.models.forecast import forecast_volume
from tillwatch.models.root_causes import find_root_causes
from tillwatch.operators import sketches
from tillwatch.operators.archive_quality import deduplicate
from tillwatch.operators.orders import get_complete_orders
from tillwatch.operators.parsing import parse_payments
from tillwatch.operators.topic_quality import union_topics
from tillwatch.plans.dashboard.jobs import latest_gateway_metrics
from tillwatch.sources.storage import new_shared_path
from tillwatch.sources.tables import read_table, read_topics
from tillwatch.sources.versions import latest_version, save_version, store

TRAINING_CUTOFF = datetime(2025, 3, 9, tzinfo=timezone.utc)


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders per gateway by hour, day and overall, from stored sketches."""
    path = f"{output_dir or new_shared_path(spark, 'sketches')}/hourly_order_sketches"
    hourly_sketches = sketches.hourly_order_sketches(
        read_table(spark, data_dir, "payment_archive")
    )
    return sketches.estimate_distinct_orders(store(hourly_sketches, path, "event_date"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of payment amounts per gateway and currency."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "payment_archive")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders and customers that account for at least 0.5% of their topic's messages."""
    topics = read_topics(spark, data_dir)
    return union_topics(
        {name: sketches.find_heavy_hitters(df) for name, df in topics.items()}
    )


def approx_already_archived(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Check incoming event ids against a stored Bloom filter of all archived ids.

    With `reuse`, probe the filter from an earlier run, if any, instead of reading the archive.
    """
    path = f"{output_dir or new_shared_path(spark, 'sketches')}/archived_id_filter"
    if not (reuse and latest_version(spark, path)):
        bloom = sketches.build_bloom_filter(
            read_table(spark, data_dir, "payment_archive"), "event_id"
        )
        save_version(spark, path, bloom.write.parquet)
    events = parse_payments(
        read_table(spark, data_dir, "payment_messages"), ["event_id"]
    )
    incoming_ids = events.groupBy("event_id").agg(count("*").alias("messages")).dropna()
    stored_bloom = spark.read.parquet(latest_version(spark, path))
    return sketches.probe_bloom_filter(
        incoming_ids, "event_id", stored_bloom, "maybe_archived"
    )


def eventual_success_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an attempt at each gateway succeeds, including retries."""
    return eventual_success(read_table(spark, data_dir, "payment_archive"))


def metric_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window for anomalies against its gateway's baseline volume and failure rate."""
    window_metrics = latest_gateway_metrics(spark, data_dir)
    return anomalies.score(window_metrics, anomalies.fit(window_metrics))


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    reuse: bool = False,
) -> DataFrame:
    """Train on payments before the cutoff and predict failure probabilities for the rest.

    With `reuse`, load the model saved by an earlier run, if any.
    """
    path = f"{output_dir or new_shared_path(spark, 'models')}/failure_model"
    events = deduplicate(read_table(spark, data_dir, "payment_archive"))
    return failure.train_and_score(events, cutoff, path, reuse)


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual payment volume per gateway for the 24 hours from the cutoff."""
    return forecast_volume(read_table(spark, data_dir, "payment_archive"), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by order frequency, spend and payment reliability."""
    orders = get_complete_orders(read_table(spark, data_dir, "order_archive"))
    features = segments.build_customer_features(
        orders, read_table(spark, data_dir, "payment_archive")
    )
    return segments.segment_customers(features)


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gateway, currency, amount range and customer combinations behind each incident."""
    orders = get_complete_orders(read_table(spark, data_dir, "order_archive"))
    return find_root_causes(read_table(spark, data_dir, "payment_archive"), orders)


def gateway_routing_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the initial and fallback gateways that maximize the number of paid orders."""
    orders = get_complete_orders(read_table(spark, data_dir, "order_archive"))
    transitions = routing_policy.count_transitions(
        read_table(spark, data_dir, "payment_archive"), orders
    )
    return routing_policy.routing_policy(transitions)
