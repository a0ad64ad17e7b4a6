"""Jobs that detect and analyze gateway incidents."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import gateway_payments, gateway_trends
from tillwatch.plans.dashboard.jobs import latest_gateway_metrics
from tillwatch.sources.tables import read_table


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive failures at one gateway within a window."""
    return gateway_payments.failure_bursts(
        read_table(spark, data_dir, "payment_archive")
    )


def gateway_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 15 minutes in a gateway's traffic, which failure rates cannot reveal."""
    return gateway_payments.find_traffic_gaps(
        read_table(spark, data_dir, "payment_archive")
    )


def trailing_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gateway's failure rate over the five minutes before each of its payments."""
    return gateway_payments.trailing_failure_rate(
        read_table(spark, data_dir, "payment_archive")
    )


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common failure reasons per gateway and day."""
    return gateway_payments.top_failure_reasons(
        read_table(spark, data_dir, "payment_archive")
    )


def currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum attempted and collected amounts per currency by day and gateway, with subtotals."""
    return gateway_payments.currency_summary(
        read_table(spark, data_dir, "payment_archive")
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gateway windows with at least 50 payments and twice the trailing 30-minute baseline."""
    return gateway_trends.volume_spikes(latest_gateway_metrics(spark, data_dir))


def gateway_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each gateway's consecutive red windows into incidents."""
    return gateway_trends.find_incidents(latest_gateway_metrics(spark, data_dir))


def gateway_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate failures between gateways to identify poor fallback pairs."""
    return gateway_trends.compute_failure_correlation(
        latest_gateway_metrics(spark, data_dir)
    )


def failure_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed failure rates and cumulative excess failures to detect slow degradation."""
    return gateway_trends.compute_failure_rate_drift(
        latest_gateway_metrics(spark, data_dir)
    )
