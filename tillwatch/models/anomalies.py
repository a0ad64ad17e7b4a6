"""Anomaly detection for metric windows against a per-gateway baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_samp, stddev_samp, try_divide

from tillwatch.operators.skew import broadcast_join_if_small

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 13.82


def fit(
    metrics: DataFrame, min_windows: int = 5, max_correlation: float = 0.999
) -> DataFrame:
    """Compute the mean, standard deviation and correlation of volume and failure rate per gateway.

    Gateways with too few windows, a constant metric or nearly collinear metrics get no model.
    """
    volume = col("total_payments")
    rate = col("failure_rate")
    stddev_product = stddev_samp(volume) * stddev_samp(rate)
    has_variance = (F.min(volume) < F.max(volume)) & (F.min(rate) < F.max(rate))
    return (
        metrics.groupBy("gateway")
        .agg(
            avg(volume).alias("mean_volume"),
            avg(rate).alias("mean_rate"),
            stddev_samp(volume).alias("volume_spread"),
            stddev_samp(rate).alias("rate_spread"),
            try_divide(covar_samp(volume, rate), stddev_product).alias("correlation"),
            (has_variance & (count("*") >= min_windows)).alias("is_usable"),
        )
        .filter(col("is_usable") & (F.abs("correlation") <= max_correlation))
        .drop("is_usable")
    )


def score(
    metrics: DataFrame, model: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score windows by squared Mahalanobis distance from the gateway mean; null without a model."""
    x = (col("total_payments") - col("mean_volume")) / col("volume_spread")
    y = (col("failure_rate") - col("mean_rate")) / col("rate_spread")
    r = col("correlation")
    squared_distance = (x * x - 2 * r * x * y + y * y) / (1 - r * r)
    return (
        broadcast_join_if_small(metrics, model, ["gateway"], "left")
        .select("gateway", "window_start", squared_distance.alias("anomaly_score"))
        .withColumn("is_anomaly", (col("anomaly_score") > threshold).eqNullSafe(True))
    )
