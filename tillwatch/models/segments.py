"""Customer segmentation by order frequency, basket size and payment reliability."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from tillwatch.functions.measures import succeeded
from tillwatch.sources.tables import materialize

_MAX_FIT_ATTEMPTS = 10


def build_customer_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute `order_count`, `avg_items` and `paid_share` (share of orders paid) per customer."""
    paid = (
        payments.filter(succeeded())
        .select("order_id", lit(True).alias("is_paid"))
        .distinct()
    )
    return (
        orders.join(paid, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            (F.sum("items_count") / count("*")).alias("avg_items"),
            (count("is_paid") / count("*")).alias("paid_share"),
        )
    )


def segment_customers(
    customers: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each customer a `segment` using k-means on standardised features.

    Many customers have identical features, so the model is fitted on the distinct feature
    vectors, each weighted by its customer count.
    """
    customers = materialize(customers)
    scaled = _standardise_features(
        customers, [col("avg_items"), col("paid_share"), log("order_count")]
    )
    points = materialize(customers.groupBy(scaled.alias("features")).count())
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return customers.withColumn("segment", lit(0))
    model = _fit_kmeans(
        points.withColumn("features", array_to_vector(col("features"))),
        num_segments,
        seed,
    )
    features_df = customers.withColumn("features", array_to_vector(scaled))
    return model.transform(features_df).drop("features")


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of features scaled to mean 0 and variance 1; constant features become 0."""
    stats = [struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    scaled = [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
    ]
    return array(*scaled)


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed if any cluster is empty."""
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
