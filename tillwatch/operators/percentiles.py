"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, signum, sqrt, struct, when

from tillwatch.functions.measures import any_of, alias_columns


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percents: Mapping[str, int],
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column `value` per group.

    Nulls are ignored, and an all-null group has null percentiles. Each entry in `tallies` adds a
    count of the group's rows that match its condition, computed in the same pass over `df`.

    Spark's built-in exact percentile holds a group's values in one task's memory. Here, values
    are binned by their square root, a histogram locates the bin of each target rank, and only
    those bins are sorted. The rows per group or bin at each step are bounded by a small multiple
    of the square root of the largest value.
    """
    tallies = tallies or {}
    value_col = col("_value")
    frequency = col("count")
    count_below = col("_below")
    square_root = floor(signum(value_col) * sqrt(F.abs(value_col)))
    value_counts = (
        df.groupBy(*keys, value.alias("_value"), *alias_columns(tallies))
        .count()
        .withColumn("_bin", struct(*keys, square_root.alias("root")))
    )

    def reaches_percentile(rank: Column, percent: int) -> Column:
        return rank * 100 >= col("_total") * percent

    group_window = Window.partitionBy(*keys)
    conditions = {
        "_size": value_col.isNotNull(),
        **{name: col(name) for name in tallies},
    }
    histogram = (
        value_counts.groupBy(*keys, "_bin")
        .agg(
            *[
                F.sum(when(condition, frequency).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .select(
            "_bin",
            "_size",
            (
                F.sum("_size").over(group_window.orderBy("_bin.root")) - col("_size")
            ).alias("_below"),
            F.sum("_size").over(group_window).alias("_total"),
            *[F.sum(name).over(group_window).alias(name) for name in tallies],
        )
    )
    contains_target_rank = any_of(
        ~reaches_percentile(count_below, percent)
        & reaches_percentile(count_below + col("_size"), percent)
        for percent in percents.values()
    )
    target_bins = histogram.filter(contains_target_rank | (col("_total") == 0))

    rank = count_below + F.sum(frequency).over(
        Window.partitionBy("_bin").orderBy(value_col)
    )
    ranked = (
        value_counts.drop(*tallies).join(target_bins, "_bin").withColumn("_rank", rank)
    )
    return ranked.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in tallies],
        *[
            F.min(when(reaches_percentile(col("_rank"), percent), value_col)).alias(
                name
            )
            for name, percent in percents.items()
        ],
    )
