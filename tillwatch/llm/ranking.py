"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillwatch.sources.tables import materialize


def with_global_rank(
    df: DataFrame, order_by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Add a gapless 0-based `position`, the `weight` of preceding rows (`before`), and its `total`.

    Without a weight column, each row has weight 1. Range partitions are sorted in parallel and
    materialized, which keeps their boundaries and tie order stable even if an executor is lost.
    Partition offsets come from one summary row per partition, so the summary never has more rows
    than there are shuffle partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
        )
    )
    row_weight = col(weight) if weight else lit(1)
    partition_order = Window.orderBy("_range")
    offsets_df = sorted_df.groupBy("_range").agg(
        (_exclusive_prefix_sum(count("*"), partition_order) - F.min("_number")).alias(
            "_shift"
        ),
        _exclusive_prefix_sum(F.sum(row_weight), partition_order).alias("_carried"),
        F.sum(F.sum(row_weight)).over(Window.partitionBy()).alias("total"),
    )
    position = col("_number") + col("_shift")
    prefix_sum = col("_carried") + _exclusive_prefix_sum(
        row_weight, Window.partitionBy("_range").orderBy("_number")
    )
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        position.alias("position"),
        (prefix_sum if weight else position).alias("before"),
        "total",
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
