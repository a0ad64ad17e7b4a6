"""Hilbert curve sharding over multiple metadata columns.

Rows that are close on the curve are close in every dimension, so each shard has a small bounding
box and a reader filtering on any dimension can prune most shards.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from tillwatch.llm.chunks import map_column
from tillwatch.llm.documents import unpack_documents
from tillwatch.llm.ranking import with_global_rank
from tillwatch.sources.tables import read_or_empty


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: str | None = None,
    tie_break: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add each row's `curve_index`, 0-based `shard`, and gapless 0-based `slot` within the shard.

    Each dimension, of any orderable type, is quantized into 2 ** `bits` cells using exact
    quantiles, nulls first. Shard row counts differ by at most one. With a `weight` column, each
    shard's weight is instead within one row's weight of the mean; null and negative weights count
    as 0. Rows in the same cell are ordered by `tie_break`, so a skewed cell is still split across
    tasks and shards. Duplicate rows get adjacent slots, and empty input gives empty output.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Sharding needs a shard, a dimension, and at most 63 bits of index."
        )

    def compute_curve_index(points: pa.Array) -> pa.Array:
        cells = points.flatten().to_numpy().reshape(len(points), -1).T
        return pa.array(hilbert_index(cells, bits))

    cells = [
        _find_cell(name, boundaries, bits)
        for name, boundaries in _quantiles(df, dimensions, bits).items()
    ]
    indexed_df = df.select(
        struct("*").alias("document"),
        map_column(compute_curve_index, array(*cells), "long").alias("curve_index"),
        col(tie_break).alias("tie_break"),
        greatest(col(weight) if weight else lit(1), lit(0))
        .cast("long")
        .alias("weight"),
    )
    shard_id = expr(
        f"cast(before as decimal(28)) * {num_shards} div greatest(total, 1)"
    )
    sharded_df = with_global_rank(
        indexed_df, ["curve_index", "tie_break"], weight and "weight"
    ).withColumn("shard", least(shard_id, lit(num_shards - 1)).cast("int"))
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("position").alias("start"))
    return unpack_documents(
        sharded_df.join(broadcast(shard_starts_df), "shard"),
        curve_index=col("curve_index"),
        shard=col("shard"),
        slot=col("position") - col("start"),
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write each shard's rows in slot order, along with its bounding box, to a new `path`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(f"{path}/rows", partitionBy="shard")
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    bounds = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    sharded_df.groupBy("shard").agg(*bounds).write.parquet(f"{path}/boxes")


def read_bounding_box(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within the inclusive `(low, high)` range of every dimension in `bounds`.

    Shards whose bounding box does not overlap `bounds` are pruned without being opened.
    """
    boxes_df = spark.read.parquet(f"{path}/boxes")
    df = read_or_empty(
        spark, f"{path}/rows", spark.read.parquet(f"{path}/schema").schema
    )
    for name, (low, high) in bounds.items():
        boxes_df = boxes_df.filter(
            (col(name)["high"] >= low) & (col(name)["low"] <= high)
        )
        df = df.filter(col(name).between(low, high))
    return df.filter(
        col("shard").isin([row.shard for row in boxes_df.select("shard").collect()])
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each point; `cells` has one row per dimension.

    Based on Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections
    at each level, interleave the bits, and decode the Gray code.
    """
    axes = cells.astype(np.int64)
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - bit)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_bits_mask * bit
            index = index << 1 | (bit ^ index & 1)
    return index


def _quantiles(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> dict[str, Column]:
    """Return a constant array of cell lower bounds (exact quantiles) for each dimension."""
    value_cols = [f"value_{i}" for i in range(len(dimensions))]
    values_df = df.select(*dimensions).toDF(*value_cols)
    counts_df = values_df.groupingSets(
        [[name] for name in value_cols], *value_cols
    ).agg(grouping_id().alias("dimension"), count("*").alias("rows"))
    # Each dimension covers all rows, so one global sort gives each the same number of boundaries.
    num_boundaries = len(value_cols) << bits

    def first_boundary_index(weight_expr: str) -> Column:
        return expr(
            f"(cast({weight_expr} as decimal(28)) * {num_boundaries} + total - 1) div total"
        )

    start = first_boundary_index("before")
    end = first_boundary_index("before + rows")
    boundary_rows = (
        with_global_rank(counts_df, ["dimension", *value_cols], "rows")
        .filter(start < end)
        .select(explode(sequence(start, end - 1)), to_json(struct(*value_cols)))
        .collect()
    )
    sorted_boundaries = [value for _, value in sorted(boundary_rows)]
    return {
        dimension: from_json(
            lit(f"[{','.join(sorted_boundaries[i << bits : i + 1 << bits])}]"),
            f"array<{values_df.schema.simpleString()}>",
        )[value_cols[i]]
        for i, dimension in enumerate(dimensions)
    }


def _find_cell(col_name: str, boundaries: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most the column's value."""

    def advance(cell: Column, step: Column) -> Column:
        return when(
            get(boundaries, cell + step) <= col(col_name), cell + step
        ).otherwise(cell)

    return aggregate(
        lit([1 << power for power in reversed(range(bits))]), lit(0), advance
    )
