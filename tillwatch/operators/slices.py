"""Range-partition the sorted rows of a key into slices that can be processed in parallel.

A slicing adds two columns. `SLICE` is a number that is non-decreasing in the key's sort order, or
null if the key is not split. `TASKS` is the number of tasks to allocate to that slice. Slice
boundaries only affect load balancing, never results.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline,
    lit,
    struct,
    substring,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from tillwatch.functions.times import DAY, period_index
from tillwatch.schemas import STRING
from tillwatch.session import get_shuffle_partitions

SLICE, TASKS = "_slice", "_tasks"

_BOUNDARIES_PER_TASK = 16
_MAX_BOUNDARIES = 32_768
_BOUNDARY_TEXT_LENGTH = 64
# A key or timestamp sampled this often accounts for a sizeable share of one task's target load.
_LARGE_KEY_BOUNDARY_THRESHOLD = 4


@dataclass(frozen=True)
class Slicing:
    """A slicing strategy: `assign` adds `SLICE` and `TASKS`; `is_cut` is true for split keys."""

    assign: Callable[[DataFrame], DataFrame]
    is_cut: Column


def no_slicing() -> Slicing:
    """Return a slicing that splits nothing, for keys that are known to be small."""
    columns = {SLICE: lit(None).cast("int"), TASKS: lit(1)}
    return Slicing(lambda df: df.withColumns(columns), lit(False))


def slices_by(slice_id: Column) -> Slicing:
    """Create one slice per value of `slice_id`. Each value should cover few rows of a key."""
    return Slicing(lambda df: _with_slice(df, slice_id, lit(1)), lit(True))


def daily_slices(time_col: str) -> Slicing:
    """Create one slice per day, for tables with at most one row per key and time window."""
    return slices_by(period_index(time_col, DAY))


def balanced_slices(
    reference_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> Slicing:
    """Create slices of roughly equal size for the large keys of `reference_df`.

    `order_by` must start with a timestamp column. As in range partitioning, boundaries are randomly
    sampled rows, so they follow the data distribution, even within one microsecond. Rows that tie
    on all of `order_by` get their own slice, with `TASKS` growing with their count. The slicing
    also applies to any DataFrame derived from `reference_df`, which avoids computing that DataFrame
    just to sample it. Pass the `row_count` of `reference_df` to skip the counting pass.
    """
    key_hash = xxhash64(*keys)
    time_us = unix_micros(order_by[0]).alias("time")
    sort_keys_df = reference_df.select(key_hash.alias("key"), time_us, *order_by[1:])
    samples = _sample_boundaries(
        sort_keys_df, sort_keys_df.count() if row_count is None else row_count
    )
    if not samples:
        return no_slicing()
    is_large = key_hash.isin(sorted({row.key for row in samples}))

    # Comparing timestamps alone is much faster. Use the full sort key only if many rows share one.
    sort_key, sort_key_type, boundaries = (
        time_us,
        "long",
        Counter(row.time for row in samples),
    )
    if order_by[1:] and max(boundaries.values()) >= _LARGE_KEY_BOUNDARY_THRESHOLD:
        sort_key, sort_key_type = (
            struct(time_us, *order_by[1:]),
            sort_keys_df.drop("key").schema.simpleString(),
        )
        boundaries = Counter(row.json for row in samples)

    def assign_slices(df: DataFrame) -> DataFrame:
        index = col("_before")
        is_on_boundary = get(
            _array_literal(boundaries, sort_key_type), index
        ).eqNullSafe(col("_place"))
        slice_id = when(is_large, 2 * index + is_on_boundary.cast("int"))
        num_tasks = when(
            is_large & is_on_boundary,
            get(_array_literal(boundaries.values(), "int"), index),
        )
        indexed = _count_boundaries_before(
            df.withColumn("_place", sort_key), list(boundaries), sort_key_type
        )
        return _with_slice(indexed, slice_id, num_tasks.otherwise(1)).drop(
            "_place", "_before"
        )

    return Slicing(assign_slices, is_large)


def _sample_boundaries(sort_keys_df: DataFrame, row_count: int) -> list[Row]:
    """Return a bounded, sorted sample of large-key boundaries as (`key`, `time`, `json`) rows."""
    sample_size = min(
        _BOUNDARIES_PER_TASK * get_shuffle_partitions(sort_keys_df.sparkSession),
        _MAX_BOUNDARIES,
    )
    truncated_cols = [
        (
            substring(f.name, 1, _BOUNDARY_TEXT_LENGTH).alias(f.name)
            if f.dataType == STRING
            else f.name
        )
        for f in sort_keys_df.schema[1:]
    ]
    samples = (
        sort_keys_df.sample(sample_size / max(row_count, sample_size), seed=0)
        .orderBy(*sort_keys_df.columns[1:])
        .select("key", "time", to_json(struct(*truncated_cols)).alias("json"))
        .take(2 * sample_size)
    )
    key_counts = Counter(row.key for row in samples)
    return [
        row for row in samples if key_counts[row.key] >= _LARGE_KEY_BOUNDARY_THRESHOLD
    ]


def _count_boundaries_before(
    df: DataFrame, boundaries: list[str | int], boundary_type: str
) -> DataFrame:
    """Add `_before`, the number of boundaries below `_place`, using a bitwise binary search."""
    index = lit(0)
    for power in reversed(range(len(boundaries).bit_length())):
        pivots = _array_literal(
            boundaries[2**power - 1 :: 2 ** (power + 1)], boundary_type
        )
        bit = when(get(pivots, index) < col("_place"), 1).otherwise(0)
        df = df.withColumn("_before", 2 * index + bit)
        index = col("_before")
    return df


def _with_slice(df: DataFrame, slice_id: Column, num_tasks: Column) -> DataFrame:
    """Add `SLICE` and `TASKS` via a generator, so predicate pushdown cannot recompute the slice."""
    return df.select(
        "*", inline(array(struct(slice_id.alias(SLICE), num_tasks.alias(TASKS))))
    )


def _array_literal(json_values: Iterable[str | int], element_type: str) -> Column:
    """Build an array from one JSON literal; a literal per element would take seconds to plan."""
    return from_json(
        lit(f"[{','.join(map(str, json_values))}]"), f"array<{element_type}>"
    )
