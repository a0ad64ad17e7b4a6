"""Skew-resistant ordered calculations that avoid sorting a hot key in a single task.

A window partitioned by gateway or order id would send a third of the table to one task. Instead,
hot keys are split into slices that are sorted in parallel. Each slice gets a carry-in row holding
the state of all preceding slices, computed from one summary row per slice.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from tillwatch.functions.measures import alias_columns
from tillwatch.functions.times import MICROSECOND, shift_timestamp
from tillwatch.operators.slices import SLICE, TASKS, Slicing, balanced_slices


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any extra aggregates, using map-side aggregation.

    Rows are compared by `order`, with ties broken by the remaining columns, nulls first.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    first_rows = rows.groupBy(*keys).agg(
        F.min(struct(*order, *other_cols)).alias("_row"), *aggregates
    )
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return first_rows.select(*columns, *first_rows.columns[len(keys) + 1 :])


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the rank limit before the shuffle, so each task emits at most `n` rows
    per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_history(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Slicing,
    *,
    previous: Sequence[str] = (),
    filled: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lagged values, forward fills and running totals per key.

    The columns in `previous` are copied from the preceding row into a `previous` struct, which is
    null on a key's first row. The columns in `filled` are forward-filled with the last non-null
    value. Each of `totals` is summed up to and including the current row.

    The first `order` column must never be null. `slices` must use the same keys and `order` or a
    prefix of it. Rows that tie on the slicing columns stay in one task, so collapse duplicates
    first.
    """
    order = [*order, *(name for name in previous if name not in order)]
    row_spec = Window.partitionBy(*keys, SLICE).orderBy(*order)
    slice_spec = Window.partitionBy(*keys).orderBy(SLICE)
    running_spec = row_spec.rowsBetween(Window.unboundedPreceding, 0)
    prior_slices_spec = slice_spec.rowsBetween(Window.unboundedPreceding, -1)

    input_exprs = dict(totals or {})
    carry_in_exprs = {
        name: F.sum(F.sum(name)).over(prior_slices_spec) for name in input_exprs
    }
    history_exprs = {name: F.sum(name).over(running_spec) for name in input_exprs}
    if previous:
        input_exprs["previous"] = struct(*previous)
        carry_in_exprs["previous"] = lag(max_by("previous", struct(*order))).over(
            slice_spec
        )
        history_exprs["previous"] = lag("previous").over(row_spec)
    for name in filled:
        last_in_slice = max_by(name, when(isnotnull(name), struct(*order)))
        carry_in_exprs[name] = last(last_in_slice, ignorenulls=True).over(
            prior_slices_spec
        )
        history_exprs[name] = last(name, ignorenulls=True).over(running_spec)

    sliced = slices.assign(rows).withColumns(input_exprs)
    with_carry_in = _add_carry_in_rows(
        sliced, slices.is_cut, [*keys, SLICE], carry_in_exprs
    )
    return (
        with_carry_in.withColumns(history_exprs)
        .filter(isnotnull(order[0]))
        .drop(SLICE, TASKS)
    )


def with_trailing_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    totals: Mapping[str, Column],
    lookback: timedelta,
    *,
    include_now: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a rolling sum of each of `totals` per key, over the `lookback` before each row.

    The lower bound is inclusive. Rows at the current timestamp, including the row itself, count
    only with `include_now`. Each value is added at its timestamp and subtracted when it expires,
    so the cost per row is constant regardless of window size. `like` is a DataFrame that is cheaper
    to read than `rows`, with a similar key and time distribution; it is used to balance the slices.
    """
    ttl, frame_end = (lookback + MICROSECOND, 0) if include_now else (lookback, -1)
    is_expiry = col("_leaves")

    def add_expiry_rows(df: DataFrame) -> DataFrame:
        effective_ts = when(is_expiry, shift_timestamp(time_col, ttl)).otherwise(
            col(time_col)
        )
        exploded = df.withColumn("_leaves", explode(lit([False, True])))
        return exploded.withColumn("_at", effective_ts)

    slices = balanced_slices(
        add_expiry_rows(rows if like is None else like), keys, ["_at"]
    )
    deltas = {
        name: when(is_expiry, -value).otherwise(value) for name, value in totals.items()
    }
    row_struct = struct(*(name for name in rows.columns if name not in keys))
    # A slice spread over several tasks holds a single timestamp, so its rows need no ordering.
    sliced = slices.assign(add_expiry_rows(rows)).select(
        *keys,
        SLICE,
        pmod(F.hash(row_struct), TASKS).alias("_task"),
        unix_micros("_at").alias("_at"),
        when(~is_expiry, row_struct).alias("_row"),
        *alias_columns(deltas),
    )

    partition_cols = [*keys, SLICE, "_task"]
    frame = (Window.unboundedPreceding, frame_end)
    slice_spec = Window.partitionBy(*keys).orderBy(SLICE).rangeBetween(*frame)
    row_spec = Window.partitionBy(*partition_cols).orderBy("_at").rangeBetween(*frame)
    carry_in_exprs = {name: F.sum(F.sum(name)).over(slice_spec) for name in totals}
    if include_now:
        carry_in_exprs = {
            name: total - F.sum(name) for name, total in carry_in_exprs.items()
        }
    return (
        _add_carry_in_rows(sliced, slices.is_cut, partition_cols, carry_in_exprs)
        .withColumns(
            {name: coalesce(F.sum(name).over(row_spec), lit(0)) for name in totals}
        )
        .filter(isnotnull("_row"))
        .select(
            *(name if name in keys else f"_row.{name}" for name in rows.columns),
            *totals,
        )
    )


def _add_carry_in_rows(
    sliced: DataFrame,
    is_split_key: Column,
    partition_cols: Sequence[str],
    carry_in_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a carry-in row to each partition of a split key. Its null order columns sort first."""
    # `is_split_key` depends only on the key, so other rows are dropped before slice assignment.
    carry_in_rows = (
        sliced.filter(is_split_key & isnotnull(SLICE))
        .groupBy(*partition_cols)
        .agg(*alias_columns(carry_in_exprs))
    )
    return sliced.unionByName(carry_in_rows, allowMissingColumns=True)
