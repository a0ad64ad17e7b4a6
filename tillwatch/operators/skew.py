"""Skew-resistant joins for data in which one key holds a large share of the rows.

Spark's adaptive skew handling does not apply to full outer joins or to joins where one side is an
aggregate. Both are common here, so hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.tables import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
SALT_COLS = ("_left_lane", "_right_lane")

_VALUES_PER_SKETCH = 8000
_SALT_COL = "_lane"
_SLOT_BYTES = 16
_MAX_BLOOM_WORDS = 1 << 21


def find_frequent_values(
    df: DataFrame, value: Column, min_share: float | None = None
) -> list:
    """Return every value in at least `min_share` of the rows, and none in under half that share.

    Uses one pass of frequent-items sketches, which report about 2 / `min_share` values in total.
    Sketch size is bounded, so a smaller share hash-partitions the values across more sketches.

    By default a value needs half the rows of an average shuffle partition, and at least one row
    per partition. Below that, salting would replicate more rows than it redistributes.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_share, min_rows = (
        (min_share, 1) if min_share else (0.5 / num_partitions, num_partitions)
    )
    num_sketches = math.ceil(2 / min_share / _VALUES_PER_SKETCH)
    k = math.ceil(2 / min_share / num_sketches)
    top_k = call_function("approx_top_k", col("value"), lit(k), lit(4 * k))
    values = df.select(value.alias("value")).dropna()
    group_cols = [pmod(F.hash("value"), lit(num_sketches))] if num_sketches > 1 else []
    sketches = (
        values.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))
        .groupBy(*group_cols)
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
        .collect()
    )
    min_count = max(min_share * sum(sketch.rows for sketch in sketches), min_rows)
    return sorted(
        item for sketch in sketches for item, count in sketch.top if count >= min_count
    )


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], min_share: float | None = None
) -> Column:
    """Build a predicate matching the hot keys of `df`, usable on any DataFrame with `keys`.

    With no hot keys the predicate is constant, so Spark prunes the hot-key branches of the plan.
    """
    key_hash = xxhash64(*keys)
    return key_hash.isin(find_frequent_values(df, key_hash, min_share))


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], is_hot: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into non-hot rows, repartitioned by `keys`, and hot-key rows, left unshuffled.

    All per-key operations on the first DataFrame reuse that one shuffle. On the second they must
    reduce each key in stages, with a shuffle per stage.
    """
    if is_hot is None:
        is_hot = build_hot_key_predicate(df, keys)
    return df.filter(~is_hot).repartition(*keys), df.filter(is_hot)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_hot: Column | None = None,
) -> DataFrame:
    """Join on `keys`, salting the hot keys of `df` with as many salts as shuffle partitions.

    Only the lookup rows of hot keys are replicated for every salt. The result equals a plain inner,
    left, semi or anti join. A right join also returns a hot lookup row for each salt with no
    match, so it must be followed by an aggregate that ignores those nulls.
    """
    if is_hot is None:
        is_hot = build_hot_key_predicate(df, keys)
    num_salts = salt_count(is_hot, get_shuffle_partitions(df.sparkSession))
    salted = df.withColumn(_SALT_COL, _deterministic_salt(df, num_salts))
    replicated = lookup.withColumn(_SALT_COL, _explode_salts(num_salts))
    return salted.join(replicated, [*keys, _SALT_COL], how).drop(_SALT_COL)


def salt_count(is_hot: Column, num_partitions: int) -> Column:
    """Return the number of salts for a key: `num_partitions` if it is hot, otherwise one."""
    return when(is_hot, num_partitions).otherwise(1)


def with_salts(
    left: DataFrame, right: DataFrame, num_left_salts: Column, num_right_salts: Column
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLS` as extra join keys for a join in which either side may be skewed.

    Each side is salted and then replicated for every salt of the other side, so each pair of rows
    with the same key matches exactly once.
    """
    left_salt_col, right_salt_col = SALT_COLS
    left = left.withColumn(left_salt_col, _deterministic_salt(left, num_left_salts))
    right = right.withColumn(
        right_salt_col, _deterministic_salt(right, num_right_salts)
    )
    return (
        left.withColumn(right_salt_col, _explode_salts(num_right_salts)),
        right.withColumn(left_salt_col, _explode_salts(num_left_salts)),
    )


def broadcast_join_if_small(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    threshold_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Broadcast-join `lookup` if its estimated size fits the threshold, else use a salted join."""
    lookup = materialize(lookup)
    size_bytes = lookup.agg(
        F.sum(sum(map(_estimate_field_bytes, lookup.schema)))
    ).first()[0]
    if (size_bytes or 0) <= threshold_bytes:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def split_by_bloom_filter(
    df: DataFrame, key: str, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `lookup` and rows that a join need not shuffle.

    Uses a broadcast Bloom filter of at most `_MAX_BLOOM_WORDS` 64-bit words. Exceeding its
    capacity only adds false positives to the first DataFrame.
    """
    bloom, might_contain = _prepare_bloom_join(key, lookup)
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def with_bloom_flag(
    df: DataFrame, key: str, lookup: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where `key` may be in `lookup`. Multiple flags share one scan."""
    bloom, might_contain = _prepare_bloom_join(key, lookup)
    return df.join(bloom, might_contain, "left").select(
        *df.columns, isnotnull("_word").alias(flag_col)
    )


def _prepare_bloom_join(key: str, lookup: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter with one row per word, and the join condition that probes it."""
    num_words = min(lookup.count() // 2 + 1, _MAX_BLOOM_WORDS)
    word_index = pmod(xxhash64(key), lit(num_words))
    mask = expr(
        " | ".join(f"shiftleft(1L, int(xxhash64({key}) >>> {n}))" for n in (40, 46, 52))
    )
    bloom = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return bloom, (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a value's in-memory size. File sizes understate it, as repeats are compressed."""
    if isinstance(field.dataType, StringType | BinaryType):
        length = octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        length = lit(0)
    else:
        length = octet_length(to_json(field.name))
    return _SLOT_BYTES + coalesce(length, lit(0)).cast("long")


def _deterministic_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt that is stable on task retry and spreads duplicates from different tasks."""
    return pmod(F.hash(*df.columns, spark_partition_id()), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))
