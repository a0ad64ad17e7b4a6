"""Compact sketches for distinct counts, quantiles, heavy hitters and set membership."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.measures import any_of, from_cents, to_cents
from tillwatch.functions.times import DAY, HOUR, period_start, utc_date
from tillwatch.operators.skew import build_hot_key_predicate

# 2^14 HyperLogLog registers: about 8 kB per sketch and a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error of about 0.1 percent.
_KLL_SIZE = 4096

# A Bloom filter block is four 64-bit words. Each key sets two bits per word.
_BLOCK_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BITS = 64 * len(_BLOCK_WORDS)


def hourly_order_sketches(payments: DataFrame) -> DataFrame:
    """Compute the payment count and a mergeable HLL sketch of order IDs per gateway and hour."""
    # Hash first so that empty-string IDs are counted; the sketch would otherwise ignore them.
    sketch = hll_sketch_agg(xxhash64("order_id"), _HLL_REGISTER_BITS)
    return (
        payments.groupBy(
            "gateway", period_start("event_timestamp", HOUR).alias("hour_start")
        )
        .agg(count("*").alias("payments"), sketch.alias("orders"))
        .withColumn("event_date", utc_date("hour_start"))
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per gateway by hour, by day and overall from hourly sketches."""
    day = period_start("hour_start", DAY)
    periods = {
        "hour": col("hour_start"),
        "day": day,
        "total": lit(None).cast("timestamp"),
    }
    grains = [
        struct(lit(g).alias("grain"), p.alias("period")) for g, p in periods.items()
    ]
    return (
        sketches.select("*", inline(array(*grains)))
        .groupBy("grain", "period", "gateway")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            F.sum("payments").alias("payments"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
        .select("grain", "period_start", "gateway", "payments", "approx_orders")
    )


def estimate_amount_quantiles(
    payments: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per gateway and currency.

    The KLL sketch stores integer cents, so every estimate is an amount present in the data.
    """
    ranks = array(*[lit(percent / 100) for percent in percents])
    sketch = kll_sketch_agg_bigint(to_cents(col("amount")), _KLL_SIZE)
    estimates = explode(map_from_arrays(lit(list(percents)), col("estimates")))
    return (
        payments.filter(isnotnull("currency"))
        .groupBy("gateway", "currency")
        .agg(
            count("*").alias("payments"),
            kll_sketch_get_quantile_bigint(sketch, ranks).alias("estimates"),
        )
        .select(
            "gateway", "currency", estimates.alias("percentile", "cents"), "payments"
        )
        .withColumn("approx_amount", from_cents(col("cents")))
        .drop("cents")
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return keys that account for at least `min_share` of a topic's keyed messages, with counts.

    A bounded-size sketch finds candidate keys and a second pass counts only those, so the shuffle
    is limited to a few hundred keys regardless of the topic's key cardinality.
    """
    message_keys = messages.select("msg_key").dropna()
    candidate_key = when(
        build_hot_key_predicate(message_keys, ["msg_key"], min_share / 2),
        col("msg_key"),
    )
    key_count = struct("key", col("count").alias("approx_messages"))
    return (
        message_keys.groupBy(candidate_key.alias("key"))
        .count()
        .agg(
            F.sum("count").alias("topic_messages"),
            collect_list(key_count).alias("tallies"),
        )
        .select("topic_messages", inline("tallies"))
        .filter(
            isnotnull("key")
            & (col("approx_messages") / col("topic_messages") >= min_share)
        )
        .select(
            make_valid_utf8(col("key").cast("string")).alias("key_text"),
            "topic_messages",
            "approx_messages",
        )
    )


def build_bloom_filter(df: DataFrame, key: str, bits_per_id: int = 16) -> DataFrame:
    """Build a blocked Bloom filter over `key` as a DataFrame with one row per block.

    The filter is built and probed with ordinary shuffles, so it never has to fit on one machine.
    The default of two bytes per ID gives a false positive rate of about 0.15 percent.
    """
    num_blocks = max(1, math.ceil(df.count() * bits_per_id / _BLOCK_BITS))
    words = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    blocks = df.groupBy(_block_index(key, num_blocks).alias("block")).agg(*words)
    return blocks.withColumn(
        "blocks", lit(num_blocks).cast("long")
    ).sortWithinPartitions("block")


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: true if the filter may contain the key, false if it definitely does not.

    Keys in `df` should be unique, since duplicates all probe the same block and can skew the join.
    """
    metadata = bloom_filter.select("blocks").first()
    if metadata is None:
        return df.withColumn(output_col, lit(False))
    has_unset_bit = any_of(
        ~col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks(key).items()
    )
    probes = df.withColumn("block", _block_index(key, metadata.blocks)).join(
        bloom_filter, "block", "left"
    )
    return probes.select(*df.columns, (~has_unset_bit).alias(output_col))


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key), lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a mask per block word with two bit positions, each from six bits of the key's hash."""
    key_hash = xxhash64(lit("bits"), key)

    def build_bit_mask(index: int) -> Column:
        position = shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: build_bit_mask(2 * i).bitwiseOR(build_bit_mask(2 * i + 1))
        for i, word in enumerate(_BLOCK_WORDS)
    }
