"""Benchmark contamination detection in training text, tolerant of a few token substitutions.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes the tokens at the 1 positions of a
mask and ignores those at the 0 positions. Documents are joined to benchmark items on these hashes,
and each candidate match is verified against its surrounding tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    instr,
    isnotnull,
    least,
    length,
    lit,
    nvl,
    reverse,
    shiftright,
    sort_array,
    struct,
    when,
    zip_with,
)

from tillwatch.llm.chunks import map_chunks
from tillwatch.llm.documents import row_key, sanitize_utf8, exclude_documents
from tillwatch.llm.words import normalize_letters, split_words, window_hashes
from tillwatch.operators.skew import broadcast_join_if_small
from tillwatch.sources.tables import materialize

# Size of the prefilter bitmap: bits per benchmark seed, capped at 32 MB in total.
_BITS_PER_SEED, _MAX_SCREEN_BITS = 1024, 1 << 28


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if `window` consecutive tokens have at most `substitutions` mismatches.

    Tokens are lowercased runs of letters and digits. Positions outside either text count as
    substitutions. An item too short to meet the threshold must match in full, and an item shorter
    than every mask never matches. The masks must guarantee at least one seed hit per overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self):
        if not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError("The window must hold every mask, and at most 31 tokens.")
        placements = [
            {start + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"No mask survives substitutions at the places {substituted}."
                )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment of a benchmark item (`item_id`, `text`) with a document.

    The output has `doc_id`, `row_key`, `item_id`, the overlap's token range [`start`, `end`) in
    the document, and `item_start`, the item's token position aligned with `start`. Null and empty
    texts never match, duplicate rows count once, and other columns are ignored.

    Document texts are not shuffled. A bounded-size bitmap of benchmark hashes prefilters seeds
    before the join; a larger benchmark only increases its false positive rate.
    """
    items = benchmark.select(
        struct("item_id").alias("row_key"), sanitize_utf8()
    ).distinct()
    seeds = materialize(_extract_seeds(items, rule, screen=None))
    item = struct("row_key.item_id", "position", "length", "context").alias("item")
    doc_seeds = _extract_seeds(
        docs.select(row_key(), sanitize_utf8()), rule, _build_seed_bitmap(seeds)
    )
    hits = broadcast_join_if_small(
        doc_seeds, seeds.select("seed", "lead", item), ["seed", "lead"]
    )

    matches = zip_with(
        "context", "item.context", lambda a, b: ((a == b) & (a != 0)).cast("long")
    )
    bits = aggregate(
        reverse(matches), lit(0).cast("long"), lambda acc, bit: 2 * acc + bit
    )
    bit_string = F.bin("matched")
    context_start = col("position") - col("lead")
    shift = (col("item.position") - col("position")).alias("shift")
    # Exploding a single-element array stops Spark from inlining these expressions at every use.
    return (
        hits.withColumn("bits", explode(array(bits)))
        .withColumn("matched", explode(array(_bits_in_matching_windows(rule))))
        .filter(col("matched") != 0)
        .groupBy("row_key", "item.item_id", shift)
        .agg(
            F.min(context_start + instr(reverse(bit_string), "1") - 1).alias("start"),
            F.max(context_start + length(bit_string)).alias("end"),
        )
        .withColumn("item_start", col("start") + col("shift"))
        .select("row_key.doc_id", "row_key", "item_id", "start", "end", "item_start")
    )


def contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted `item_ids` and `longest_overlap` for each row."""
    overlap_stats = overlaps.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max(col("end") - col("start")).alias("longest"),
    )
    joined = docs.select(row_key()).join(overlap_stats, "row_key", "left")
    return joined.select(
        "row_key.doc_id",
        isnotnull("longest").alias("contaminated"),
        nvl("item_ids", array()).alias("item_ids"),
        nvl("longest", lit(0)).alias("longest_overlap"),
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop documents that overlap a benchmark item, leaving the rest unchanged."""
    return exclude_documents(docs, overlaps)


def _bits_in_matching_windows(rule: OverlapRule) -> Column:
    """Mask a hit's `bits` to the windows that contain enough matching tokens."""
    min_matches = least(lit(rule.window - rule.substitutions), col("item.length"))
    matched = lit(0).cast("long")
    for start in range(rule.window - min(map(len, rule.masks)) + 1):
        bits = col("bits").bitwiseAND((1 << rule.window) - 1 << start)
        matched = matched.bitwiseOR(
            when(bit_count(bits) >= min_matches, bits).otherwise(0)
        )
    return matched


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a prefilter bitmap, setting the bit indexed by the low bits of each seed hash."""
    n_words = (
        min(1 << (_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), _MAX_SCREEN_BITS)
        // 64
    )
    words = (
        seeds.groupBy(shiftright("seed", 6).bitwiseAND(n_words - 1).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, screen: np.ndarray | None
) -> DataFrame:
    """Compute a `seed` hash per mask and `position`, prefiltered by the `screen` bitmap if given.

    `length` is the text's token count. `context` holds the hash of every token that shares a
    window with the seed, starting `lead` tokens before it and zero-padded outside the text.
    """
    key = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key}, seed long, lead long, position long, length long, context array<int>"
    return map_chunks(
        lambda chunk: pa.concat_batches(_hash_chunk(chunk, rule, screen)), texts, schema
    )


def _hash_chunk(
    chunk: pa.RecordBatch, rule: OverlapRule, screen: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    words = split_words(normalize_letters(chunk["text"], digits=True))
    hashes = words.hashes()
    positions = words.positions()
    for mask in rule.masks:
        starts = words.window_starts(len(mask))
        seeds = window_hashes(hashes, _mask_positions(mask)).view(np.int64)[starts]
        if screen is not None:
            is_candidate = screen[seeds >> 6 & len(screen) - 1] >> (seeds & 63) & 1 == 1
            starts = starts[is_candidate]
            seeds = seeds[is_candidate]
        row_idx = words.owner[starts]
        lead = rule.window - len(mask)
        deltas = np.arange(-lead, rule.window)
        context_positions = positions[starts, None] + deltas
        in_bounds = (context_positions >= 0) & (
            context_positions < words.counts[row_idx, None]
        )
        context = (
            hashes.take(starts[:, None] + deltas, mode="clip").astype(np.int32) | 1
        )
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(deltas)
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(row_idx),
                "seed": seeds,
                "lead": np.full(len(starts), lead),
                "position": positions[starts],
                "length": words.counts[row_idx],
                "context": pa.ListArray.from_arrays(
                    offsets, (context * in_bounds).ravel()
                ),
            }
        )
