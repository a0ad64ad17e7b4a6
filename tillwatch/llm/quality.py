"""Quality filtering with two heuristic rules and an isolation forest over rule statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, lit

from tillwatch.llm.chunks import map_column, to_struct_array
from tillwatch.llm.documents import row_key, sanitize_utf8, exclude_documents
from tillwatch.llm.isolation import fit_isolation_forest
from tillwatch.llm.words import (
    is_first_occurrence,
    pair_ids,
    split_words,
    utf8_bytes,
    window_ids,
)
from tillwatch.sources.tables import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Maps each count column to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_punctuation": string.punctuation,
}
_PER_WORD_COLUMNS = (
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_letterless_words",
)
_COUNT_COLUMNS = ("n_words", "word_chars", *_PER_WORD_COLUMNS, *_CHARACTER_CLASSES)
_SCORE_STEPS = 1000


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return text statistics for each input row, with its `doc_id`, `row_key` and `base_failed`.

    Words are split on ASCII whitespace; all counts are 0 for a null or empty text.
    `word_chars` counts code points in words, `n_dup_lines` non-blank lines that duplicate an
    earlier line, `n_repeat_words` words covered by an 8-gram that repeats within the text,
    `n_echo_words` words equal to the previous word, and `n_letterless_words` words with no letter.
    A text fails the base rules if it has fewer than 20 words or over 30% are in repeated 8-grams.
    """
    counts = map_column(
        _compute_text_counts,
        sanitize_utf8(),
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    fails_base_rules = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return (
        docs.select("doc_id", row_key(), counts.alias("counts"))
        .select("doc_id", "row_key", "counts.*")
        .withColumn("base_failed", fails_base_rules)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 200,
    rows_per_tree: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Return the output of `compute_rule_statistics` with an `anomaly_score` and a `kept` flag.

    A row is kept if it passes the base rules and scores below the threshold that
    `calibrate_threshold` derives from `labels` (`doc_id`, `quality` 1 for good and 0 for junk).
    Texts are scanned once and never shuffled. Identical texts get the same result and are
    deduplicated before fitting the forest, so heavily duplicated junk does not look normal.
    Other columns are ignored.
    """
    stats_df = materialize(compute_rule_statistics(docs))
    passes_base_rules = ~col("base_failed")
    training_df = (
        stats_df.filter(passes_base_rules)
        .select("row_key.text_hash", *_COUNT_COLUMNS)
        .distinct()
    )
    forest = fit_isolation_forest(training_df, _features(), trees, rows_per_tree, seed)
    scored_df = materialize(
        stats_df.withColumn("anomaly_score", forest.anomaly_score(_features()))
    )
    threshold = calibrate_threshold(scored_df.filter(passes_base_rules), labels)
    return scored_df.withColumn(
        "kept", passes_base_rules & (_quantize_score() < threshold)
    )


def filter_by_quality(docs: DataFrame, quality_df: DataFrame) -> DataFrame:
    """Drop the documents rejected by `evaluate_quality` and return the rest unchanged."""
    return exclude_documents(docs, quality_df.filter(~col("kept")))


def calibrate_threshold(scored_df: DataFrame, labels: DataFrame) -> int:
    """Return the rejection threshold, in thousandths, that misclassifies the fewest labelled rows.

    Ties are broken by taking the median candidate. Null labels are ignored, and an id with
    conflicting labels counts as junk. If no row is labelled junk, the threshold rejects nothing.
    """
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("is_junk")).dropna()
    )
    histogram = (
        scored_df.join(doc_labels_df, "doc_id")
        .groupBy("is_junk", _quantize_score())
        .count()
        .collect()
    )
    good_counts, junk_counts = counts = np.zeros((2, _SCORE_STEPS + 2), np.int64)
    for is_junk, score_bin, row_count in histogram:
        counts[int(is_junk), score_bin + 1] = row_count
    if not junk_counts.any():
        return _SCORE_STEPS + 1
    errors = np.cumsum(junk_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_thresholds = np.flatnonzero(errors == errors.min())
    return int(best_thresholds[len(best_thresholds) // 2])


def _quantize_score() -> Column:
    return floor(col("anomaly_score") * _SCORE_STEPS)


def _features() -> Column:
    """Build the feature vector from ratios, so length alone does not make a text an outlier."""
    n_words, n_chars = (greatest(name, lit(1)) for name in ("n_words", "word_chars"))
    return array(
        *(col(name) / n_words for name in _PER_WORD_COLUMNS),
        *(col(name) / n_chars for name in ("n_words", *_CHARACTER_CLASSES)),
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    texts = texts.fill_null("")
    words = split_words(texts)
    text_word_ids = pair_ids(words.owner, words.ids)

    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = window_ids(text_word_ids, REPEAT_WINDOW)[starts]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeat = np.zeros(len(text_word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeat[repeated_starts + offset] = True

    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": words.total(is_repeat),
        "n_echo_words": words.total(np.diff(text_word_ids, prepend=-1) == 0),
        "n_letterless_words": words.total(~has_letter[words.ids]),
    }
    data, text_offsets = utf8_bytes(texts)
    for name, characters in _CHARACTER_CLASSES.items():
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        match_positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        counts[name] = np.diff(np.searchsorted(match_positions, text_offsets))
    return to_struct_array(**counts)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    text_indices = pc.list_parent_indices(lines).to_numpy()
    is_first = is_first_occurrence(
        pair_ids(text_indices, lines.flatten().dictionary_encode().indices.to_numpy())
    )
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    return np.bincount(text_indices[has_word & ~is_first], minlength=len(texts))
