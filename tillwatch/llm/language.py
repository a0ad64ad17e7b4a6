"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile ranks the most
frequent character 1- to 3-grams of space-padded words. Each text is assigned the language whose
profile has the smallest out-of-place distance to the text's own n-gram ranking.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct

from tillwatch.llm.chunks import CHUNK_BYTES, map_chunks, map_column, to_struct_array
from tillwatch.llm.documents import unpack_documents, sanitize_utf8, with_struct_fields
from tillwatch.llm.words import normalize_letters
from tillwatch.operators.ordered import top_n_per_key

UNDETERMINED = "und"
MAX_PROFILE_CELLS = 200_000_000

# Each n-gram is encoded by packing its code points into one 64-bit integer.
_CODE_BITS, _SPACE = 21, ord(" ")


@dataclass(frozen=True)
class Profiles:
    """`ranks[i, j]` is the rank of `grams[i]` in `languages[j]`, or -1 if not in the top `size`.

    `grams` is sorted in ascending order and ends with a sentinel for out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str, top_n: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        ngrams, counts = _count_ngrams(text)
        ranked = ngrams[np.argsort(-counts, kind="stable")[:top_n]]
        row_idx = np.searchsorted(self.grams, ranked)
        ranks = self.ranks[np.where(self.grams[row_idx] == ranked, row_idx, -1)]
        rank_diffs = np.minimum(
            np.abs(ranks - np.arange(len(ranked))[:, None]), self.size
        )
        distances = np.where(ranks < 0, self.size, rank_diffs).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(ranked) * self.size
        )


def fit_language_profiles(docs: DataFrame, size: int = 1000) -> Profiles:
    """Build a profile of the `size` most frequent n-grams per `lang`, using all texts in full.

    Rows with no language or no letters are ignored; duplicate rows are counted each time. Ties are
    broken by n-gram length, then by code points. Counts are pre-aggregated within each task, so a
    dominant language does not inflate the shuffle.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        sanitize_utf8("lang"), sanitize_utf8()
    )
    counts = (
        map_chunks(_count_by_language, labelled, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams = top_n_per_key(counts, ["lang"], [desc("count"), "gram"], size, "rank")
    max_languages = int((MAX_PROFILE_CELLS / size) ** 0.5)
    table = top_ngrams.limit(max_languages * size + 1).toArrow()
    languages, col_idx = np.unique(table["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(
            f"Profiles of {size} n-grams allow at most {max_languages} languages."
        )
    ngrams, row_idx = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size))
    ranks[row_idx, col_idx] = table["rank"].to_numpy() - 1
    return Profiles(
        list(languages), np.append(ngrams, np.iinfo(np.int64).max), ranks, size
    )


def predict_language(
    docs: DataFrame, profiles: Profiles, top_n: int = 300
) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1), based on the `top_n` n-grams of each full text.

    Null texts and texts without letters get "und" and 0, as do all texts if `profiles` is empty.
    Ties are broken by language name. Each row is scored independently.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        normalized = normalize_letters(texts, digits=False)
        has_letter = pc.match_substring_regex(normalized, r"\pL").to_pylist()
        predictions = [
            (
                profiles.closest(text, top_n)
                if scorable and profiles.languages
                else (UNDETERMINED, 0.0)
            )
            for text, scorable in zip(normalized.to_pylist(), has_letter)
        ]
        languages, scores = zip(*predictions)
        return to_struct_array(
            lang_pred=pa.array(languages), lang_score=np.array(scores)
        )

    return with_struct_fields(
        docs,
        map_column(
            predict_batch, sanitize_utf8(), "lang_pred string, lang_score double"
        ),
    )


def filter_by_language_score(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.2
) -> DataFrame:
    """Keep documents that contain letters and have a language score of at least `min_score`.

    Rows are returned unchanged. If `profiles` is empty, every text with letters is kept.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = predict_language(
        docs.select("text", struct("*").alias("document")), profiles
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= min_score
    )
    return unpack_documents(scored.filter(is_identified))


def _count_by_language(chunk: pa.RecordBatch) -> pa.RecordBatch:
    normalized = normalize_letters(chunk["text"], digits=False)
    batches = []
    for language in chunk["lang"].unique():
        texts = normalized.filter(pc.equal(chunk["lang"], language)).to_pylist()
        ngrams, counts = _count_ngrams(" ".join(texts))
        labels = pa.repeat(language, len(ngrams))
        batches.append(
            pa.record_batch({"lang": labels, "gram": ngrams, "count": counts})
        )
    return pa.concat_batches(batches)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and their counts, processing it in blocks."""
    padded, block_counts = f" {text}  ", []
    for start in range(0, len(padded) - 2, CHUNK_BYTES):
        block = padded[start : start + CHUNK_BYTES + 2].encode("utf-32-le")
        codes = np.frombuffer(block, np.uint32).astype(np.int64)
        is_letter = codes != _SPACE
        first, second = is_letter[:-2], is_letter[1:-1]
        bigrams = codes[:-2] << _CODE_BITS | codes[1:-1]
        trigrams = bigrams << _CODE_BITS | codes[2:]
        ngrams = np.concatenate(
            [codes[:-2][first], bigrams[first | second], trigrams[second]]
        )
        block_counts.append(np.unique(ngrams, return_counts=True))
    if len(block_counts) == 1:
        return block_counts[0]
    ngrams, counts = map(np.concatenate, zip(*block_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)
