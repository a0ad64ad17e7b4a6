"""Toxicity scoring on deobfuscated text, so obfuscated insults score the same as plain ones.

A lexicon of words and stems is learned from labelled texts, each term weighted by its log odds
ratio. Logistic regression maps the max, sum and density of a text's term weights to a probability.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, ln, when, xxhash64

from tillwatch.llm.chunks import map_chunks, map_column
from tillwatch.llm.deobfuscation import Deobfuscator
from tillwatch.llm.documents import sanitize_utf8
from tillwatch.llm.minmax import Sketcher
from tillwatch.llm.words import (
    is_first_occurrence,
    normalize_letters,
    pair_ids,
    split_words,
)
from tillwatch.sources.tables import materialize

STEM_LENGTHS = range(4, 9)

# Minimum odds ratio, and log-likelihood ratio against the base rate, for a term to be selected.
_MIN_ODDS, _MIN_EVIDENCE = 4, 6.0
# Pseudo-count, in texts, that smooths a term's toxic rate towards the base rate.
_PRIOR_TEXTS = 2
_DENSITY_WORDS = 100
_FEATURE_NAMES = ("constant", "strongest", "total", "density")
_RIDGE, _NEWTON_STEPS = 0.1, 50


@dataclass
class Lexicon:
    """Toxic and non-toxic document frequencies per term, plus the overall toxic rate.

    A term ending in "-" is a stem and matches any longer word with that prefix.
    """

    counts: dict[str, tuple[int, int]]
    toxic_share: float

    def inputs(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Return one row of `_FEATURE_NAMES` features per deobfuscated text.

        With `labels`, each text is excluded from the term counts for its own row (leave-one-out).
        This limits target leakage, so training features resemble those of unseen texts.
        """
        words = split_words(normalize_letters(texts, digits=True))
        ranks = [
            pc.index_in(terms, self._ranked)
            for terms in _extract_terms(words.vocabulary)
        ]
        best_ranks = pc.max_element_wise(*ranks).fill_null(-1).to_numpy()[words.ids]
        text_indices = words.owner[best_ranks >= 0]
        counts = self._table[best_ranks[best_ranks >= 0]]
        if labels is not None:
            counts = counts - np.c_[labels, 1 - labels][text_indices]
        weights = self._log_odds(counts)
        max_weight = np.zeros(len(texts))
        np.maximum.at(max_weight, text_indices, weights)
        total_weight = np.bincount(text_indices, weights, len(texts))
        density = total_weight / (1 + words.counts / _DENSITY_WORDS)
        return np.c_[
            np.ones(len(texts)), max_weight, np.log1p(total_weight), np.log1p(density)
        ]

    def _log_odds(self, counts: np.ndarray) -> np.ndarray:
        toxic, non_toxic = (
            counts / [self.toxic_share, 1 - self.toxic_share] + _PRIOR_TEXTS
        ).T
        return np.maximum(np.log(toxic / non_toxic), 0)

    @cached_property
    def _ranked(self) -> pa.Array:
        """The terms sorted by ascending log odds."""
        log_odds = self._log_odds(np.array(list(self.counts.values())).reshape(-1, 2))
        return pa.array(list(self.counts), pa.string()).take(
            np.argsort(log_odds, kind="stable")
        )

    @cached_property
    def _table(self) -> np.ndarray:
        return np.array(
            [self.counts[term] for term in self._ranked.to_pylist()]
        ).reshape(-1, 2)


@dataclass
class ToxicityModel:
    """Logistic regression model over the lexicon features of deobfuscated texts."""

    restorer: Deobfuscator
    lexicon: Lexicon
    coefficients: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(self.lexicon.inputs(self.restorer(texts)) @ self.coefficients)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    max_rows: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `toxic` 0 or 1) on a sample of at most `max_rows` ids.

    Sampling is deterministic, by id hash. Texts stay on the executors; the driver collects only
    the top `max_terms` terms and four features per labelled row. Exact duplicates and most
    near-duplicates are removed, since otherwise every word of a widely copied insult would look
    toxic. Null ids and labels are ignored, an id with conflicting labels counts as toxic, and a
    null text is treated as empty. Without labels every score is 0.5.
    """
    sample_df = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    training_df = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("family", map_column(_min_shingle_hash, sanitize_utf8(), "long"))
        .groupBy("family", "toxic")
        .agg(F.max("text").alias("text"))
        .select(
            "toxic", map_column(deobfuscator, sanitize_utf8(), "string").alias("text")
        )
    )
    lexicon = _fit_lexicon(training_df, max_terms)

    def extract_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
        features = lexicon.inputs(chunk["text"], chunk["toxic"].to_numpy())
        return pa.record_batch(
            {"toxic": chunk["toxic"], **dict(zip(_FEATURE_NAMES, features.T))}
        )

    schema = ", ".join(["toxic int", *(f"{name} double" for name in _FEATURE_NAMES)])
    table = map_chunks(extract_features, training_df, schema).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    targets, *features = map(np.asarray, sorted_table.columns)
    return ToxicityModel(
        deobfuscator,
        lexicon,
        _fit_logistic_regression(np.column_stack(features), targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `toxicity` score from 0 to 1, computed per row without a shuffle.

    A null or empty text scores the same as one with no lexicon match. Identical texts get
    identical scores.
    """
    return docs.withColumn("toxicity", map_column(model, sanitize_utf8(), "double"))


def _fit_lexicon(training_df: DataFrame, max_terms: int) -> Lexicon:
    def count_document_frequencies(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(normalize_letters(chunk["text"], digits=True))
        term_arrays = _extract_terms(words.vocabulary)
        encoded_terms = pa.concat_arrays(term_arrays).dictionary_encode()
        matches = (
            encoded_terms.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(term_arrays), -1)[:, words.ids]
        )
        text_indices = np.broadcast_to(words.owner, matches.shape)[matches >= 0]
        term_ids = matches[matches >= 0]
        is_first = is_first_occurrence(pair_ids(text_indices, term_ids))
        toxic_counts = np.bincount(
            term_ids[is_first], chunk["toxic"].to_numpy()[text_indices[is_first]]
        )
        counts = {
            "texts": np.bincount(term_ids[is_first]),
            "toxic": toxic_counts.astype(np.int64),
        }
        return pa.record_batch({"term": encoded_terms.dictionary, **counts})

    def llr_component(observed: Column, expected_rate: float) -> Column:
        ratio = observed / (expected_rate * n_texts)
        return when(observed > 0, observed * ln(ratio)).otherwise(0)

    n_texts, toxic = col("texts"), col("toxic")
    base_rate = training_df.agg((count_if(toxic == 1) + 1) / (count("*") + 2)).first()[
        0
    ]
    log_likelihood_ratio = llr_component(toxic, base_rate) + llr_component(
        n_texts - toxic, 1 - base_rate
    )
    top_terms_df = (
        map_chunks(
            count_document_frequencies,
            training_df,
            "term string, texts long, toxic long",
        )
        .groupBy("term")
        .agg(F.sum(n_texts).alias("texts"), F.sum(toxic).alias("toxic"))
        .filter(toxic / base_rate >= _MIN_ODDS * (n_texts - toxic) / (1 - base_rate))
        .filter(log_likelihood_ratio >= _MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return Lexicon(
        {
            row.term: (row.toxic, row.texts - row.toxic)
            for row in top_terms_df.collect()
        },
        base_rate,
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), which near-duplicates likely share."""
    shingle_hashes = Sketcher().shingle_hashes(texts)
    return pa.array(
        [pc.min(hashes.values).as_py() for hashes in shingle_hashes], pa.int64()
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems of each length; a stem is null unless the word is longer."""
    words, lengths = words.cast(pa.string()), pc.utf8_length(words)
    max_len = pc.max(lengths).as_py() or 0
    return [words] + [
        pc.utf8_replace_slice(
            pc.if_else(pc.greater(lengths, stem_len), words, None),
            stem_len,
            max_len,
            "-",
        )
        for stem_len in STEM_LENGTHS
    ]


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(len(_FEATURE_NAMES))
    ridge = _RIDGE * np.eye(len(_FEATURE_NAMES))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + ridge, gradient
        )
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
