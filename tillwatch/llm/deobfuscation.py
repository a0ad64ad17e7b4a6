"""Deobfuscation of words disguised by leetspeak, spacing or repeated characters.

Obfuscation is modeled as a noisy channel. Each observed character has a few candidate decodings,
each with a channel probability. Viterbi search finds the most likely path through this lattice
under a character-level language model trained on the corpus.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.chunks import (
    BoundedCache,
    lengths_to_offsets,
    map_partitions,
    map_column,
)
from tillwatch.llm.documents import sanitize_utf8
from tillwatch.llm.words import Words, normalize_letters, split_words, utf8_bytes

# Maps digits, special characters and Cyrillic or Greek look-alikes to candidate letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ο": "o",
}
# Common separators between the letters of a spaced-out word; the last is a zero-width space.
SEPARATORS = " .-_*/\u200b"

# Channel model: the log probability of each obfuscation type at a position where it can occur.
_SUBSTITUTED_LOG_PROB = math.log(0.1)
_DOUBLED_LOG_PROB = math.log(0.001)
_STRETCHED_LOG_PROB = math.log(0.3)
_SPACED_OUT_LOG_PROB = math.log(0.9)
_NOT_SPACED_OUT_LOG_PROB = math.log(0.1)
_SPLIT_LOG_PROB = math.log(0.002)
# Digits share one model symbol, as does punctuation. This is one character's share of its class.
_LITERAL_LOG_PROB = math.log(0.02)

# Model alphabet: the word boundary, a to z, one digit symbol, and four buckets for other letters.
_BITS, _ORDER = 5, 4
_BOUNDARY, _DIGIT, _OTHER_LETTERS = 0, 27, 28
_CONTEXT_LENGTH = _ORDER - 1
_NUM_CONTEXTS = 1 << _BITS * _CONTEXT_LENGTH
# Single-precision sums cannot distinguish path scores that are closer than this.
_ROUNDING_TOLERANCE = 1e-3

_LETTER_PATTERN = re.compile(r"[^\W\d_]")
_AMBIGUOUS_PATTERN = re.compile(
    rf"[{re.escape(''.join(HOMOGLYPHS))}]|(\w)\1|\w[{re.escape(SEPARATORS)}]\w"
)
_NON_PLAIN_LETTER_PATTERN = rf"[\PL{re.escape(''.join(HOMOGLYPHS))}]"
_SINGLE_CHAR_PATTERN = r"^[(\"']?\PM[.,;:!?)\"']*$"


class Deobfuscator:
    """Decodes text using `log_probability`, a table of log P(symbol | previous three symbols)."""

    def __init__(self, log_probability: np.ndarray):
        self.log_probability = log_probability

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, lowercased and with whitespace collapsed.

        The model context resets at word boundaries, so the lattice splits into independent spans
        at every space that is not a candidate for deletion. Each distinct span is decoded once.
        """
        words = split_words(pc.utf8_lower(texts))
        is_single = pc.match_substring_regex(words.vocabulary, _SINGLE_CHAR_PATTERN)
        is_single = is_single.to_numpy(zero_copy_only=False)[words.ids]
        is_start = np.ones(len(words.ids) + 1, bool)
        may_join = (is_single[1:] & is_single[:-1]) | (
            self._gain_of_joining(words) + _SPLIT_LOG_PROB > 0
        )
        is_start[1:-1] = ~may_join | (np.diff(words.owner) > 0)
        starts = np.flatnonzero(is_start)

        spans = _join_parts(
            words.vocabulary.take(words.ids), starts
        ).dictionary_encode()
        restored = self._restore_each(spans.dictionary).take(spans.indices)
        joined = _join_parts(
            restored, np.searchsorted(starts, lengths_to_offsets(words.counts))
        )
        return pc.if_else(texts.is_valid(), joined, None)

    def best_path(self, span: str) -> str:
        """Return the Viterbi decoding of a span. Spans without letters are returned unchanged."""
        if not (_AMBIGUOUS_PATTERN.search(span) and _LETTER_PATTERN.search(span)):
            return span
        log_probs = memoryview(self.log_probability)
        symbols = self._symbols
        # Maps each model context to its best score and the backpointer chain for that path.
        paths = {_BOUNDARY: (0.0, None)}
        for candidates in [*build_lattice(span), [(" ", 0.0)]]:
            next_paths = {}
            for candidate, channel_log_prob in candidates:
                symbol = symbols[candidate]
                for context, (score, backpointer) in paths.items():
                    if candidate:
                        ngram = context << _BITS | symbol
                        score += log_probs[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else _BOUNDARY
                    score += channel_log_prob
                    if context not in next_paths or score > next_paths[context][0]:
                        next_paths[context] = score, (candidate, backpointer)
            paths = next_paths
        decoded, backpointer = [], paths[_BOUNDARY][1][1]
        while backpointer:
            candidate, backpointer = backpointer
            decoded.append(candidate)
        return "".join(reversed(decoded))

    def _gain_of_joining(self, words: Words) -> np.ndarray:
        """Return the log probability gain from deleting each space between adjacent words."""
        text, offsets = _concat_with_padding(
            normalize_letters(words.vocabulary, digits=True)
        )
        symbols = to_symbols(text)
        steps = np.c_[:_CONTEXT_LENGTH]
        heads = symbols[offsets[:-1] + _CONTEXT_LENGTH + steps]
        tails = symbols[offsets[1:] - _CONTEXT_LENGTH + steps]

        left, right = words.ids[:-1], words.ids[1:]
        _, contexts = self._read(_BOUNDARY, tails)
        split_score = (
            self._read(contexts, [_BOUNDARY])[0][left]
            + self._read(_BOUNDARY, heads)[0][right]
        )
        return (
            self._read(contexts[left], [head[right] for head in heads])[0] - split_score
        )

    def _needs_search(self, spans: pa.Array) -> np.ndarray:
        """Return a mask that is False for spans guaranteed to decode to themselves.

        The lattice of a plain word branches only at doubled letters. No branch means one path; a
        single branch means two, which are compared here in one vectorized pass.
        """
        has_special_chars = pc.match_substring_regex(spans, _NON_PLAIN_LETTER_PATTERN)
        text, offsets = _concat_with_padding(pc.if_else(has_special_chars, "", spans))
        codes = _code_points(text)
        symbols = to_symbols(text)
        repeats = np.flatnonzero((codes == np.roll(codes, 1)) & (symbols != _BOUNDARY))
        windows = symbols[repeats + np.c_[-_CONTEXT_LENGTH:_ORDER]]
        _, contexts = self._read(_BOUNDARY, windows[:_CONTEXT_LENGTH])
        gain = (
            self._read(contexts, windows[_ORDER:])[0]
            - self._read(contexts, windows[_CONTEXT_LENGTH:])[0]
        )
        channel_log_prob = np.where(
            codes[repeats + 2] == codes[repeats], _STRETCHED_LOG_PROB, _DOUBLED_LOG_PROB
        )

        span_idx = np.searchsorted(offsets, repeats) - 1
        needs_search = np.bincount(span_idx, minlength=len(spans)) > 1
        needs_search[span_idx[gain + channel_log_prob > -_ROUNDING_TOLERANCE]] = True
        return needs_search | has_special_chars.to_numpy(zero_copy_only=False)

    def _read(
        self, contexts: np.ndarray | int, steps: Iterable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a symbol sequence's log probability given each context, and the final contexts."""
        log_prob = 0
        for symbols in steps:
            ngrams = contexts << _BITS | symbols
            log_prob = log_prob + self.log_probability[ngrams]
            contexts = (ngrams & _NUM_CONTEXTS - 1) * (symbols != _BOUNDARY)
        return log_prob, contexts

    def _restore_each(self, spans: pa.Array) -> pa.Array:
        """Decode each span. A trailing period or comma is unambiguous, so the search skips it."""
        last_char = pc.utf8_slice_codeunits(spans, -1)
        ends_in_punct = pc.is_in(last_char, pa.array([".", ","]))
        stripped = pc.if_else(
            ends_in_punct, pc.utf8_slice_codeunits(spans, 0, -1), spans
        )
        needs_search = pa.array(self._needs_search(stripped))
        decoded = self._restored.of_each(stripped.filter(needs_search), pa.string())
        restored = pc.replace_with_mask(stripped, needs_search, decoded)
        return pc.binary_join_element_wise(
            restored, pc.if_else(ends_in_punct, last_char, ""), ""
        )

    @cached_property
    def _restored(self) -> BoundedCache:
        return BoundedCache(self.best_path)

    @cached_property
    def _symbols(self) -> BoundedCache:
        return BoundedCache(
            lambda char: int(to_symbols(char)[0]) if char.isalnum() else _BOUNDARY
        )


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit a character 4-gram model on all texts, with Witten-Bell smoothing.

    The table has about a million entries regardless of corpus size. An empty corpus yields a
    uniform distribution.
    """
    ngram_counts = (
        map_partitions(
            _count_ngrams, docs.select(sanitize_utf8()), "gram long, count long"
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_NUM_CONTEXTS << _BITS)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["count"].to_numpy()
    counts = counts.reshape([1 << _BITS] * _ORDER)
    probs = 1 / (1 << _BITS)
    for backoff in reversed(range(_ORDER)):
        marginal = counts.sum(axis=tuple(range(backoff)))
        n_types = np.maximum(np.count_nonzero(marginal, axis=-1, keepdims=True), 1)
        probs = (marginal + n_types * probs) / (
            marginal.sum(axis=-1, keepdims=True) + n_types
        )
    # Treat consecutive boundaries as a single boundary.
    probs[(_BOUNDARY,) * _ORDER] = 1
    return Deobfuscator(np.log(probs).astype(np.float32).ravel())


def deobfuscate(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add `restored_text` to each row without a shuffle. Null and empty texts are preserved."""
    return docs.withColumn(
        "restored_text", map_column(deobfuscator, sanitize_utf8(), "string")
    )


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's (candidate, log probability) pairs. The candidate "" is a deletion."""
    padded = f"  {span}  "
    for i, char in enumerate(span):
        prev2, prev1, _, next1, next2 = padded[i : i + 5]
        candidates = [(char, _LITERAL_LOG_PROB if char in HOMOGLYPHS else 0.0)]
        if char in SEPARATORS and prev1 not in SEPARATORS and next1 not in SEPARATORS:
            if not (prev2.isalnum() or next2.isalnum()):
                candidates = [
                    (char, _NOT_SPACED_OUT_LOG_PROB),
                    ("", _SPACED_OUT_LOG_PROB),
                ]
            else:
                candidates.append(("", _SPLIT_LOG_PROB))
        elif char == (prev2 if prev1 in SEPARATORS else prev1):
            if char.isalpha() or char in HOMOGLYPHS:
                is_stretched = padded[i : i + 5].count(char) > 2
                candidates.append(
                    ("", _STRETCHED_LOG_PROB if is_stretched else _DOUBLED_LOG_PROB)
                )
        if letters := HOMOGLYPHS.get(char):
            candidates += [
                (letter, _SUBSTITUTED_LOG_PROB - math.log(len(letters)))
                for letter in letters
            ]
        yield candidates


def to_symbols(text: str) -> np.ndarray:
    """Map each character of lowercase, space-separated text to its model symbol."""
    codes = _code_points(text)
    return np.select(
        [codes == ord(" "), codes <= ord("9"), codes <= ord("z")],
        [_BOUNDARY, _DIGIT, codes - (ord("a") - 1)],
        _OTHER_LETTERS + (codes & 3),
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _concat_with_padding(words: pa.Array) -> tuple[str, np.ndarray]:
    """Concatenate words with context-length padding; return the text and the padding offsets."""
    pad = " " * _CONTEXT_LENGTH
    data, _ = utf8_bytes(pc.binary_join_element_wise(words.cast(pa.string()), pad, ""))
    return pad + data.tobytes().decode(), lengths_to_offsets(
        pc.utf8_length(words).to_numpy() + _CONTEXT_LENGTH
    )


def _count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS << _BITS, np.int64)
    for chunk in chunks:
        words = split_words(normalize_letters(chunk["text"], digits=True))
        symbols = to_symbols(
            " ".join([*words.vocabulary.to_numpy(zero_copy_only=False), ""])
        )
        ngrams, lagged, in_word = symbols, symbols, True
        for lag in range(1, _ORDER):
            lagged = np.roll(lagged, 1)
            in_word &= lagged != _BOUNDARY
            ngrams = ngrams | (lagged * in_word) << _BITS * lag
        lengths = pc.utf8_length(words.vocabulary).to_numpy() + 1
        np.add.at(counts, ngrams, np.repeat(np.bincount(words.ids), lengths))
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})


def _join_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts.cast(pa.string())), " "
    )
