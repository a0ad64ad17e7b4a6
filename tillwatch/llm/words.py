"""Vectorized tokenization, n-grams and hashing for a chunk of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.chunks import lengths_to_offsets

# SplitMix64 finalizer multipliers and the 64-bit golden ratio constant.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from multiple texts, flattened into one sequence.

    Word i is `vocabulary[ids[i]]` and belongs to text `owner[i]`; text t has `counts[t]` words.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.ids
        ]

    def positions(self) -> np.ndarray:
        """Return the 0-based position of each word within its text."""
        return np.arange(len(self.ids)) - lengths_to_offsets(self.counts)[self.owner]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of `width`-word windows that do not cross a text boundary."""
        end_text_indices = self.owner[width - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.bincount(self.owner, values, len(self.counts)).astype(np.int64)


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)


def normalize_letters(texts: pa.Array, *, digits: bool) -> pa.Array:
    """Lowercase texts and replace all but letters, marks and (if `digits`) digits with spaces."""
    allowed_classes = r"\pL\pM\pN" if digits else r"\pL\pM"
    lowercased = pc.utf8_lower(texts.fill_null(""))
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(lowercased, rf"[^\x00-\x7F{allowed_classes}]+", " ")
    )
    # Use a lookup table for ASCII, where punctuation is too frequent to afford a regex match each.
    is_allowed = str.isalnum if digits else str.isalpha
    lookup_table = bytes(
        byte if byte > 127 or is_allowed(chr(byte)) else 32 for byte in range(256)
    )
    return from_utf8_bytes(data.tobytes().translate(lookup_table), offsets)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 `data` delimited by `offsets`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit ids as 0-based ids, in order of first occurrence."""
    pairs = pa.array(first.astype(np.int64) << 32 | second)
    return pairs.dictionary_encode().indices.to_numpy()


def is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask of each id's first occurrence. Ids must be assigned in first-seen order."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Return an id for each sliding window of `width` ids. Unlike hashes, these cannot collide."""
    span = 1
    while span < width:
        step = min(span, width - span)
        ids = pair_ids(ids[:-step], ids[step:])
        span = span + step
    return ids


def window_hashes(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Combine the word hashes at the given ascending `offsets` from each start position."""
    combined = np.zeros(max(len(hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        combined *= _GOLDEN_RATIO_64
        combined ^= hashes[offset : offset + len(combined)]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so every output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * _MIX_FIRST
    values = (values ^ values >> np.uint64(27)) * _MIX_SECOND
    return values ^ values >> np.uint64(31)
