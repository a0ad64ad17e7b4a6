"""Min-max signatures and exact Jaccard comparison for the word shingles of a chunk of texts.

Min-max hashing (Ji et al., "Min-max hash for Jaccard similarity", 2013) keeps the minimum and the
maximum of each permutation. Each matches between two sets with probability equal to their Jaccard
similarity, so a signature needs half as many permutations and gives slightly lower variance.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.chunks import lengths_to_offsets, to_struct_array
from tillwatch.llm.words import (
    Words,
    is_first_occurrence,
    mix64,
    pair_ids,
    split_words,
    window_hashes,
    window_ids,
)

_SLICE_COLUMNS = 4096


@dataclass(frozen=True)
class Sketcher:
    """Builds banded LSH signatures of `bands * rows` values from half as many permutations.

    A text's shingle set is its distinct n-grams of `shingle_words` words, with A-Z lowercased. A
    shorter text has a single shingle, and a text without words has none.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 6

    def __post_init__(self):
        if self.bands % 2:
            raise ValueError("Half of the bands hold minima and half maxima.")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the 64-bit hashes of each text's distinct shingles."""
        words, starts, _ = self._shingles(texts)
        hashes = window_hashes(words.hashes(), list(range(self.shingle_words)))[starts]
        offsets = lengths_to_offsets(
            np.bincount(words.owner[starts], minlength=len(texts))
        )
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    def signatures(self, shingle_sets: pa.ListArray) -> np.ndarray:
        """Return the signature matrix: one column per non-empty set, minima followed by maxima."""
        hashes = shingle_sets.values.to_numpy().astype(np.uint32)
        starts = np.unique(shingle_sets.offsets.to_numpy())[:-1]
        num_perm = self.bands * self.rows // 2
        seeds = mix64(np.arange(1, 2 * num_perm + 1, dtype=np.uint64)).astype(np.uint32)
        matrix = np.empty((2 * num_perm, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for i, (multiplier, increment) in enumerate(seeds.reshape(num_perm, 2)):
            np.multiply(hashes, multiplier | 1, out=permuted)
            permuted += increment
            matrix[i] = np.minimum.reduceat(permuted, starts)
            matrix[num_perm + i] = np.maximum.reduceat(permuted, starts)
        return matrix

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set `size` and `buckets`: one per band, or none if empty."""
        shingle_sets = self.shingle_hashes(texts)
        sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
        signatures = self.signatures(shingle_sets)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in range(self.rows):
            buckets = mix64(buckets ^ signatures[row :: self.rows])
        offsets = lengths_to_offsets(self.bands * (sizes > 0))
        bucket_lists = pa.ListArray.from_arrays(
            offsets, buckets.T.ravel().view(np.int64)
        )
        return to_struct_array(size=sizes, buckets=bucket_lists)

    def spanning_forest(
        self, texts: pa.Array, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of the exact Jaccard similarity graph, as text index pairs."""
        words, starts, ids = self._shingles(texts)
        text_idx = words.owner[starts]
        is_shared = np.bincount(ids)[ids] > 1
        sizes = np.bincount(text_idx, minlength=len(texts))
        max_overlap = np.bincount(text_idx[is_shared], minlength=len(texts))
        can_match = (sizes > 0) & (
            max_overlap * threshold.denominator >= sizes * threshold.numerator
        )
        mask = is_shared & can_match[text_idx]
        overlap = _pairwise_intersection_sizes(text_idx[mask], ids[mask])
        sizes = sizes[can_match]
        union = sizes[:, None] + sizes - overlap
        roots = _label_components(
            overlap * threshold.denominator >= union * threshold.numerator
        )
        candidate_idx = np.flatnonzero(can_match)
        is_non_root = roots != np.arange(len(roots))
        return candidate_idx[is_non_root], candidate_idx[roots[is_non_root]]

    def _shingles(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the words, plus the first offset and exact id of each text's distinct shingles."""
        words = _pad_short_texts(split_words(pc.ascii_lower(texts)), self.shingle_words)
        starts = words.window_starts(self.shingle_words)
        ids = window_ids(words.ids, self.shingle_words)[starts]
        is_first = is_first_occurrence(pair_ids(words.owner[starts], ids))
        return words, starts[is_first], ids[is_first]


def _pairwise_intersection_sizes(
    set_ids: np.ndarray, element_ids: np.ndarray
) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying slices of the incidence matrix."""
    sets, rows = np.unique(set_ids, return_inverse=True)
    elements, columns = np.unique(element_ids, return_inverse=True)
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(elements), _SLICE_COLUMNS):
        in_slice = (columns >= start) & (columns < start + _SLICE_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_SLICE_COLUMNS, len(elements) - start)), np.float32
        )
        incidence[rows[in_slice], columns[in_slice] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(roots)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _pad_short_texts(words: Words, width: int) -> Words:
    """Pad texts of 1 to `width` - 1 words with the empty string, which is never a real word."""
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    if not pad_counts.any():
        return words
    pad_positions = np.repeat(lengths_to_offsets(words.counts)[1:], pad_counts)
    counts = words.counts + pad_counts
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)]),
        np.insert(words.ids, pad_positions, len(words.vocabulary)),
        np.repeat(np.arange(len(counts)), counts),
        counts,
    )
