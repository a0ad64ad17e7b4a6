"""SentencePiece encoding (using streaming Viterbi search) and decoding.

The search tracks the best final piece at each boundary in a window no longer than the longest
piece. Once all of their backpointer paths converge on one boundary, later characters cannot change
the segmentation before it, so those pieces are emitted and dropped from the buffer.

A unigram model scores a path as the sum of its piece scores. BPE scores are merge priorities, so
their sum is meaningless. However, a sequence of pieces is the BPE encoding if and only if every
adjacent pair encodes to itself, so a BPE transition scores zero for such a pair and -inf
otherwise. For both model types, the ids match SentencePiece's own output.
"""

import math
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.chunks import (
    BoundedCache,
    lengths_to_offsets,
    map_column,
    to_struct_array,
)
from tillwatch.llm.documents import sanitize_utf8, with_struct_fields
from tillwatch.llm.words import from_utf8_bytes, utf8_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, its surface form for an unknown piece, and the penalty for
# an unknown character relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
# Maximum number of cached piece-to-piece transition scores (about 50 MB).
_MAX_STEPS = 1_000_000


def load_model(path: str | None = None) -> SentencePieceProcessor:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    Only its vocabulary, scores and text normalisation are used. It is serialised with the tasks,
    so executors do not need the file. User-defined symbols are treated as ordinary pieces.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


def encode(docs: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """Add `token_ids` for each full text. Rows are encoded independently, without a shuffle.

    Null text returns null and empty text returns an empty array. Out-of-vocabulary characters use
    byte fallback if the model supports it; otherwise consecutive ones collapse into one unknown id.
    Ties are broken in favour of the path with the longer final piece.
    """
    return docs.withColumn(
        "token_ids", map_column(Encoder(model), sanitize_utf8(), "array<int>")
    )


def encode_verified(docs: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """Encode like `encode` and add `round_trip`, which is true if the ids decode to the input."""
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        return to_struct_array(
            token_ids=ids, round_trip=pc.equal(decoder(ids), texts).fill_null(True)
        )

    results = map_column(
        encode_and_verify, sanitize_utf8(), "token_ids array<int>, round_trip boolean"
    )
    return with_struct_fields(docs, results)


def decode_token_ids(token_ids: Column | str, model: SentencePieceProcessor) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control ids are skipped, null or unknown ids decode to " ⁇ ", and invalid UTF-8 bytes decode
    to U+FFFD. As in SentencePiece, a "▁" in the original text decodes to a space.
    """
    ids = col(token_ids) if isinstance(token_ids, str) else token_ids
    return map_column(Decoder(model), ids, "string")


class StreamingViterbi:
    """Finds the best segmentation of a character stream, emitting pieces once they are final."""

    def __init__(
        self, scores: dict[str, float], by_merges: bool, cache_size: int = _MAX_STEPS
    ):
        self._scores, self._by_merges = scores, by_merges
        self._max_steps, self._known_steps = cache_size, 0
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {piece[:end] for piece in scores for end in range(len(piece))}
        self._moves = BoundedCache(self._move)
        self._candidates = BoundedCache(
            lambda piece: (piece, -len(piece), BoundedCache(partial(self._step, piece)))
        )

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path. An out-of-vocabulary character is its own piece."""
        transitions = self._moves
        by_merges = self._by_merges
        neg_inf = -math.inf
        window = ""
        backpointers = [""]
        path_scores = [0.0]
        next_check = self._longest
        for character in characters:
            window, candidates = transitions[window + character]
            best_piece, best_score = character, neg_inf
            for piece, start, transition_scores in candidates:
                score = path_scores[start] + transition_scores[backpointers[start]]
                if score > best_score:
                    best_piece, best_score = piece, score
                    if by_merges:
                        break
            backpointers.append(best_piece)
            path_scores.append(best_score)
            if len(backpointers) > next_check:
                convergence_point = _find_convergence_point(backpointers, len(window))
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[:convergence_point]
                # Check less often while the paths have not converged, to keep the runtime linear.
                next_check = max(self._longest, 2 * len(backpointers) - self._longest)
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _move(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that can extend to a piece, and the pieces that end `text`."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            self._candidates[s] for s in suffixes if s in self._scores or len(s) == 1
        ]
        return next(s for s in suffixes if s in self._prefixes), candidates

    def _step(self, piece: str, prev_piece: str) -> float:
        if self._known_steps == self._max_steps:
            for *_, transition_scores in self._candidates.values():
                transition_scores.clear()
            self._known_steps = 0
        self._known_steps += 1
        if not self._by_merges:
            return self._scores.get(piece, self._unknown_score)
        expected = [prev_piece, piece] if prev_piece else [piece]
        return 0.0 if self._merged(prev_piece + piece) == expected else -math.inf

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        get_score = self._scores.get
        neg_inf = -math.inf
        pair_scores = [
            *(get_score(a + b, neg_inf) for a, b in pairwise(symbols)),
            neg_inf,
        ]
        while (best_score := max(pair_scores)) > neg_inf:
            i = pair_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], neg_inf)
            if i + 1 < len(symbols):
                pair_scores[i] = get_score(symbols[i] + symbols[i + 1], neg_inf)
        return symbols


def _find_convergence_point(backpointers: list[str], window_size: int) -> int:
    """Return the latest boundary shared by the paths to all positions where a piece can start."""
    heads = set(range(len(backpointers) - 1 - window_size, len(backpointers)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(backpointers[latest]))
    return heads.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(backpointers[boundary])
    return path[::-1]


class Encoder:
    """Encodes chunks of texts to token ids.

    All paths converge between two characters that are never adjacent within a piece. Segments
    split at these boundaries are independent, so each distinct segment is searched only once.
    """

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        self._ids = {
            _piece_text(model, i): i
            for i in range(len(model))
            if _is_text_piece(model, i)
        }
        self._byte_ids = {
            _piece_byte_value(model, i): i
            for i in range(len(model))
            if model.is_byte(i)
        }
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left, right in {pair for piece in self._ids for pair in pairwise(piece)}:
            self._may_cut[left.encode()[-1], right.encode()[0]] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = (self._model.normalize(text or "") for text in texts.to_pylist())
        data, text_offsets = utf8_bytes(
            pa.array([text.replace(_SPACE, " ") for text in normalised])
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = from_utf8_bytes(data, boundaries).dictionary_encode()
        ids_by_segment = self._searched.of_each(
            segments.dictionary, pa.list_(pa.int32())
        )
        encoded = ids_by_segment.take(segments.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        if not self._byte_ids:
            keep_mask = (ids != self._model.unk_id()) | (np.diff(ids, prepend=-1) != 0)
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    @cached_property
    def search(self) -> StreamingViterbi:
        """The Viterbi search over this model's vocabulary, built lazily on first use in a task."""
        scores = {piece: self._model.get_score(i) for piece, i in self._ids.items()}
        return StreamingViterbi(scores, by_merges=not _is_unigram(self._model))

    @cached_property
    def _searched(self) -> BoundedCache:
        return BoundedCache(lambda segment: tuple(self._stretch_ids(segment)))

    def _stretch_ids(self, segment: str) -> Iterator[int]:
        for piece in self.search.pieces(segment):
            if piece in self._ids or not self._byte_ids:
                yield self._ids[piece] if piece in self._ids else self._model.unk_id()
            else:
                yield from map(self._byte_ids.get, piece.encode())


class Decoder:
    """Decodes chunks of token id lists to text."""

    def __init__(self, model: SentencePieceProcessor):
        self._surfaces = [_piece_surface_bytes(model, i) for i in range(len(model))]
        self._unknown = model.unk_id()
        self._adds_space = model.normalize("a").startswith(_SPACE)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        surfaces = pa.ListArray.from_arrays(offsets, pa.array(self._surfaces).take(ids))
        texts = [
            text.decode(errors="replace")
            for text in pc.binary_join(surfaces, b"").to_pylist()
        ]
        if self._adds_space:
            texts = [text.removeprefix(" ") for text in texts]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _piece_surface_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_byte(piece_id):
        return bytes([_piece_byte_value(model, piece_id)])
    if model.is_control(piece_id):
        return b""
    if model.is_unknown(piece_id):
        return _UNKNOWN_TEXT.encode()
    return _piece_text(model, piece_id).encode()


def _piece_text(model: SentencePieceProcessor, piece_id: int) -> str:
    return model.id_to_piece(piece_id).replace(_SPACE, " ")


def _piece_byte_value(model: SentencePieceProcessor, piece_id: int) -> int:
    return int(model.id_to_piece(piece_id).strip("<>"), 16)


def _is_text_piece(model: SentencePieceProcessor, piece_id: int) -> bool:
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    return not any(is_special(piece_id) for is_special in special_checks)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Probe n-best encoding, which is unigram-only, as the library does not expose model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
