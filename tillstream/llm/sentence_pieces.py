"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore sorts a batch's distinct
normalized words, which is equivalent to a depth-first traversal of their trie, and computes the forward table
only past the prefix that a word shares with the previous one.

In a unigram model, the best path maximizes the sum of piece scores. BPE scores are merge priorities, so their
sum is meaningless. Instead, a BPE step scores zero if applying the merges to its piece and the previous piece
reproduces exactly those two, and is invalid otherwise. Exactly one path is valid, and it is the BPE encoding.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tillstream.llm import batches
from tillstream.llm.vocabularies import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_BOUNDARY_MARKER,
    WordEncoder,
    get_normal_pieces,
    read_tokenizer,
)

# These match SentencePiece: the unknown token's penalty relative to the lowest piece score, and its decoded text.
_UNKNOWN_TOKEN_PENALTY = 10.0
_UNKNOWN_TOKEN_TEXT = " ⁇ "

_BATCH_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 1 << 18

# Viterbi state for a prefix: (best score, last piece on the best path, longest suffix that is a prefix of a piece).
Forward = tuple[float, str, str]


def encode(text: Column | str, model_path: str | None = None) -> Column:
    """Encode text to token ids with a unigram or BPE model. Null stays null; empty text yields an empty array.

    Out-of-vocabulary characters use byte fallback, or the unknown id if the model has no byte pieces.
    Models whose pieces span words are rejected, and user-defined symbols are treated as ordinary pieces. Ties
    between unigram paths go to the longer last piece. Each value is encoded independently.
    """
    proto = _read_encodable_model(model_path)
    return batches.batch_udf(lambda: _Encoder(proto), "array<int>", _BATCH_BYTES)(text)


def encode_checked(text: Column | str, model_path: str | None = None) -> Column:
    """Return a struct of the `ids` from `encode` and `round_trip`, which is true if `decode` restores the text."""
    proto = _read_encodable_model(model_path)

    def make_batch_fn() -> batches.BatchFunction:
        return partial(_encode_with_round_trip, _Encoder(proto), _make_decoder(proto))

    return batches.batch_udf(
        make_batch_fn, "ids array<int>, round_trip boolean", _BATCH_BYTES
    )(text)


def decode(ids: Column | str, model_path: str | None = None) -> Column:
    """Decode token ids to normalized text, in which word boundary markers become spaces. Null stays null.

    Control ids are skipped, null or out-of-vocabulary ids decode to the unknown token's text, and invalid UTF-8
    bytes become replacement characters.
    """
    return batches.batch_udf(
        partial(_make_decoder, read_tokenizer(model_path, SENTENCEPIECE_MODEL_FILE)),
        "string",
    )(ids)


class _Encoder:
    """Per-task encoder for batches of texts."""

    def __init__(self, proto: bytes):
        self._model = model = _load(proto)
        self._ids = get_normal_pieces(model)
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_TOKEN_PENALTY
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        prefixes = {piece[:end] for piece in self._ids for end in range(len(piece) + 1)}
        self._long_pieces_ending = {
            text: [
                text[start:]
                for start in range(len(text) - 1)
                if text[start:] in self._ids
            ]
            for text in prefixes
        }
        self._best_step = (
            self._likeliest_step if _is_unigram(model) else self._only_possible_step
        )
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._by_word = WordEncoder(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [self._model.normalize(text or "") for text in texts.to_pylist()],
            pa.string(),
        )
        data, bounds = batches.to_byte_buffer(normalized)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        # Split at the start of each text and each run of markers, since a piece may contain several markers.
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = (
            is_word_start[bounds]
        ) = True
        word_bounds = np.flatnonzero(is_word_start)
        ids = self._by_word(
            batches.from_byte_buffer(data, word_bounds),
            np.searchsorted(word_bounds, bounds),
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        pieces_by_suffix = self._long_pieces_ending
        best_step = self._best_step
        table: list[Forward] = [(0.0, "", "")]
        ids, bounds = [], [0]
        for previous, word in pairwise(["", *words.take(order).to_numpy(False)]):
            prefix_len = _common_prefix_length(previous, word)
            del table[prefix_len + 1 :]
            for character in word[prefix_len:]:
                suffix = table[-1][2] + character
                while suffix not in pieces_by_suffix:
                    suffix = suffix[1:]
                table.append(best_step(table, suffix, character))
            ids += self._path(table)
            bounds.append(len(ids))
        return batches.lists_from_bounds(
            np.array(ids, np.int32), np.array(bounds)
        ).take(pc.sort_indices(order))

    def _likeliest_step(
        self, table: list[Forward], suffix: str, character: str
    ) -> Forward:
        def score_path(piece: str) -> float:
            return table[-len(piece)][0] + self._scores.get(piece, self._unknown_score)

        best_piece = max([*self._long_pieces_ending[suffix], character], key=score_path)
        return score_path(best_piece), best_piece, suffix

    def _only_possible_step(
        self, table: list[Forward], suffix: str, character: str
    ) -> Forward:
        for piece in self._long_pieces_ending[suffix]:
            if self._stay_apart(table[-len(piece)][1], piece):
                return 0.0, piece, suffix
        return 0.0, character, suffix

    def _survive_merging(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE encodes `prev_piece + piece` as those same pieces. `prev_piece` is empty at word start."""
        parts = list(prev_piece + piece)
        get_priority = self._scores.get
        priorities = [
            get_priority(left + right, -inf) for left, right in pairwise(parts)
        ]
        while priorities and (max_priority := max(priorities)) > -inf:
            idx = priorities.index(max_priority)
            parts[idx] += parts.pop(idx + 1)
            del priorities[idx]
            if idx:
                priorities[idx - 1] = get_priority(parts[idx - 1] + parts[idx], -inf)
            if idx < len(priorities):
                priorities[idx] = get_priority(parts[idx] + parts[idx + 1], -inf)
        return parts == ([prev_piece, piece] if prev_piece else [piece])

    def _path(self, table: list[Forward]) -> list[int]:
        """Backtrack from the end of the table and return the token ids on the best path."""
        ids, end = [], len(table) - 1
        while end:
            piece = table[end][1]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids[0] != self._model.unk_id():
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids[::-1]


def _common_prefix_length(first: str, second: str) -> int:
    length, limit = 0, min(len(first), len(second))
    while length < limit and first[length] == second[length]:
        length += 1
    return length


def _load(proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


def _read_encodable_model(model_path: str | None) -> bytes:
    proto = read_tokenizer(model_path, SENTENCEPIECE_MODEL_FILE)
    if any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        for piece in get_normal_pieces(_load(proto))
    ):
        raise ValueError("the model has pieces that span words")
    return proto


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_byte(piece_id):
        return bytes([int(model.id_to_piece(piece_id).strip("<>"), 16)])
    if model.is_control(piece_id):
        return b""
    return (
        _UNKNOWN_TOKEN_TEXT
        if model.is_unknown(piece_id)
        else model.id_to_piece(piece_id)
    ).encode()


def _encode_with_round_trip(
    encoder: _Encoder, decoder: batches.BatchFunction, texts: pa.Array
) -> pa.Array:
    ids = encoder(texts)
    return batches.records(
        ids=ids, round_trip=pc.equal(decoder(ids), texts).fill_null(True)
    )


def _make_decoder(proto: bytes) -> batches.BatchFunction:
    model = _load(proto)
    piece_bytes = pa.array(
        [_piece_bytes(model, piece_id) for piece_id in range(model.vocab_size())]
    )
    prefix = (
        WORD_BOUNDARY_MARKER
        if model.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        else ""
    )
    return partial(_decode, piece_bytes, model.unk_id(), prefix)


def _decode(
    spellings: pa.Array, unknown: int, prefix: str, ids: pa.ListArray
) -> pa.Array:
    flat_ids = ids.flatten().fill_null(unknown).to_numpy()
    pieces = spellings.take(
        np.where((flat_ids >= 0) & (flat_ids < len(spellings)), flat_ids, unknown)
    )
    bounds = batches.sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
    joined = pc.binary_join(batches.lists_from_bounds(pieces, bounds), b"").to_pylist()
    texts = [
        text.decode(errors="replace")
        .removeprefix(prefix)
        .replace(WORD_BOUNDARY_MARKER, " ")
        for text in joined
    ]
    return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(False))
