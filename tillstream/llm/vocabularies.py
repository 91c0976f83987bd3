"""Public tokenizer file loading, and cached word-level encoding so that a task encodes each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillstream.llm.batches import lists_from_bounds

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"

# The symbol SentencePiece uses for a space.
WORD_BOUNDARY_MARKER = "▁"

MEMORY_BYTES = 48 << 20


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, falling back to `default_name` in the TOKENIZER_DIR directory.

    The contents are sent to tasks, so the file need not exist on the executors.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR} to the folder that has {default_name}"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()


def get_normal_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Return a piece-to-id mapping, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    )
    return {model.id_to_piece(piece_id): piece_id for piece_id in normal_ids}


class WordEncoder:
    """Encodes texts word by word, caching each word's token ids until the cache exceeds `MEMORY_BYTES`."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._forget()

    def __call__(self, words: pa.Array, bounds: np.ndarray) -> pa.ListArray:
        """Return the token ids for each group of `words` delimited by `bounds`."""
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return lists_from_bounds(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[bounds]
        )

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids, encoding and caching any misses.

        The hash table is built on `distinct_words`, which is much smaller than the cache.
        """
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[hits]] = hits
        uncached_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        return self._ids.take(cache_idx)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
