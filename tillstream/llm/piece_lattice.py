"""Vectorized forward-backward computation over all segmentations of words into vocabulary pieces."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_ROOT = 0
# Forward sums cannot underflow within this many bytes, provided every single byte has probability >= 1e-18.
_RESCALE_BYTES = 16


class _ForwardStep(NamedTuple):
    """Forward-pass state after consuming one byte of each active word, with one column per language.

    The forward `sums` are in units of `exp(log_units)`. Each piece ending here adds `mass` to the sum for its `word`.
    """

    sums: np.ndarray
    log_units: np.ndarray
    word: np.ndarray
    piece: np.ndarray
    mass: np.ndarray


class _Trie(NamedTuple):
    """Double-array trie: `node` transitions to `base[node] + byte` if that entry's `parent` is `node`."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> _Trie:
        next_bytes = defaultdict(set)
        for piece in pieces:
            for end, byte in enumerate(piece):
                next_bytes[piece[:end]].add(byte)
        # Pad both ends with 256 nodes so that no transition goes out of bounds.
        size = (
            sum(
                max(child_bytes) - min(child_bytes) + 1
                for child_bytes in next_bytes.values()
            )
            + 2 * 256
        )
        trie = cls(
            np.zeros(size, np.int32),
            np.full(size, -1, np.int32),
            np.full(size, -1, np.int32),
        )
        node_ids, next_free = {b"": _ROOT}, 256
        for prefix, child_bytes in next_bytes.items():
            trie.base[node_ids[prefix]] = base = next_free - min(child_bytes)
            for byte in child_bytes:
                node_ids[prefix + bytes([byte])], trie.parent[base + byte] = (
                    base + byte,
                    node_ids[prefix],
                )
            next_free = base + max(child_bytes) + 1
        trie.piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        return trie


class PieceLattice:
    """Segmentation lattice backed by a trie of byte strings. Every byte is a piece, so any word can be segmented.

    Words are passed as a byte buffer and bounds. `probabilities` has one row per language and one column per piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        self._trie = _Trie.of(self.pieces)
        self._lengths = np.array([len(piece) for piece in self.pieces])

    def log_likelihoods(
        self, data: np.ndarray, bounds: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood for each language and word, marginalized over all segmentations."""
        longest_first = np.argsort(-np.diff(bounds))
        sums = np.ones((len(longest_first), len(probabilities)))
        log_scales = 0
        for step in self._forward(data, bounds, longest_first, probabilities):
            sums[: len(step.sums)], log_scales = step.sums, step.log_units
        return (np.log(sums) + log_scales)[np.argsort(longest_first)].T

    def expected_counts(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        word_counts: np.ndarray,
        probabilities: np.ndarray,
    ) -> np.ndarray:
        """Return the expected count of each piece for one language, weighting words by `word_counts`."""
        longest_first = np.argsort(-np.diff(bounds))
        steps = list(
            self._forward(data, bounds, longest_first, probabilities[np.newaxis])
        )
        # Expected number of pieces ending at each position of each word; a word of n bytes has n + 1 positions.
        word_offsets = bounds + np.arange(len(bounds))
        boundary_counts = np.zeros(word_offsets[-1])
        boundary_counts[word_offsets[1:] - 1] = word_counts
        piece_counts = np.zeros(len(self.pieces))
        for offset, step in reversed(list(enumerate(steps, 1))):
            end = word_offsets[longest_first[step.word]] + offset
            edge_counts = (
                boundary_counts[end] * step.mass[:, 0] / step.sums[step.word, 0]
            )
            np.add.at(piece_counts, step.piece, edge_counts)
            boundary_counts[end - self._lengths[step.piece]] += edge_counts
        return piece_counts

    def _forward(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        longest_first: np.ndarray,
        probabilities: np.ndarray,
    ) -> Iterator[_ForwardStep]:
        """Run the forward algorithm. Words are indexed by their position in `longest_first`.

        The sums before each byte are stored in one table; each partial match tracks its starting row in `origin`.
        """
        trie = self._trie
        piece_probs = np.ascontiguousarray(probabilities.T)
        starts = bounds[longest_first]
        lengths = np.diff(bounds)[longest_first]
        history = np.empty((lengths.sum(), len(probabilities)))
        n_filled = 0
        sums = np.ones((len(lengths), len(probabilities)))
        log_scales = np.zeros_like(sums)
        word, node, origin = np.empty((3, 0), int)
        for offset, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            history[n_filled : n_filled + n_active] = sums[:n_active]
            word = np.concatenate([word, np.arange(n_active)])
            origin = np.concatenate([origin, np.arange(n_filled, n_filled + n_active)])
            parent = np.concatenate([node, np.full(n_active, _ROOT)])
            node = trie.base.take(parent) + data[starts[:n_active] + offset].astype(
                int
            ).take(word, mode="clip")
            valid = np.flatnonzero(
                (trie.parent.take(node) == parent) & (word < n_active)
            )
            word = word.take(valid)
            node = node.take(valid)
            origin = origin.take(valid)
            n_filled = n_filled + n_active
            if offset and offset % _RESCALE_BYTES == 0:
                history[origin] /= sums[word]
                log_scales[:n_active] += np.log(sums[:n_active])

            piece = trie.piece.take(node)
            matches = np.flatnonzero(piece >= 0)
            matched_word, piece = word.take(matches), piece.take(matches)
            mass = history.take(origin.take(matches), axis=0)
            mass *= piece_probs.take(piece, axis=0)
            sums = np.array(
                [
                    np.bincount(matched_word, language_mass, n_active)
                    for language_mass in mass.T
                ]
            ).T
            yield _ForwardStep(sums, log_scales, matched_word, piece, mass)
