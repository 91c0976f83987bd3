"""DC3 suffix array of one text block, using the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np

from tillstream.llm import batches

_COMPARED_BYTES = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of `symbols` in sorted order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, [0, 0, 0]], dtype=np.int64)
    base = max(int(text.max()), size) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at the sampled positions. If any are equal, recurse on the string of their ranks.
    # A padding triple terminates the first half of that string if no other triple there extends into the padding.
    mod1_positions = np.arange(1, size + 1, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, size, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    is_new_triple = batches.is_run_start(triples[order])
    if not is_new_triple.all():
        triple_ranks = np.empty_like(sample)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = suffix_array(triple_ranks)
    rank = np.zeros(size + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    order = order[mod1_positions[-1] // size :]
    sample = sample[order]
    is_mod1 = order < len(mod1_positions)

    # Merge in the non-sample suffixes. Advancing any two positions by one or two symbols reaches ranked sample positions.
    one_symbol_keys = text[:size] * base + rank[1:-2]
    two_symbol_keys = pairs[:size] * base + rank[2:-1]
    mod0_positions = 3 * np.argsort(one_symbol_keys[::3])
    merge_indices = np.arange(len(mod0_positions)) + np.searchsorted(
        one_symbol_keys[sample[is_mod1]], one_symbol_keys[mod0_positions]
    )
    merge_indices += np.searchsorted(
        two_symbol_keys[sample[~is_mod1]], two_symbol_keys[mod0_positions]
    )
    merged = np.full(size, -1)
    merged[merge_indices] = mod0_positions
    merged[merged < 0] = sample
    return merged


def find_repeated_starts(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the start positions whose `length`-byte window also occurs at another start position.

    Suffixes that share such a prefix are adjacent in the suffix array, so only adjacent entries are compared.
    """
    suffixes = suffix_array(data.astype(np.int64) + 1)
    starts = suffixes[is_start[suffixes]]
    prefixes = np.lib.stride_tricks.sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    chunk_size = _COMPARED_BYTES // length + 1
    for offset in range(0, len(starts), chunk_size):
        positions = starts[offset : offset + chunk_size + 1]
        windows = prefixes[positions]
        equals_next = (windows[1:] == windows[:-1]).all(axis=1)
        is_repeated[positions[1:][equals_next]] = is_repeated[
            positions[:-1][equals_next]
        ] = True
    return is_repeated
