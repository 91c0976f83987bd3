"""Content-defined partition keys that co-locate identical fixed-length text windows.

A window's anchor is the hash of a substring selected by content alone (a minimizer): among the first `choices`
offsets, the one whose next few bytes have the smallest hash. Adjacent windows usually select the same substring, so
they are shuffled as one text segment instead of one copy per window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillstream.llm import batches
from tillstream.llm.sketches import HASH_MULTIPLIER

STRETCHES_SCHEMA = "array<struct<anchor: long, start: int, windows: int>>"

# Windows per chunk; small enough to fit in the CPU cache, and for their offsets to fit in the low bits of a hash.
_STEP = 1 << 15
_OFFSET_MASK = np.uint64((1 << 32) - 1)
# Text with a short period has a single anchor throughout, so segments are split after about this many windows.
_LONG_STRETCH = 1024


def stretches(length: int, choices: int, texts: pa.Array) -> pa.Array:
    """Return each text's segments: runs of consecutive `length`-byte windows that share an anchor."""
    data, bounds = batches.to_byte_buffer(texts)
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    uint64_view = np.ndarray(len(data) + length, "<u8", padded, strides=(1,))
    anchor_length = length - choices + 1

    change_points, anchor_positions = _select_anchors(
        uint64_view, len(data), choices, min(anchor_length, 8)
    )
    start_limits = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    splits = np.sort(np.concatenate([change_points, bounds[:-1]]))
    splits = splits[batches.is_run_start(splits) & (splits < len(data))]
    text_ids = np.searchsorted(bounds, splits, "right") - 1
    has_full_window = splits < start_limits[text_ids]
    splits = splits[has_full_window]
    text_ids = text_ids[has_full_window]
    anchors = _hash_at(
        uint64_view,
        anchor_positions[np.searchsorted(change_points, splits, "right") - 1],
        anchor_length,
    )

    starts = splits - bounds[text_ids]
    is_new_anchor = batches.is_run_start(anchors) | batches.is_run_start(text_ids)
    # When an anchor repeats consecutively, its first occurrence gets its own segment so segment counts show the repeat.
    is_start = (
        is_new_anchor
        | np.roll(is_new_anchor, 1)
        | batches.is_run_start(starts // _LONG_STRETCH)
    )
    splits = splits[is_start]
    text_ids = text_ids[is_start]
    window_counts = (
        np.minimum(np.append(splits[1:], len(data)), start_limits[text_ids]) - splits
    )
    segments = batches.records(
        anchor=anchors[is_start],
        start=starts[is_start].astype("i4"),
        windows=window_counts.astype("i4"),
    )
    return batches.lists_from_group_indices(segments, text_ids, len(texts))


def _select_anchors(
    uint64_view: np.ndarray, size: int, choices: int, hashed_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the anchor position changes, and the position each one selects."""
    offsets = np.arange(_STEP + choices, dtype=np.uint64)
    multiplier = HASH_MULTIPLIER << np.uint64(64 - 8 * hashed_bytes)
    change_points = [np.empty(0, np.int64)]
    anchor_positions = [np.empty(0, np.int64)]
    for chunk_start in range(0, size, _STEP):
        min_hashes = (
            uint64_view[chunk_start : min(chunk_start + _STEP, size) + choices - 1]
            * multiplier
        )
        min_hashes &= ~_OFFSET_MASK
        min_hashes |= offsets[: len(min_hashes)]
        width = 1
        while width < choices:
            shift = min(width, choices - width)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            width = width + shift
        run_starts = np.flatnonzero(batches.is_run_start(min_hashes))
        change_points.append(chunk_start + run_starts)
        anchor_positions.append(
            chunk_start + (min_hashes[run_starts] & _OFFSET_MASK).astype(np.int64)
        )
    return np.concatenate(change_points), np.concatenate(anchor_positions)


def _hash_at(uint64_view: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes starting at each position."""
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, size, 8):
        hashes = (
            hashes
            ^ (
                uint64_view[positions + offset]
                << np.uint64(8 * max(offset + 8 - size, 0))
            )
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
