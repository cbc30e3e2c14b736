"""Merge two sorted arrays of token end offsets using Merge Path (Odeh et al., 2012).

The merge is a monotonic path through the grid of A and B tokens, with one step per end offset. A
binary search along a diagonal finds its intersection with the path without running the merge.
Evenly spaced diagonals partition the path into segments of equal work, regardless of text length,
and the merge is vectorised across all segments.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEPS_PER_SEGMENT = 128


class Alignment(NamedTuple):
    """The A and B token indices of each link, and the exclusive end indices of each group."""

    link_a: np.ndarray
    link_b: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray


def align(
    a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS_PER_SEGMENT
) -> Alignment:
    """Align two tokenisations of the same bytes by their end offsets. Tokens must be non-empty."""
    total_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, total_steps, steps)
    a_starts = find_diagonal_splits(a_ends, b_ends, diagonals)
    segments = _merge_segments(a_ends, b_ends, a_starts, diagonals - a_starts, steps)

    # Concatenating the segments handles groups that span them: a group left open in one segment
    # continues to the first group boundary in a later one.
    a_indices, overlaps, is_boundary = (
        per_step.T.ravel()[:total_steps] for per_step in segments
    )
    link_steps = np.flatnonzero(overlaps)
    boundary_steps = np.flatnonzero(is_boundary)
    link_a = a_indices.take(link_steps)
    last_a = a_indices.take(boundary_steps)
    return Alignment(
        link_a, link_steps - link_a, last_a + 1, boundary_steps - last_a + 1
    )


def find_diagonal_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count A's offsets among the first d merged. Ties take from A first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (is_active := low < high).any():
        mid = (low + high) // 2
        b_end = b_ends.take(diagonals - mid - 1, mode="clip")
        search_right = is_active & (a_ends.take(mid, mode="clip") <= b_end)
        low = np.where(search_right, mid + 1, low)
        high = np.where(search_right, high, mid)
    return low


def _merge_segments(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_idx: np.ndarray,
    b_idx: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge all segments in lockstep, returning three arrays of shape (steps, segments).

    They hold the current A token's index, whether it overlaps the current B token, and whether the
    two end at the same offset.
    """
    sentinel = np.iinfo(np.int64).max
    a_bounds, b_bounds = (
        np.concatenate([[0], ends, [sentinel]]) for ends in (a_ends, b_ends)
    )
    a_indices = np.empty((steps, len(a_idx)), np.int32)
    overlaps, is_boundary = np.empty((2, steps, len(a_idx)), bool)
    offset = np.maximum(a_bounds[a_idx], b_bounds[b_idx])
    for step in range(steps):
        a_end = a_bounds[1:].take(a_idx, mode="clip")
        b_end = b_bounds[1:].take(b_idx, mode="clip")
        min_end = np.minimum(a_end, b_end)
        advance_a = a_end <= b_end
        a_indices[step], overlaps[step], is_boundary[step] = (
            a_idx,
            min_end > offset,
            a_end == b_end,
        )
        a_idx = a_idx + advance_a
        b_idx = b_idx + ~advance_a
        offset = min_end
    return a_indices, overlaps, is_boundary
