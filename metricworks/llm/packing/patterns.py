"""Plan packing patterns: which piece lengths share a sequence and how often each pattern repeats."""

from __future__ import annotations

import bisect
from collections import Counter
from itertools import pairwise

import numpy as np

from metricworks.llm.packing.nnls import SparseColumns, nnls

Pattern = tuple[int, ...]
"""The ordered lengths of the pieces in one sequence."""

# Maximum number of distinct slot sizes. For longer sequences, lengths are bucketed into sizes.
_SLOT_SIZES = 1024
# Penalty on the number of sequences. The fit leaves roughly this fraction of pieces unassigned.
_SEQUENCE_COST = 0.002
# Fitted sequences above this padding ratio are discarded and their pieces are repacked by best fit.
_MAX_PADDING_RATIO = 1 / 128


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return patterns and repeat counts that pack exactly ``histogram[n]`` pieces of each length n.

    The histogram covers lengths from 0, which is ignored, to the sequence capacity. Repeat counts
    for all patterns of up to three pieces are fitted to it and rounded, and the remaining pieces
    are packed by best fit. Both floor and nearest rounding are tried, and the plan with fewer
    sequences is returned.
    """
    capacity = len(histogram) - 1
    counts = np.append(0, histogram[1:]).astype(np.int64)
    full_length_plan, counts[capacity] = (
        Counter({(capacity,): int(counts[capacity])}),
        0,
    )
    slots, repeats = _fit_repeats(counts)
    roundings = np.floor(repeats + 1e-6), np.rint(repeats)
    plans = [
        _complete_packing_plan(slots, rounded.astype(np.int64), counts)
        for rounded in roundings
    ]
    return full_length_plan + min(plans, key=Counter.total)


def full_patterns(capacity: int) -> np.ndarray:
    """Return every split of a sequence into up to three slots, longest first, with shape (n, 3)."""
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    slots = np.stack([capacity - shortest - middle, middle, shortest], axis=1)
    return slots[slots[:, 0] >= middle]


def _fit_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns selected by the least-squares fit and their fractional repeat counts.

    Row n of the system matches the number of slots of size n to the number of pieces. In addition
    to the pattern columns, each size has a slack column that converts a slot to the next smaller
    size, so a piece can use an oversized slot. Row 0 targets zero sequences, which penalises the
    resulting padding.
    """
    capacity = len(counts) - 1
    bucket_width = -(-capacity // _SLOT_SIZES)
    max_size = capacity // bucket_width
    target = np.bincount(-(-np.arange(capacity + 1) // bucket_width), counts)[
        : max_size + 1
    ]

    slots = full_patterns(max_size)
    sizes = np.arange(1, max_size + 1)
    rows = np.zeros((4, len(slots) + max_size), np.intp)
    values = np.zeros(rows.shape)
    pattern_cols = slice(len(slots))
    slack_cols = slice(len(slots), None)
    rows[1:, pattern_cols], values[1:, pattern_cols] = slots.T, slots.T > 0
    values[0, pattern_cols] = np.sqrt(_SEQUENCE_COST / max_size)
    rows[1, slack_cols], values[1, slack_cols] = sizes, -1
    rows[2, slack_cols], values[2, slack_cols] = sizes - 1, sizes > 1

    repeats = nnls(SparseColumns(rows, values), target)[pattern_cols]
    return slots[repeats > 0] * bucket_width, repeats[repeats > 0]


def _complete_packing_plan(
    slots: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> Counter[Pattern]:
    """Keep the rounded fit's low-padding sequences and pack the remaining pieces by best fit."""
    capacity = len(counts) - 1
    remaining = counts.copy()
    initial_plan = Counter()
    for pattern, count in _fill_slots(slots, repeats, counts).items():
        if capacity - sum(pattern) <= capacity * _MAX_PADDING_RATIO:
            initial_plan[pattern] = count
            np.subtract.at(remaining, list(pattern), count)
    return _best_fit_decreasing(initial_plan, remaining)


def _fill_slots(
    slots: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> Counter[Pattern]:
    """Greedily fill the slots, largest first, with the longest remaining pieces that fit."""
    remaining, assigned = counts.copy(), {}
    for pattern_idx, slot_idx in sorted(
        np.ndindex(slots.shape), key=lambda idx: -slots[idx]
    ):
        available = remaining[slots[pattern_idx, slot_idx] : 0 : -1]
        # Cumulative count of the pattern's sequences with this slot filled, by decreasing length.
        assigned[pattern_idx, slot_idx] = np.minimum(
            available.cumsum(), repeats[pattern_idx]
        )
        available -= np.diff(assigned[pattern_idx, slot_idx], prepend=0)

    plan = Counter()
    for pattern_idx, sizes in enumerate(slots):
        slot_totals = [
            assigned[pattern_idx, slot_idx] for slot_idx in range(len(sizes))
        ]
        for start, stop in pairwise(
            np.unique(np.concatenate([[0], *slot_totals])).tolist()
        ):
            lengths = sizes - [
                np.searchsorted(totals, start, "right") for totals in slot_totals
            ]
            plan[tuple(lengths[lengths > 0].tolist())] += stop - start
    return plan


def _best_fit_decreasing(
    initial_plan: Counter[Pattern], remaining: np.ndarray
) -> Counter[Pattern]:
    """Pack pieces, longest first, into the tightest fit, updating identical sequences in bulk."""
    capacity = len(remaining) - 1
    bins = sorted(
        (capacity - sum(pattern), pattern, n) for pattern, n in initial_plan.items()
    )
    for length in range(capacity, 0, -1):
        pending = int(remaining[length])
        while pending:
            idx = bisect.bisect_left(bins, (length,))
            space, pattern, available = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), 0)
            )
            per_bin = min(space // length, pending)
            used = min(pending // per_bin, available or pending)
            bisect.insort(
                bins, (space - per_bin * length, pattern + (length,) * per_bin, used)
            )
            if used < available:
                bisect.insort(bins, (space, pattern, available - used))
            pending -= used * per_bin

    plan = Counter()
    for _, pattern, count in bins:
        plan[pattern] += count
    return plan
