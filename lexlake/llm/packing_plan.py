"""Bin packing over a length histogram, whose size depends on the capacity rather than the corpus size.

The reduction procedure of Martello and Toth (Discrete Applied Mathematics 28, 1990) first fixes sequences that belong
to some optimal packing. Best-fit decreasing then places the remaining pieces. Both steps process identical sequences
together as a single run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """An assignment of the pieces of one length with ranks in ``[first_rank, end_rank)`` to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    n_sequences: int


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the placements from the number of pieces of each length."""
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    fixed_sequences, remaining_counts = reduce_by_dominance(length_counts, capacity)
    plan = _PackingPlan(capacity)
    for lengths, n_sequences in fixed_sequences:
        run = plan.new_run(n_sequences)
        for length in lengths:
            run = plan.place(run, length, 1)
    _pack_best_fit(plan, remaining_counts)
    return plan.placements


def reduce_by_dominance(
    length_counts: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Return the ``(lengths, n_sequences)`` that can be fixed without losing optimality, and the remaining counts.

    Removing pieces only removes alternatives, so a dominant set stays dominant and is fixed as many times as the
    counts allow.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    fixed_sequences: list[tuple[tuple[int, ...], int]] = []
    prev_n_fixed = -1
    while len(fixed_sequences) > prev_n_fixed:
        prev_n_fixed = len(fixed_sequences)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (
                    partners := _find_dominant_partners(
                        remaining, length, capacity - length
                    )
                )
                is not None
            ):
                required = Counter([length, *partners])
                n_sequences = min(
                    int(remaining[size]) // count for size, count in required.items()
                )
                remaining[list(required)] -= [
                    n_sequences * count for count in required.values()
                ]
                fixed_sequences.append(((length, *partners), n_sequences))
    return fixed_sequences, {
        length: int(remaining[length]) for length in np.flatnonzero(remaining).tolist()
    }


def _find_dominant_partners(
    remaining: np.ndarray, length: int, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two piece lengths that dominate every other way to fill ``free_space``, or None if unproven."""
    available = remaining[: free_space + 1] - (np.arange(free_space + 1) == length)
    # The checks below consider at most three pieces at a time.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if len(candidates) == 0:
        return ()
    largest = int(candidates[-1])
    others = candidates[:-1]
    if largest == free_space or not _can_fit_pieces(candidates, 2, free_space):
        return (largest,)
    if _can_fit_pieces(candidates, 3, free_space):
        return None
    second_candidates = others[others <= free_space - largest]
    if len(second_candidates) == 0:
        return (
            (largest,) if _best_pair_length(candidates, free_space) <= largest else None
        )
    second = int(second_candidates[-1])
    return (
        None
        if _can_fit_pieces(candidates[candidates > second], 2, free_space)
        else (largest, second)
    )


def _can_fit_pieces(sorted_lengths: np.ndarray, n_pieces: int, free_space: int) -> bool:
    return (
        len(sorted_lengths) >= n_pieces
        and sorted_lengths[:n_pieces].sum() <= free_space
    )


def _best_pair_length(sorted_lengths: np.ndarray, free_space: int) -> int:
    partner_indices = (
        np.minimum(
            np.searchsorted(sorted_lengths, free_space - sorted_lengths, "right"),
            np.arange(len(sorted_lengths)),
        )
        - 1
    )
    return int(
        (sorted_lengths + sorted_lengths[partner_indices])[partner_indices >= 0].max()
    )


class _PackingPlan:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self._n_sequences = 0
        self._n_placed: Counter[int] = Counter()

    def new_run(self, n_sequences: int) -> _SequenceRun:
        self._n_sequences += n_sequences
        return _SequenceRun(self.capacity, self._n_sequences - n_sequences, n_sequences)

    def place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_rank = self._n_placed[length]
        self._n_placed[length] += run.n_sequences * per_sequence
        offset = self.capacity - run.room
        self.placements.append(
            Placement(
                length,
                first_rank,
                self._n_placed[length],
                run.first_sequence,
                per_sequence,
                offset,
            )
        )
        return run._replace(room=run.room - length * per_sequence)


def _pack_best_fit(plan: _PackingPlan, length_counts: Mapping[int, int]) -> None:
    """Apply best-fit decreasing. Adding a piece reduces a sequence's free space, so it stays the best fit while pieces fit."""
    runs: list[_SequenceRun] = []
    for length, n_remaining in sorted(length_counts.items(), reverse=True):
        while n_remaining:
            best_fit_index = bisect_left(runs, (length,))
            run = (
                runs.pop(best_fit_index)
                if best_fit_index < len(runs)
                else plan.new_run(-(-n_remaining // (plan.capacity // length)))
            )
            per_sequence = min(run.room // length, n_remaining)
            n_used = min(run.n_sequences, n_remaining // per_sequence)
            insort(
                runs, plan.place(run._replace(n_sequences=n_used), length, per_sequence)
            )
            if n_used < run.n_sequences:
                insort(
                    runs,
                    _SequenceRun(
                        run.room, run.first_sequence + n_used, run.n_sequences - n_used
                    ),
                )
            n_remaining -= n_used * per_sequence
