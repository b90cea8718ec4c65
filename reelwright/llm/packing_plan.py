"""Plan which piece sizes are packed into the same sequence, using only the size histogram.

Implements the non-negative least squares method of Krell et al., "Efficient Sequence Packing" (2021). Sizes are
integers from 1 to the sequence capacity, so the cost depends on the capacity rather than on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_SPLIT_PASSES = 3


class Slot(NamedTuple):
    """An assignment of consecutive pieces of one ``size`` to consecutive sequences, ``per_sequence`` pieces to each.

    Covers the range from ``skip`` to ``skip + take`` of each piece, which is the whole piece unless it was split.
    """

    size: int
    first_piece: int
    count: int
    per_sequence: int
    first_sequence: int
    skip: int
    take: int


@dataclass
class _PendingPieces:
    """A group of consecutively numbered, unassigned pieces of one size, excluding the first ``skip`` units of each."""

    size: int
    first_piece: int
    count: int
    skip: int = 0

    @property
    def rest(self) -> int:
        return self.size - self.skip


@dataclass
class PackingPlan:
    """Slot assignments for all pieces. ``solved`` counts the ``sequences`` planned by the least squares solution."""

    slots: list[Slot] = field(default_factory=list)
    sequences: int = 0
    solved: int = 0

    def place(
        self,
        group: _PendingPieces,
        per_sequence: int,
        repeats: int,
        take: int | None = None,
    ) -> None:
        """Remove pieces from a pending group and assign them to the next ``repeats`` sequences."""
        count = per_sequence * repeats
        self.slots.append(
            Slot(
                group.size,
                group.first_piece,
                count,
                per_sequence,
                self.sequences,
                group.skip,
                take or group.rest,
            )
        )
        group.first_piece += count
        group.count -= count


def plan_sequences(
    histogram: dict[int, int], capacity: int, depth: int = 3, max_gap: int | None = None
) -> PackingPlan:
    """Build a packing plan for ``histogram[size]`` pieces of each size.

    Least squares assigns a repeat count to every combination of at most ``depth`` sizes that fills a sequence exactly.
    To cover shorter pieces, combinations that sum to a divisor of the capacity are also included, tiled to fill the
    sequence. Counts are rounded and capped by the available pieces, and the remaining pieces are packed greedily. If
    that would leave a gap larger than ``max_gap``, a piece is split to fill it; None disables splitting.
    """
    groups = {
        size: _PendingPieces(size, 0, count)
        for size, count in sorted(histogram.items())
        if count
    }
    divisors = (total for total in range(capacity, 0, -1) if capacity % total == 0)
    combinations = [
        sizes
        for total in divisors
        for sizes in enumerate_exact_packings(total, depth, set(groups), total)
    ]
    padded_sizes = np.array(
        [[*sizes, *[0] * (depth - len(sizes))] for sizes in combinations], int
    ).reshape(-1, depth)
    tile_counts = capacity // padded_sizes.sum(axis=1)
    counts = np.array([histogram.get(size, 0) for size in range(capacity + 1)], float)
    solution = solve_repeat_counts(padded_sizes, counts) / tile_counts

    plan = PackingPlan()
    for index in sorted(np.flatnonzero(solution >= 0.5), key=lambda i: -solution[i]):
        per_sequence = Counter(combinations[index] * int(tile_counts[index]))
        repeats = min(
            int(solution[index] + 0.5),
            *(groups[size].count // n for size, n in per_sequence.items()),
        )
        if repeats:
            for size, n in per_sequence.items():
                plan.place(groups[size], n, repeats)
            plan.sequences += repeats
    plan.solved = plan.sequences

    pending = list(groups.values())
    for _ in range(0 if max_gap is None else _SPLIT_PASSES):
        pending = _pack_greedily(plan, pending, capacity, max_gap)
    _pack_greedily(plan, pending, capacity, capacity)
    return plan


def enumerate_exact_packings(
    total: int, depth: int, sizes: set[int], max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield each descending combination of at most ``depth`` sizes, none above ``max_size``, that sums to ``total``."""
    for size in range(min(total, max_size), (total - 1) // depth, -1):
        if size == total and size in sizes:
            yield (size,)
        elif size in sizes:
            yield from (
                (size, *rest)
                for rest in enumerate_exact_packings(
                    total - size, depth - 1, sizes, size
                )
            )


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the histogram, using the Lawson-Hanson algorithm.

    Each row of ``combinations`` lists one combination's sizes, padded with 0. This active-set method selects no more
    combinations than there are sizes, which keeps rounding loss small. The inverse Gram matrix is updated incrementally
    as combinations enter and leave the active set.
    """
    solution = np.zeros(len(combinations))
    active = np.zeros(0, int)
    columns = np.zeros((0, len(histogram)))
    gram_inv = np.zeros((0, 0))
    tolerance = 1e-9 * histogram.max() + 1e-3
    for _ in range(10 * len(histogram) if len(combinations) else 0):
        residual = histogram - solution[active] @ columns
        gradient = sum(residual[sizes] for sizes in combinations.T)
        gradient[active] = 0
        entering = gradient.argmax()
        column = np.bincount(
            combinations[entering], combinations[entering] > 0, len(histogram)
        )
        dot_products = columns @ column
        border = np.append(gram_inv @ dot_products, -1)
        schur_complement = column @ column - dot_products @ border[:-1]
        if gradient[entering] <= tolerance or schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        active = np.append(active, entering)
        columns = np.vstack([columns, column])

        while (
            infeasible := np.flatnonzero(
                (target := gram_inv @ (columns @ histogram)) < 0
            )
        ).size:
            current = solution[active]
            step_sizes = current[infeasible] / (
                current[infeasible] - target[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            solution[active] = np.maximum(
                current + step_sizes.min() * (target - current), 0
            )
            solution[active[leaving]] = 0
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            active = np.delete(active, leaving)
            columns = np.delete(columns, leaving, 0)
        solution[active] = target
    return solution


def _pack_greedily(
    plan: PackingPlan, groups: list[_PendingPieces], capacity: int, max_gap: int
) -> list[_PendingPieces]:
    """Pack by first-fit decreasing, repeating each layout while enough pieces remain. Return split pieces' tails."""
    groups, tails = sorted(groups, key=lambda group: -group.rest), []
    while groups := [group for group in groups if group.count]:
        free_space, per_sequence = capacity, Counter()
        for i, group in enumerate(groups):
            if group.rest <= free_space:
                per_sequence[i] = min(group.count, free_space // group.rest)
                free_space -= per_sequence[i] * group.rest
        split_candidates = (
            i for i in reversed(range(len(groups))) if groups[i].count > per_sequence[i]
        )
        split_index = next(split_candidates, None) if free_space > max_gap else None
        required = (
            per_sequence
            if split_index is None
            else per_sequence + Counter([split_index])
        )
        repeats = min(groups[i].count // n for i, n in required.items())
        for i, n in per_sequence.items():
            plan.place(groups[i], n, repeats)
        if split_index is not None:
            group = groups[split_index]
            tails.append(
                _PendingPieces(
                    group.size, group.first_piece, repeats, group.skip + free_space
                )
            )
            plan.place(group, 1, repeats, take=free_space)
        plan.sequences += repeats
    return tails
