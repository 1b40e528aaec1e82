"""Bin completion for one group of items (Korf, "An improved algorithm for optimal bin packing", 2003).

The search operates on `counts`, where counts[n] is the number of items of length n. A bin is a tuple of lengths in
descending order.
"""

from collections.abc import Iterator

import numpy as np

Bin = tuple[int, ...]


def best_fit(counts: np.ndarray, capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: put each item, largest first, in the fullest bin that can hold it."""
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0  # bit r is set while some bin has residual capacity r
    for length in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            bin_items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, bin_items = capacity, []
        bin_items.append(length)
        bins_by_residual[residual - length].append(bin_items)
        residual_mask |= 1 << (residual - length)
    return [tuple(bin_items) for bins in bins_by_residual for bin_items in bins]


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count from the total item length plus unavoidable waste beside large items."""
    lengths = np.arange(capacity + 1)
    half_capacity = (capacity + 1) // 2
    waste = np.cumsum(
        (counts[::-1][:half_capacity] - counts[:half_capacity])
        * lengths[:half_capacity]
    )
    return -(-int(counts @ lengths + waste.max()) // capacity)


class BinCompletion:
    """Depth-first branch and bound. Each step completes the bin containing the largest remaining item.

    The incumbent starts as the best-fit packing and is replaced when a best-fit completion of the partial packing
    uses fewer bins. The search ends when the incumbent is proven optimal or after `patience` failed completions.
    """

    def __init__(self, counts: np.ndarray, capacity: int, patience: int):
        self.left = counts.copy()
        self.capacity = capacity
        self.patience = patience
        self.filled: list[Bin] = []
        self.incumbent = best_fit(counts, capacity)

    def solve(self) -> list[Bin]:
        root_bound = lower_bound(self.left, self.capacity)
        best_fit_threshold = root_bound // 2
        stack = [(root_bound, self._fillings())]
        while stack and self.patience > 0 and len(self.incumbent) > root_bound:
            bound, completions = stack[-1]
            completion = (
                next(completions, None) if bound < len(self.incumbent) else None
            )
            if completion is None:
                stack.pop()
                self.patience -= 1
                if self.filled:
                    np.add.at(self.left, list(self.filled.pop()), 1)
                continue
            np.subtract.at(self.left, list(completion), 1)
            self.filled.append(completion)
            remaining_bound = lower_bound(self.left, self.capacity)
            if remaining_bound <= best_fit_threshold:
                self.incumbent = min(
                    self.incumbent,
                    self.filled + best_fit(self.left, self.capacity),
                    key=len,
                )
                best_fit_threshold = remaining_bound // 2
            stack.append((len(self.filled) + remaining_bound, self._fillings()))
        return self.incumbent

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste little enough to beat the incumbent."""
        largest = int(self.left.nonzero()[0][-1])
        # The previous bin is still undominated, so try it before searching if enough of its items remain.
        previous = self.filled[-1] if self.filled else ()
        if previous[:1] == (largest,) and all(
            self.left[length] >= previous.count(length) for length in set(previous)
        ):
            yield previous

        residual = self.capacity - largest
        counts = {
            length: count - (length == largest)
            for length, count in enumerate(self.left[: residual + 1].tolist())
        }
        counts = {length: count for length, count in counts.items() if count}
        subset_sums = SubsetSums(counts, residual)
        remaining_tokens = int(self.left @ np.arange(self.capacity + 1))
        for waste in range(residual + 1):
            if (
                remaining_tokens + waste
                > (len(self.incumbent) - 1 - len(self.filled)) * self.capacity
            ):
                return
            for subset in subset_sums.adding_up_to(residual - waste):
                if (largest, *subset) != previous and not is_dominated(
                    subset, waste, counts
                ):
                    yield (largest, *subset)
                else:
                    self.patience -= 1
                if self.patience <= 0:
                    return


class SubsetSums:
    """Enumerate subsets of the items in `counts` with a given sum, pruning branches that cannot reach it."""

    def __init__(self, counts: dict[int, int], max_sum: int):
        self.stock = sorted(counts.items())
        sum_mask = (2 << max_sum) - 1
        # Bit s of reachable[i] is set if items of the i shortest lengths can sum to s.
        self.reachable = [1]
        for length, count in self.stock:
            sums = self.reachable[-1]
            for _ in range(min(count, max_sum // length)):
                if (next_sums := (sums | sums << length) & sum_mask) == sums:
                    break
                sums = next_sums
            self.reachable.append(sums)

    def adding_up_to(
        self, target: int, num_lengths: int | None = None
    ) -> Iterator[Bin]:
        """Yield subsets that sum to `target` using the `num_lengths` shortest lengths, trying longer items first."""
        if target == 0:
            yield ()
            return
        for index in reversed(
            range(len(self.stock) if num_lengths is None else num_lengths)
        ):
            if not self.reachable[index + 1] >> target & 1:
                return
            length, count = self.stock[index]
            for num_items in range(min(count, target // length), 0, -1):
                for rest in self.adding_up_to(target - num_items * length, index):
                    yield (length,) * num_items + rest


def is_dominated(subset: Bin, waste: int, counts: dict[int, int]) -> bool:
    """Check whether an unused item could be added, or replace a shorter item or several of no greater total length."""
    single_sums = multi_sums = (
        0  # bitsets of the sums of one selected item and of two or more
    )
    for length in subset:
        multi_sums |= (multi_sums | single_sums) << length
        single_sums |= 1 << length
    # An item must be strictly longer to dominate a single item; for zero or several items, equal length is enough.
    return any(
        (single_sums & (1 << length) - 1 | (multi_sums | 1) & (2 << length) - 1)
        >> max(length - waste, 0)
        for length, count in counts.items()
        if count > subset.count(length)
    )
