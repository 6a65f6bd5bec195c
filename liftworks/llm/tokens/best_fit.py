"""Best-fit decreasing bin packing on a length histogram (Ding et al. 2024, Krell et al. 2021).

Segments of equal length are interchangeable, as are windows with equal free space. Assigning them
in bulk gives the same packing as assigning them one at a time, at a cost that depends on the window
size rather than the number of segments.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


class OpenWindows:
    """Ranges of partially filled windows, indexed by free space with a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(self._leaves)]

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._runs[free_space].append(windows)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, windows)`` for ``length``, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        windows = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, windows

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


@dataclass(frozen=True)
class PackingPlan:
    """Maps each segment, indexed in order of decreasing length, to a window and offset.

    Each step assigns consecutive segments of one ``length`` to consecutive windows, ``per_window``
    to each, starting at ``offset``. Each length adds at most three window ranges, and a window
    holds at most sqrt(2 * capacity) distinct lengths, which bounds the number of steps.
    """

    first_piece: np.ndarray
    first_window: np.ndarray
    per_window: np.ndarray
    offset: np.ndarray
    length: np.ndarray

    @classmethod
    def best_fit_decreasing(
        cls, histogram: Mapping[int, int], capacity: int
    ) -> "PackingPlan":
        """Build a packing plan for ``histogram[length]`` segments of each length."""
        if not all(length in range(1, capacity + 1) for length in histogram):
            raise ValueError(f"pieces must be 1 to {capacity} long")
        open_windows = OpenWindows(capacity)
        steps = []
        n_packed = 0
        n_windows = 0
        for length, n_remaining in sorted(histogram.items(), reverse=True):
            while n_remaining:
                best_fit = open_windows.take_tightest(length)
                if best_fit is None:
                    n_needed = -(-n_remaining // (capacity // length))
                    best_fit = (capacity, range(n_windows, n_windows + n_needed))
                    n_windows = n_windows + n_needed
                free_space, windows = best_fit
                # A window stays the best fit until it cannot hold another segment of this length.
                per_window = free_space // length
                n_assigned = min(n_remaining, per_window * len(windows))
                steps.append(
                    (n_packed, windows.start, per_window, capacity - free_space, length)
                )
                n_filled, remainder = divmod(n_assigned, per_window)
                first_unused = n_filled + bool(remainder)
                open_windows.add(free_space % length, windows[:n_filled])
                open_windows.add(
                    free_space - remainder * length, windows[n_filled:first_unused]
                )
                open_windows.add(free_space, windows[first_unused:])
                n_packed = n_packed + n_assigned
                n_remaining = n_remaining - n_assigned
        return cls(*np.array(steps, np.int64).reshape(-1, 5).T.copy())

    def locate(self, segment_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's window and its offset within that window."""
        step = np.searchsorted(self.first_piece, segment_indices, "right") - 1
        window, position = np.divmod(
            segment_indices - self.first_piece[step], self.per_window[step]
        )
        return (
            self.first_window[step] + window,
            self.offset[step] + position * self.length[step],
        )
