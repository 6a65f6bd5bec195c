"""Per-text multisets of hashes and their exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np

from liftworks.llm.common import arrays

# Elements per matrix multiplication; small enough for float32 to count intersections exactly.
_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class Bags:
    """A batch of multisets: each text's distinct ``elements`` and their counts (``weights``)."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Bags":
        """Build bags by counting the unsigned 64-bit hashes within each row."""
        hashes = hashes.copy()
        for row in np.split(hashes, offsets[1:-1]):
            row.sort()
        run_starts = arrays.find_run_starts(
            arrays.offsets_to_row_indices(offsets), hashes
        )
        weights = np.diff(run_starts, append=len(hashes))
        return cls(hashes[run_starts], weights, np.searchsorted(run_starts, offsets))

    def __getitem__(self, rows: slice) -> "Bags":
        offsets = self.offsets[rows.start : rows.stop + 1]
        element_slice = slice(offsets[0], offsets[-1])
        return Bags(
            self.elements[element_slice],
            self.weights[element_slice],
            offsets - offsets[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return arrays.row_sums(self.weights, self.offsets)

    def as_sets(self) -> list[np.ndarray]:
        """Expand each bag into a set with a distinct hash for each occurrence of an element. The
        Jaccard similarity of these sets is the weighted Jaccard similarity of the bags.
        """
        occurrences = arrays.concat_ranges(0, self.weights).astype(np.uint64)
        hashes = arrays.mix64(
            np.repeat(self.elements, self.weights) + occurrences * arrays.GOLDEN_GAMMA
        )
        return np.split(hashes, np.cumsum(self.sizes))[:-1]


def pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix for a bounded number of non-empty sets."""
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = arrays.changes(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _BLOCK_SIZE):
        block = slice(*np.searchsorted(columns, [start, start + _BLOCK_SIZE]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes + sizes[:, None] - intersections)
