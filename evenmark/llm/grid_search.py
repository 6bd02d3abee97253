"""Exact nearest-neighbour search of a codebook for integer points, with candidates cached per grid cell.

Space is divided into cubic cells. An entry is dominated in a cell if its minimum distance to the cell's bounding box
exceeds another entry's maximum distance to it, since it then cannot be nearest, or tied, anywhere in the box.
The remaining candidates are cached for the cell, and point distances are computed only for those candidates.
"""

import numpy as np

from evenmark.llm.arrays import extend_hash

# Cache size per search instance. A cell evicted by a slot collision is recomputed on its next lookup.
MAX_CACHE_BYTES = 4 << 20

# Cell-to-entry distance bounds are computed in chunks of about this many vector components.
_CHUNK_COMPONENTS = 1 << 18


class GridSearch:
    """Searches one codebook, counting the ``points`` queried, ``cells`` computed and exact ``distances`` evaluated."""

    def __init__(
        self,
        entries: np.ndarray,
        cell_width: int | None = None,
        memo_bytes: int = MAX_CACHE_BYTES,
    ):
        """Cell width defaults to the entries' mean standard deviation. Width and cache size do not affect results."""
        self.entries = entries
        self.cell_width = cell_width or max(1, round(entries.std(axis=0).mean()))
        self.points = self.cells = self.distances = 0
        n_slots = max(1, memo_bytes // (entries[0].nbytes + len(entries)))
        self._cells = np.zeros((n_slots, entries.shape[1]), np.int64)
        # Every cell has at least one candidate, so a slot with none is empty.
        self._contenders = np.zeros((n_slots, len(entries)), bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry, breaking ties by lowest index."""
        candidates = self._look_up(points // self.cell_width)
        nearest = np.zeros(len(points), np.int64)
        min_distances = np.full(len(points), np.iinfo(np.int64).max)
        for index, entry in enumerate(self.entries):
            rows = np.flatnonzero(candidates[:, index])
            distances = _squared_norms(points[rows] - entry)
            is_closer = distances < min_distances[rows]
            nearest[rows[is_closer]], min_distances[rows[is_closer]] = (
                index,
                distances[is_closer],
            )
            self.distances += len(rows)
        self.points += len(points)
        return nearest, min_distances

    def _look_up(self, cells: np.ndarray) -> np.ndarray:
        """Return a boolean mask of candidate entries for each cell, filling the cache on a miss."""
        slots = self._slots(cells)
        candidates = self._contenders[slots]
        misses = np.flatnonzero(
            (self._cells[slots] != cells).any(axis=1) | ~candidates.any(axis=1)
        )
        # Each pass caches one cell per slot and resolves its points. Colliding cells are deferred to the next pass.
        while len(misses):
            unique_slots, first_indices = np.unique(slots[misses], return_index=True)
            self._cells[unique_slots] = cells[misses[first_indices]]
            self._contenders[unique_slots] = self._undominated(
                self._cells[unique_slots]
            )
            candidates[misses] = self._contenders[slots[misses]]
            misses = misses[(self._cells[slots[misses]] != cells[misses]).any(axis=1)]
        return candidates

    def _slots(self, cells: np.ndarray) -> np.ndarray:
        hashes = np.ones(len(cells), np.uint64)
        for coordinates in cells.T:
            hashes = extend_hash(hashes, coordinates.astype(np.uint64))
        return (hashes % np.uint64(len(self._cells))).astype(np.int64)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        self.cells += len(cells)
        masks = []
        chunk_size = max(1, _CHUNK_COMPONENTS // self.entries.size)
        for start in range(0, len(cells), chunk_size):
            lower_offsets = (
                cells[start : start + chunk_size, None] * self.cell_width - self.entries
            )
            upper_offsets = lower_offsets + (self.cell_width - 1)
            min_distances = _squared_norms(
                np.maximum(np.maximum(lower_offsets, -upper_offsets), 0)
            )
            max_distances = _squared_norms(np.maximum(upper_offsets, -lower_offsets))
            masks.append(min_distances <= max_distances.min(axis=1, keepdims=True))
        return np.concatenate(masks)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
