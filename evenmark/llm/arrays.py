"""NumPy helpers for processing ragged arrays within a task, where many short lists are stored in one flat array."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class RaggedArray(NamedTuple):
    """Variable-length lists in a flat array. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return lengths_to_parent_indices(self.lengths)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each list's index, repeated once per value in that list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one value to each sequence."""
    return mix64(hashes * SPLITMIX_GAMMA + values)


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into evenly sized row slices of up to about ``max_bytes`` of text. Texts are never split."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )
    num_slices = -(-byte_offsets[-1] // max_bytes)
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(byte_offsets[:-1] * num_slices // max(byte_offsets[-1], 1))
        )
    )


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
