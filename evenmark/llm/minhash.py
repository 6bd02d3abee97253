"""Shingling, MinHash signatures, and candidate verification within a single task.

Candidates are verified as in BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012): signatures are compared in batches, a pair is pruned once its posterior probability
of reaching the threshold is low enough, and the remaining pairs are compared on their full shingle sets.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from evenmark.llm.arrays import (
    RaggedArray,
    extend_hash,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from evenmark.llm.components import union_pairs
from evenmark.llm.words import hash_words

# A signature stores one byte per MinHash value, and each LSH band fits in a 64-bit integer.
SIGNATURE_BYTES = 256
BATCH_BYTES = 32
MAX_BAND_BYTES = 8

PAIR_BATCH_SIZE = 1 << 16

Pairs = tuple[np.ndarray, np.ndarray]

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_BYTES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``words_per_shingle`` yields a single shingle.
    """
    words = hash_words(texts)
    shingle_counts = np.maximum(
        words.lengths - words_per_shingle + 1, words.lengths > 0
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = np.repeat(words.offsets[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(words_per_shingle):
        hashes = extend_hash(
            hashes, words.values.take(starts + i, mode="clip") * (starts + i < ends)
        )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_distinct = np.zeros(len(hashes) + 1, bool)
    is_distinct[offsets] = is_distinct[run_offsets(hashes)] = True
    return RaggedArray(
        hashes[is_distinct[:-1]], lengths_to_offsets(is_distinct)[offsets]
    )


def compute_signatures(sets: RaggedArray) -> np.ndarray:
    """Return one row of signature bytes per set. Bytes match when the MinHash values are equal, or by collision."""
    non_empty = sets.lengths > 0
    shingles = sets.values.astype(np.uint32)
    starts = sets.offsets[:-1][non_empty]
    permuted = np.empty_like(shingles)
    min_hashes = [
        np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
        for factor in _MULTIPLIERS
    ]
    signatures = np.zeros((len(non_empty), SIGNATURE_BYTES), np.uint8)
    signatures[non_empty] = mix64(np.stack(min_hashes, axis=1).astype(np.uint64)) >> 56
    return signatures


@dataclass(frozen=True)
class MinHashMatcher:
    """Near-duplicate matcher with a configurable similarity threshold and false negative rate.

    ``threshold`` is the minimum Jaccard similarity between two shingle sets. A pair exactly at the threshold is missed
    with probability at most ``miss_probability``, split evenly between banding and pruning. More similar pairs are
    missed far less often.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and self.words_per_shingle > 0
        ):
            raise ValueError(
                "threshold and miss probability must lie between 0 and 1, and a shingle needs a word"
            )

    @cached_property
    def band_bytes(self) -> int:
        """The largest band width that satisfies ``miss_probability``. Wider bands produce fewer candidate pairs."""
        for width in range(MAX_BAND_BYTES, 0, -1):
            if (1 - self.threshold**width) ** (
                SIGNATURE_BYTES // width
            ) <= self.miss_probability / 2:
                return width
        raise ValueError(
            "signatures are too short for so low a threshold and miss probability"
        )

    @property
    def bands(self) -> int:
        return SIGNATURE_BYTES // self.band_bytes

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching bytes a pair needs after each batch to avoid pruning, under a uniform prior."""
        similarity = (np.arange(2000) + 0.5) / 2000
        p_match = similarity + (1 - similarity) / 256
        prefix_lengths = range(BATCH_BYTES, SIGNATURE_BYTES + 1, BATCH_BYTES)
        min_matches = []
        for n_compared in prefix_lengths:
            matches = np.arange(n_compared + 1)[:, None]
            posterior = p_match**matches * (1 - p_match) ** (n_compared - matches)
            p_similar = posterior[:, similarity >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches.append(
                int(
                    np.argmax(
                        p_similar >= self.miss_probability / 2 / len(prefix_lengths)
                    )
                )
            )
        return min_matches

    def plausible(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Pairs:
        """Return the candidate pairs that remain after pruning by set ``sizes`` and by ``signatures``."""
        keep = self._reaches(
            np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        )
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, len(self.least_matches)), self.least_matches
        ):
            left, right = left[keep], right[keep]
            matches = matches[keep] + np.bitwise_count(
                (batch[left] == batch[right]).view(np.uint64)
            ).sum(axis=1)
            keep = matches >= min_matches
        return left[keep], right[keep]

    def similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold, using exact arithmetic."""
        merged = np.sort(np.concatenate([first, second]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_size > 0 and self._reaches(
            intersection_size, len(merged) - intersection_size
        )

    def connect(
        self,
        sets: list[np.ndarray],
        signatures: np.ndarray,
        roots: np.ndarray,
        blocks: np.ndarray,
        bands: Iterable[int],
    ) -> np.ndarray:
        """Merge the union-find ``roots`` of all similar sets whose first matching band is in ``bands``.

        If the sets span multiple ``blocks``, only cross-block pairs are compared; a separate call handles the rest.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        padded = np.zeros((len(signatures), self.bands, MAX_BAND_BYTES), np.uint8)
        padded[:, :, : self.band_bytes] = signatures[
            :, : self.bands * self.band_bytes
        ].reshape(len(signatures), self.bands, -1)
        band_keys = padded.view(np.uint64)[:, :, 0]
        is_single_block = blocks.min() == blocks.max()

        def verify_pairs(band: int, left: np.ndarray, right: np.ndarray) -> Pairs:
            is_new = (is_single_block | (blocks[left] != blocks[right])) & (
                band_keys[left, :band] != band_keys[right, :band]
            ).all(axis=1)
            left, right = self.plausible(signatures, sizes, left[is_new], right[is_new])
            is_similar = np.array(
                [
                    self.similar(sets[a], sets[b])
                    for a, b in zip(left.tolist(), right.tolist())
                ],
                bool,
            )
            return left[is_similar], right[is_similar]

        for band in bands:
            roots = connect_buckets(
                band_keys[:, band], roots, partial(verify_pairs, band)
            )
        return roots

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def _reaches(
        self, numerator: np.ndarray | int, denominator: np.ndarray | int
    ) -> np.ndarray | bool:
        return numerator * self._ratio[1] >= denominator * self._ratio[0]


def connect_buckets(
    buckets: np.ndarray,
    roots: np.ndarray,
    filter_pairs: Callable[[np.ndarray, np.ndarray], Pairs],
) -> np.ndarray:
    """Merge the union-find ``roots`` of the pairs of rows that share a bucket and pass ``filter_pairs``.

    Adjacent rows in a bucket are compared first, then rows at increasing distances. Pairs that are already connected
    are skipped, so a bucket of mutual near-duplicates takes about one comparison per row.
    """
    sort_order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[sort_order])
    n_following = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(sort_order)) - 1
    )
    positions = np.flatnonzero(n_following)
    distance = 0
    while len(positions):
        stride = max(1, min(distance, PAIR_BATCH_SIZE // len(positions)))
        pair_counts = np.minimum(n_following[positions] - distance, stride)
        left = sort_order[np.repeat(positions, pair_counts)]
        right = sort_order[concat_ranges(positions + distance + 1, pair_counts)]
        if (disconnected := roots[left] != roots[right]).any():
            roots = union_pairs(
                roots, *filter_pairs(left[disconnected], right[disconnected])
            )
        distance += stride
        positions = positions[n_following[positions] > distance]
    return roots
