"""Word n-grams represented as integer matrices, and their assignment to shards.

A matrix has one row per n-gram position, earliest word first, and one column per n-gram. Words are identified by
64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from evenmark.llm.arrays import (
    SPLITMIX_GAMMA,
    RaggedArray,
    extend_hash,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from evenmark.llm.words import hash_words

# Serves as both the end-of-text token and the start-of-text context padding.
BOUNDARY_TOKEN = SPLITMIX_GAMMA


def hash_tokens(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, followed by the end-of-text token."""
    word_hashes = hash_words(texts)
    return RaggedArray(
        np.insert(word_hashes.values, word_hashes.offsets[1:], BOUNDARY_TOKEN),
        lengths_to_offsets(word_hashes.lengths + 1),
    )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return one signed 64-bit hash per n-gram, seeded with the order so that different orders hash differently."""
    hashes = np.full(ngrams.shape[1], len(ngrams), np.uint64)
    for words in ngrams:
        hashes = extend_hash(hashes, words)
    return hashes.view(np.int64)


def count_distinct_ngrams(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative column index and the total count for each distinct n-gram. Counts default to 1."""
    group_ids, unique_hashes = pd.factorize(hash_ngrams(ngrams))
    representative_indices = np.empty(len(unique_hashes), np.int64)
    representative_indices[group_ids] = np.arange(len(group_ids))
    return representative_indices, np.bincount(group_ids, counts).astype(np.int64)


def suffix_sort_key(ngrams: np.ndarray) -> np.ndarray:
    """Return a 36-bit sort key that clusters n-grams by their last two words to improve compression."""
    return (ngrams[-2] & 0xFFFFF) << 16 | np.minimum(ngrams[-1], 0xFFFF)


def flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return pc.list_flatten(list_column).to_numpy()


@dataclass(frozen=True)
class ShardLayout:
    """The encoding and sharding scheme for one model's n-grams.

    N-grams are sharded by their second-to-last word, which co-locates each with every lower-order n-gram and context
    it can back off to. A word too frequent for one shard is split into several ``parts`` in consecutive shards, with
    the last word selecting the part. The ``frequent`` words, whose ``counts`` are available to every task, are encoded
    as their rank, which compresses well. All other words are encoded as their hash.
    """

    order: int
    shards: int
    frequent: pd.Index
    counts: np.ndarray
    parts: np.ndarray

    @property
    def places(self) -> list[str]:
        """The column name for each n-gram position, earliest word first."""
        return [f"word_{position + 1}" for position in range(self.order)]

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and the token count of each text."""
        tokens = hash_tokens(texts)
        codes = self.encode(tokens.values)
        positions = concat_ranges(0, tokens.lengths)
        boundary_code = codes[-1]
        context = [
            np.where(positions >= lag, np.roll(codes, lag), boundary_code)
            for lag in range(self.order - 1, 0, -1)
        ]
        return np.stack([*context, codes]), tokens.lengths

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.frequent.get_indexer(hashes.view(np.int64))
        return np.where(ranks >= 0, ranks.view(np.uint64), hashes)

    def counts_of(self, words: np.ndarray) -> np.ndarray:
        """Return the training count of each frequent word, and 0 for all other words."""
        counts = np.zeros(len(words), np.int64)
        is_frequent = words < len(self.counts)
        counts[is_frequent] = self.counts[words[is_frequent]]
        return counts

    def homes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's first shard and the number of shards it spans."""
        return (
            mix64(words) % self.shards,
            np.append(self.parts, np.uint64(1))[np.minimum(words, len(self.parts))],
        )

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        first_shards, num_parts = self.homes(ngrams[-2])
        return (first_shards + mix64(ngrams[-1]) % num_parts) % self.shards

    def by_shard(self, ngrams: np.ndarray, **columns: np.ndarray) -> dict:
        """Group n-grams into one row per ``shard``, with an array for each n-gram position and each extra column.

        Shuffling one row per n-gram would cost several times the size of the source text.
        """
        shard_ids = self.shards_of(ngrams)
        sort_indices = np.argsort(shard_ids << 36 | suffix_sort_key(ngrams))
        shard_offsets = run_offsets(shard_ids[sort_indices]).astype(np.int32)
        arrays = {
            name: pa.ListArray.from_arrays(
                shard_offsets, values[sort_indices].view(np.int64)
            )
            for name, values in (*zip(self.places, ngrams), *columns.items())
        }
        return {
            "shard": shard_ids[sort_indices[shard_offsets[:-1]]].astype(np.int32),
            **arrays,
        }

    def schema(self, *columns: str) -> str:
        """Return the DDL schema of the :meth:`by_shard` output."""
        return ", ".join(
            ["shard int", *(f"{name} array<long>" for name in (*self.places, *columns))]
        )

    def matrix(self, table: pa.Table) -> np.ndarray:
        """Rebuild the n-gram matrix from rows produced by :meth:`by_shard`."""
        return np.stack([flatten_to_numpy(table[name]) for name in self.places]).view(
            np.uint64
        )
