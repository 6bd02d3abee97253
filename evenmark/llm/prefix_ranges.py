"""Range-partition texts by prefix into partitions of roughly equal size.

Each boundary is the shortest prefix that separates its neighbors: a character or two where texts are sparse, and a
whole paragraph where many share a prefix. A text's key is its prefix followed by a hash of the full text, so a boundary
can also separate texts whose common prefix exceeds the maximum length. If the duplicates of one text exceed the size of
a range, boundaries extend into a salt appended to the key, and only that text is spread across several ranges.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.llm.radix_trie import common_prefix_length
from evenmark.llm.tasks import MEGABYTE, prepare_session
from evenmark.operators.skew import task_count
from evenmark.workspace import release_tables, tabled

RANGE_BYTES = 128 * MEGABYTE

# These limits cap the size of the boundary list sent to tasks. Once the range count is capped, ranges grow instead.
MAX_PREFIX_BYTES = 256
MAX_RANGES = 1 << 17

# Sample one key per this many bytes, adding a per-row overhead the size of a short text. Only boundaries are affected.
BYTES_PER_SAMPLE = 16_384
_ROW_BYTES = 1024

_SALT_BYTES = 8


class PrefixRanges:
    """Key ranges defined by sorted boundaries, indexed from 0."""

    def __init__(self, boundaries: list[bytes]):
        self.borders = boundaries

    def __len__(self) -> int:
        return len(self.borders) + 1

    def number(self, key: bytes, task_id: int) -> int:
        """Return the range index for a key. ``task_id`` seeds the salt and only affects keys that span ranges."""
        return bisect_right(self.borders, key + xxhash.xxh64_digest(b"", task_id))

    def is_shared(self, key: bytes) -> bool:
        """Return whether this key is salted across multiple ranges."""
        return bisect_right(self.borders, key) != bisect_right(
            self.borders, key + b"\xff" * _SALT_BYTES
        )


def prefix_key(text_col: str = "text") -> Column:
    """Build a short binary key from the text's prefix and hash. Equal texts have equal keys."""
    return F.concat(
        F.substring(F.col(text_col).cast("binary"), 1, MAX_PREFIX_BYTES),
        _hash_bytes(F.col(text_col)),
    )


def fit_ranges(
    texts_df: DataFrame, bytes_per_sample: int = BYTES_PER_SAMPLE
) -> PrefixRanges:
    """Fit ranges to a non-null ``text`` column: one per task, or more if they would exceed ``RANGE_BYTES``."""
    prepare_session(texts_df.sparkSession)
    sampled_df = texts_df.filter(
        F.rand(0) * bytes_per_sample < F.octet_length("text") + _ROW_BYTES
    )
    keys_df = tabled(
        sampled_df.select(
            F.concat(prefix_key(), _hash_bytes(F.monotonically_increasing_id())).alias(
                "key"
            )
        )
    )
    num_keys = keys_df.count()
    target_ranges = min(
        max(task_count(texts_df), num_keys * bytes_per_sample // RANGE_BYTES),
        MAX_RANGES // 2,
    )
    boundaries = (
        keys_df.orderBy("key")
        .mapInArrow(
            partial(_compute_boundaries, num_keys // target_ranges + 1), "border binary"
        )
        .collect()
    )
    release_tables(keys_df)
    return PrefixRanges(sorted({bytes(boundary) for (boundary,) in boundaries}))


def _hash_bytes(value: Column) -> Column:
    return F.unhex(F.lpad(F.hex(F.xxhash64(value)), 2 * _SALT_BYTES, "0"))


def _compute_boundaries(
    stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a boundary every ``stride`` sorted keys: the shortest prefix that separates a key from its predecessor."""
    keys = (key for batch in batches for key in batch["key"].to_pylist())
    key_pairs = islice(pairwise(keys), stride // 2, None, stride)
    boundaries = [
        upper[: common_prefix_length(lower, upper) + 1] for lower, upper in key_pairs
    ]
    yield pa.record_batch({"border": pa.array(boundaries, pa.binary())})
