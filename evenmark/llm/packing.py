"""Pack tokenized documents into training sequences with minimal padding.

A document is split only if it exceeds the sequence length. The pieces are randomly assigned to groups of bounded
size, and each group is packed independently with first-fit decreasing. A group of a few thousand pieces has enough
short ones to fill the gaps, so packing the whole corpus globally would gain almost nothing.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from evenmark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from evenmark.llm.sieve import BitmapFilter
from evenmark.llm.tasks import MEGABYTE, select_id_and_text, map_texts, prepare_session
from evenmark.llm.tokenizing import TextEncoder
from evenmark.operators.ranking import add_rank
from evenmark.workspace import tabled

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 8192

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces that fit in a sequence.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``,
    encoded as little-endian uint32. A null or empty text yields only the end id. Rows are split independently,
    regardless of their length or of null or duplicate ids. Other columns are ignored.
    """
    encoder = docs_df.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        select_id_and_text(docs_df),
        partial(_split_batch, encoder, end_id, sequence_tokens),
        schema,
        3 * MEGABYTE,
    )


def pack_pieces(
    pieces_df: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    seed: int = 0,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, replacing any columns with those names.

    Requires ``doc_id``, ``start`` and ``length`` and passes all other columns through, so drop ``ids`` first if only
    the packing plan is needed. Length ties are broken by id, start and content, which makes the result independent of
    the input partitioning. Pieces that share a key because of null or duplicate ids are distributed across groups like
    any others. Empty input returns an empty result.
    """
    prepare_session(pieces_df.sparkSession)
    pieces_df = pieces_df.drop(*_PLACEMENT_COLUMNS)
    grouped_df = _assign_groups(pieces_df, group_pieces, seed)
    schema = StructType(
        [
            *pieces_df.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return grouped_df.groupBy("group").applyInArrow(
        lambda group: _place(group, sequence_tokens), schema
    )


def assemble_sequences(
    placed: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, count of non-padding ``tokens``, and list of ``pieces``.

    Expects the output of :func:`pack_pieces`, including ``ids``. Pieces with null or duplicate ids are listed like any
    others, extra columns are dropped, and empty input returns no sequences.
    """
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS parts"
    )
    concatenated_ids = F.expr(
        "aggregate(parts, binary(''), (so_far, part) -> concat(so_far, part.ids))"
    )
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_parts, F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids,
                4 * sequence_tokens,
                F.lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
            "tokens",
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Run first-fit bin packing in input order, and return the bin and offset of each item.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree, so finding
    and updating a bin takes logarithmic time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit into a sequence of {capacity}"
        )
    num_leaves = 1 << len(lengths).bit_length()
    max_free = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (max_free[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - max_free[node])
        max_free[node] -= length
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
    return bins, offsets


def _split_batch(
    encoder: Broadcast[TextEncoder],
    end_id: int,
    sequence_tokens: int,
    batch: pa.RecordBatch,
) -> dict:
    encoded = encoder.value.encode(batch["text"])
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    doc_tokens = encoded.lengths.astype(np.int64) + 1
    piece_counts = -(-doc_tokens // sequence_tokens)
    doc_indices = lengths_to_parent_indices(piece_counts)
    starts = concat_ranges(0, piece_counts) * sequence_tokens
    lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_tokens)
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (
                4 * lengths_to_offsets(lengths).astype(np.int32),
                ids.astype("<u4", copy=False),
            ),
        ),
    ]
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }


def _assign_groups(pieces_df: DataFrame, group_pieces: int, seed: int) -> DataFrame:
    """Assign each ``piece`` a ``copy`` number and a ``group``, and repartition to one partition per group."""
    key = F.xxhash64(F.lit(seed), "doc_id", "start", "length").alias("key")
    keyed_df = tabled(pieces_df.select(F.struct("*").alias("piece"), key))
    num_groups = max(1, -(-keyed_df.count() // group_pieces))

    # A piece with a unique key is always copy 1, so only pieces with duplicate keys need to be shuffled for ranking.
    numbered_df = keyed_df.withColumn("copy", F.lit(1).cast("long"))
    duplicate_keys_df = tabled(
        keyed_df.groupBy("key").count().filter("count > 1").select("key")
    )
    if not duplicate_keys_df.isEmpty():
        key_filter = BitmapFilter(duplicate_keys_df)
        candidates_df = key_filter.passing(keyed_df, ["key"]).selectExpr(
            "*",
            "xxhash64(to_json(piece)) AS content",
            "monotonically_increasing_id() AS position",
        )
        candidates_df = add_rank(
            tabled(candidates_df), ["content", "position"], ["key"], "copy"
        )
        numbered_df = key_filter.stopped(numbered_df, ["key"]).union(
            candidates_df.select(numbered_df.columns)
        )
    group_id = (
        F.pmod(F.xxhash64("key", "copy"), F.lit(num_groups)).cast("int").alias("group")
    )
    return numbered_df.select(group_id, "copy", "piece").repartitionById(
        num_groups, "group"
    )


def _place(group: pa.Table, sequence_tokens: int) -> pa.Table:
    pieces = pa.Table.from_struct_array(group["piece"])
    sort_keys = pieces.select(["length", "doc_id", "start"]).append_column(
        "copy", group["copy"]
    )
    order = pc.sort_indices(
        sort_keys,
        [
            ("length", "descending"),
            *((name, "ascending") for name in sort_keys.column_names[1:]),
        ],
    )
    placements = first_fit(pieces["length"].take(order).to_pylist(), sequence_tokens)
    bins, offsets = np.array(placements)[:, np.argsort(order)]
    # Each group's sequence ids start at its own multiple of 2 ** 32, so they are unique across groups.
    sequence_ids = (group["group"][0].as_py() << 32) + bins
    return pieces.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
