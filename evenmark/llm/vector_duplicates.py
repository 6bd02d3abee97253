"""Near copies among embeddings, by int8 tile products with rigorous error bounds.

Unit vectors are rounded to 8-bit codes. If rounding moves two vectors by ``e`` and ``f``, their cosine differs
from the product of the codes by at most ``e + f + e * f``. Only the pairs that this leaves possibly above the
threshold are computed in double precision, so the result equals an exact comparison of everything.

Each label is cut into blocks, and a tile compares two of them. Only codes are sent to all of a vector's tiles; the
full vector follows to those where it has a possible partner. A tile returns one row per vector, never pairs. The
products are quadratic in a label's distinct vectors, so for billions of rows use cluster ids as labels.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.llm.components import union_pairs, with_components
from evenmark.llm.tasks import MEGABYTE, prepare_session
from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.operators.skew import task_count
from evenmark.workspace import release_tables, tabled

# Full precision costs far more per pair, so it works on smaller blocks, which spreads a dense cluster over more tasks.
VECTORS_PER_BLOCK = 4096
VERIFY_BLOCK_VECTORS = 512

# A vector is shuffled once per block of its label. So once a label has ample blocks to keep a cluster busy, its blocks
# grow instead, for as long as two of them fit into a task.
AMPLE_BLOCKS = 64
MAX_BLOCK_VECTORS = 1 << 16
MAX_BLOCK_BYTES = 32 * MEGABYTE

# The most numbers that a task holds in one working array.
MAX_BATCH_ELEMENTS = 1 << 20

# Covers the rounding of the floating-point arithmetic in which the bounds themselves are computed.
BOUND_TOLERANCE = 1e-9

_MAX_CODE = 127
_TILE_KEY = ("label", "dimensions", "low_block", "high_block")
_DIGEST_SCHEMA = "digest struct<high: long, low: long>"


class Quantised(NamedTuple):
    """Unit vectors as ``codes`` times ``scales``, and how far that lies from each of them."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def rows(self, first: int, end: int) -> "Quantised":
        return Quantised(*(part[first:end] for part in self))


def quantise(units: np.ndarray) -> Quantised:
    """Round each unit vector to int8, with a scale of its own."""
    scales = np.abs(units).max(axis=1) / _MAX_CODE
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    return Quantised(
        codes, scales, np.linalg.norm(units - codes * scales[:, None], axis=1)
    )


def cosine_upper_bounds(left: Quantised, right: Quantised) -> np.ndarray:
    """For every pair of a left and a right vector, a number that their cosine cannot exceed."""
    # NumPy multiplies matrices fast only as floats. These hold every partial sum of the codes exactly.
    exact = np.float32 if left.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    ceilings = (left.codes.astype(exact) @ right.codes.astype(exact).T) * np.outer(
        left.scales, right.scales
    )
    ceilings += np.outer(1 + left.errors, 1 + right.errors)
    return ceilings - (1 - BOUND_TOLERANCE)


def find_similar_vectors(
    vectors: DataFrame, threshold: float, block_vectors: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """For every row of ``vec_id``, ``embedding`` and ``label``: its ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their labels and lengths are equal and their cosine is at least ``threshold``. A row links
    with nothing if its id, label or vector is null, or the vector is empty, zero or has a null or non-finite
    component. Repeated rows link with each other, and rows that share an id share a component. Other columns
    are ignored, and an empty table gives an empty result.
    """
    if threshold > 1:
        raise ValueError("no cosine is above 1")
    prepare_session(vectors.sparkSession)
    usable = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
                AND forall(embedding, x -> abs(x) < double('infinity'))"""
    digest = (
        "struct(xxhash64(label, embedding) AS high, xxhash64(embedding, label) AS low)"
    )
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
    rows = rows.selectExpr("*", f"IF({usable}, {digest}, NULL) AS digest")
    equal = rows.filter("digest IS NOT NULL").groupBy("digest", "label", "embedding")
    coded = F.arrow_udf(_encode, "struct<codes: binary, scale: double, error: double>")(
        "embedding"
    ).alias("coded")
    distinct = tabled(
        equal.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select(
            "*", coded
        )
    )

    def per_tile(
        members: DataFrame, compare: Callable[[pa.Table, float], pa.Table], columns: str
    ) -> DataFrame:
        tiles = members.repartition(task_count(distinct), *_TILE_KEY).groupBy(
            *_TILE_KEY
        )
        return tiles.applyInArrow(
            lambda tile: compare(tile.sort_by("block"), threshold),
            f"{_DIGEST_SCHEMA}, {columns}",
        )

    hopeful = per_tile(
        _build_tiles(distinct, block_vectors),
        _prefilter_tile,
        "block long, low_block long, high_block long",
    )
    completed = hopeful.join(distinct.hint("merge"), "digest").withColumn(
        "dimensions", F.size("embedding")
    )
    found = tabled(
        per_tile(completed, _verify_tile, "id long, linked_id long, n_links long")
    )

    own_copies = distinct.filter("copies > 1").selectExpr(
        "digest", "id", "copies - 1 AS n_links"
    )
    degrees = (
        found.drop("linked_id")
        .union(own_copies)
        .groupBy("digest", "id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    counted = tabled(
        null_safe_join(rows.select("vec_id", "digest"), degrees, ["digest"]).drop(
            "digest"
        )
    )
    links = found.select("id", "linked_id").union(counted.select("vec_id", "id"))
    result = with_components(
        counted.selectExpr("vec_id", "coalesce(n_links, 0) AS n_links"), "vec_id", links
    )
    release_tables(distinct, found)
    return result


def _build_tiles(distinct: DataFrame, block_vectors: int) -> DataFrame:
    """Each vector's codes once for every block of its label that its own block has to meet."""
    sized = distinct.selectExpr(
        "digest", "label", "coded", "length(coded.codes) AS dimensions"
    )
    counted = with_group_aggregates(
        sized,
        ["label", "dimensions"],
        _block_count(F.count("*"), block_vectors).alias("blocks"),
    )
    met = counted.selectExpr(
        "*",
        "pmod(digest.low, blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return met.selectExpr(
        "* EXCEPT (blocks, other)",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )


def _block_count(vectors: Column, block_vectors: int) -> Column:
    fitting = F.least(F.lit(MAX_BLOCK_VECTORS), MAX_BLOCK_BYTES / F.col("dimensions"))
    return F.greatest(
        F.least(F.ceil(vectors / block_vectors), F.lit(AMPLE_BLOCKS)),
        F.ceil(vectors / fitting),
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles, scaled by a power of two so that no square overflows."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _encode(embeddings: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(embeddings).to_numpy()
    codes = np.empty(len(lengths), object)
    scales = np.empty(len(lengths))
    errors = np.empty(len(lengths))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = _to_scaled_matrix(embeddings.take(rows))
        own_codes, scales[rows], errors[rows] = quantise(
            values / np.linalg.norm(values, axis=1, keepdims=True)
        )
        codes[rows] = np.fromiter(map(np.ndarray.tobytes, own_codes), object)
    return pa.StructArray.from_arrays(
        [pa.array(codes, pa.binary()), scales, errors], ["codes", "scale", "error"]
    )


def _iter_candidate_pairs(tile: pa.Table, threshold: float) -> Iterator[np.ndarray]:
    """Batches of the pairs that the codes cannot rule out: between the tile's two blocks, or within its only one."""
    codes, scales, errors = tile["coded"].flatten()
    matrix = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(tile), -1)
    quantised = Quantised(matrix, scales.to_numpy(), errors.to_numpy())
    blocks = tile["block"].to_numpy()
    left_end = np.searchsorted(blocks, tile["low_block"][0].as_py(), side="right")
    right_start = np.searchsorted(blocks, tile["high_block"][0].as_py())
    side = min(
        math.isqrt(MAX_BATCH_ELEMENTS), MAX_BATCH_ELEMENTS // matrix.shape[1] + 1
    )
    for top in range(0, left_end, side):
        left = quantised.rows(top, min(top + side, left_end))
        for first_right in range(max(top, right_start), len(tile), side):
            ceilings = cosine_upper_bounds(
                left, quantised.rows(first_right, first_right + side)
            )
            pairs = np.argwhere(ceilings >= threshold) + (top, first_right)
            yield pairs[pairs[:, 0] < pairs[:, 1]]


def _prefilter_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Cut a tile into smaller ones, and list each vector for those in which it has a possible partner."""
    # A repeated task may get its rows in another order, and still has to cut the same parts.
    tile = tile.take(
        np.lexsort(
            [key.to_numpy() for key in (*tile["digest"].flatten(), tile["block"])]
        )
    )
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    parts = np.arange(len(tile)) // VERIFY_BLOCK_VECTORS + (
        tile["block"].to_numpy() != low
    )
    has_partner_in = np.zeros((len(tile), parts[-1] + 1), bool)
    for pairs in _iter_candidate_pairs(tile, threshold):
        has_partner_in[pairs, parts[pairs[:, ::-1]]] = True
    rows, partners = np.nonzero(has_partner_in)
    # The parts of each tile are numbered from a multiple of 2 ** 16 of its own.
    own, other = np.stack([parts[rows], partners]) + (
        (high * (high + 1) // 2 + low) << 16
    )
    blocks = {
        "block": own,
        "low_block": np.minimum(own, other),
        "high_block": np.maximum(own, other),
    }
    return pa.table({"digest": tile["digest"].take(rows), **blocks})


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    values = _to_scaled_matrix(tile["embedding"].combine_chunks())
    copies = tile["copies"].to_numpy()
    squares = np.einsum("ij,ij->i", values, values)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for possible in _iter_candidate_pairs(tile, threshold):
        for pairs in np.array_split(
            possible, len(possible) * values.shape[1] // MAX_BATCH_ELEMENTS + 1
        ):
            products = np.einsum("ij,ij->i", values[pairs[:, 0]], values[pairs[:, 1]])
            left, right = pairs[
                products / np.sqrt(squares[pairs].prod(axis=1)) >= threshold
            ].T
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = union_pairs(roots, left, right)
    result = {
        "digest": tile["digest"],
        "id": tile["id"],
        "linked_id": tile["id"].take(roots),
        "n_links": n_links,
    }
    return pa.table(result).filter(n_links > 0)
