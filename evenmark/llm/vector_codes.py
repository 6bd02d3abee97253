"""Compress embeddings to a few bytes each with product quantisation.

A vector is split into equal-length subvectors, and each is replaced by the index of the nearest centroid in its
subspace's codebook. Codebooks are fitted to all vectors with k-means. All arithmetic is on integers, so the codes do
not depend on partitioning. Each iteration shuffles only the per-task partial sums, which are the size of the codebooks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.llm.grid_search import MAX_CACHE_BYTES, GridSearch
from evenmark.llm.tasks import prepare_session, use_system_memory_pool
from evenmark.operators.joins import with_group_aggregates
from evenmark.operators.reshape import union_by_name
from evenmark.sources.stored import publish, read_stored_table
from evenmark.workspace import release_tables, tabled

SCALE = 4096
NUM_SUBVECTORS = 8
CODEBOOK_SIZE = 16
NUM_ITERATIONS = 6

# A centroid index is stored in one byte.
MAX_CODEBOOK_SIZE = 256

# Distances cannot overflow 64 bits as long as a vector's dimension times its largest squared component is below this.
_MAX_SQUARED_NORM = 2.0**59


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids in units of ``1 / scale``, with ``entries`` indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    dimension: int
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return (
            self.entries[range(len(code)), list(code)].ravel()[: self.dimension]
            / self.scale
        )

    def sha256(self) -> str:
        """Return a digest of the comma-separated decimal components, used to identify which codes are compatible."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the codebooks as a new version of the table at ``path``."""
        row = {
            "entries": self.entries.tolist(),
            "dimension": self.dimension,
            "scale": self.scale,
        }
        schema = "entries array<array<array<long>>>, dimension long, scale long"
        publish(spark.createDataFrame(pa.Table.from_pylist([row]), schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load the latest codebooks saved at ``path``."""
        row = read_stored_table(spark, path).first()
        return cls(np.array(row.entries, np.int64), row.dimension, row.scale)


def compress_vectors(
    vectors: DataFrame,
    parts: int = NUM_SUBVECTORS,
    codebook_size: int = CODEBOOK_SIZE,
    rounds: int = NUM_ITERATIONS,
    scale: int = SCALE,
) -> tuple[Codebooks, DataFrame]:
    """Fit codebooks to ``vec_id``, ``embedding`` and ``label`` rows, and return them with :func:`encode_vectors` output.

    Each component ``x`` is quantised to ``floor(scale * x)``. Centroids are initialised from the vectors with the
    smallest ids, or from all vectors if there are fewer than ``codebook_size``; null ids sort last, and ties are broken
    by vector. Each iteration sets a centroid to the floored mean of its assigned subvectors, if it has any.

    The dimension is the most common vector length, preferring the shorter on a tie, and is zero-padded to a multiple
    of ``parts``. If no vector can be encoded, for example because the input is empty, the codebooks are empty.
    """
    if not 0 < codebook_size <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"a codebook has 1 to {MAX_CODEBOOK_SIZE} entries, not {codebook_size}"
        )
    quantised = tabled(_quantise_vectors(vectors, scale))
    codebooks = _init_codebooks(quantised, parts, codebook_size, scale)
    for _ in range(rounds if codebooks.dimension else 0):
        codebooks = _update_centroids(quantised, codebooks)
    codes = _encode(quantised, codebooks)
    release_tables(quantised)
    return codebooks, codes


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return ``vec_id``, ``label``, ``code`` (one byte per subvector) and the squared ``error`` in integer units.

    Ties go to the lowest centroid index. ``label_error`` is the total error per label, with null labels as one group;
    it is null on overflow. Rows whose vector is null, or has a null or non-finite component, are dropped. A vector that
    is empty, does not match the codebook dimension, or is too large for 64-bit distances keeps its row with a null code
    and error. Duplicate rows are retained, and other columns are ignored.
    """
    return _encode(_quantise_vectors(vectors, codebooks.scale), codebooks)


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    prepare_session(vectors.sparkSession)
    finite = vectors.filter(
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    max_magnitude = f"greatest(double(array_max(embedding)), -double(array_min(embedding))) * {scale:d} + 1"
    in_range = f"size(embedding) * pow({max_magnitude}, 2) < {_MAX_SQUARED_NORM}D"
    vector_sql = f"IF({in_range}, transform(embedding, x -> int(floor(double(x) * {scale:d}))), NULL)"
    length_sql = f"IF({in_range}, size(embedding), 0) AS length"
    return finite.selectExpr("vec_id", "label", f"{vector_sql} AS vector", length_sql)


def _valid_dimension_sql(dimension: int) -> str:
    return f"length = {dimension} AND length > 0"


def _init_codebooks(
    quantised: DataFrame, parts: int, codebook_size: int, scale: int
) -> Codebooks:
    most_common = (
        quantised.filter("length > 0")
        .groupBy("length")
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0, scale)
    seed_rows = (
        quantised.filter(_valid_dimension_sql(most_common.length))
        .orderBy(F.asc_nulls_last("vec_id"), "vector")
        .take(codebook_size)
    )
    return Codebooks(
        _split_subvectors(np.array([row.vector for row in seed_rows]), parts),
        most_common.length,
        scale,
    )


def _update_centroids(quantised: DataFrame, codebooks: Codebooks) -> Codebooks:
    vectors = quantised.filter(_valid_dimension_sql(codebooks.dimension)).select(
        "vector"
    )
    partial_sums = vectors.mapInArrow(
        partial(_sum_by_centroid, codebooks), "component long, total long, members long"
    )
    totals = partial_sums.groupBy("component").agg(
        F.expr("sum(CAST(total AS decimal(28)))"), F.sum("members")
    )
    centroids = codebooks.entries.copy()
    for component, total, count in totals.collect():
        centroids.flat[component] = int(total) // count
    return Codebooks(centroids, codebooks.dimension, codebooks.scale)


def _encode(quantised: DataFrame, codebooks: Codebooks) -> DataFrame:
    keyed = quantised.selectExpr("struct(vec_id, label) AS owner", "vector", "length")
    schema = keyed.selectExpr(
        "owner", "binary(NULL) AS code", "bigint(NULL) AS error"
    ).schema
    is_encodable = _valid_dimension_sql(codebooks.dimension)
    encoded = keyed.filter(is_encodable).mapInArrow(
        partial(_encode_batches, codebooks), schema
    )
    codes = tabled(
        union_by_name(
            [encoded, keyed.filter(f"NOT ({is_encodable})").select("owner")]
        ).select("owner.*", "code", "error")
    )
    return with_group_aggregates(
        codes, ["label"], F.expr("try_sum(error) AS label_error")
    )


def _split_subvectors(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Zero-pad and split row vectors into an array indexed by (subspace, row, component)."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % parts)])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), parts, -1).swapaxes(0, 1), np.int64
    )


def _assign_centroids(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each batch with its subvectors, their nearest centroids and the distances, indexed by (subspace, row)."""
    use_system_memory_pool()
    parts, searchers = len(codebooks.entries), []
    for batch in batches:
        searchers = searchers or [
            GridSearch(codebook, memo_bytes=MAX_CACHE_BYTES * NUM_SUBVECTORS // parts)
            for codebook in codebooks.entries
        ]
        subvectors = _split_subvectors(
            batch["vector"].flatten().to_numpy().reshape(len(batch), -1), parts
        )
        nearest, distances = np.stack(
            [
                searcher.nearest(queries)
                for searcher, queries in zip(searchers, subvectors)
            ],
            axis=1,
        )
        yield batch, subvectors, nearest, distances


def _sum_by_centroid(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros_like(codebooks.entries)
    counts = np.zeros_like(codebooks.entries)
    for _, subvectors, nearest, _ in _assign_centroids(codebooks, batches):
        for subspace, assignments in enumerate(nearest):
            np.add.at(totals[subspace], assignments, subvectors[subspace])
            counts[subspace] += np.bincount(assignments, minlength=totals.shape[1])[
                :, None
            ]
    non_empty = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "component": non_empty,
            "total": totals.flat[non_empty],
            "members": counts.flat[non_empty],
        }
    )


def _encode_batches(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, _, nearest, distances in _assign_centroids(codebooks, batches):
        code_buffer = pa.py_buffer(nearest.T.astype(np.uint8).tobytes())
        codes = pa.Array.from_buffers(
            pa.binary(len(nearest)), len(batch), [None, code_buffer]
        ).cast(pa.binary())
        yield pa.record_batch(
            {"owner": batch["owner"], "code": codes, "error": distances.sum(axis=0)}
        )
