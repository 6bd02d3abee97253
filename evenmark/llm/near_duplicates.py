"""Near-duplicate detection using MinHash LSH with Bayesian pruning and exact verification.

1. Compute a signature for every text, and deduplicate texts with identical shingle sets to one representative.
2. Compare the signatures of representatives that share an LSH bucket. Connected candidate pairs form a candidate
   group (the ``neighbourhood`` column).
3. Fetch the texts of each candidate group once and verify them together. Large groups are hash-partitioned into blocks.
4. If a large group still has several components, search its buckets for the remaining edges, two blocks at a time.
   Blocks within the same component are never compared with each other.

Each task processes a bounded batch of texts (a ``tile``) and returns a spanning forest, so pairs are never
materialized as rows. The cost is linear in the number of mutual near-duplicates, and quadratic only for dissimilar
texts that share a bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.llm.arrays import iter_text_slices
from evenmark.llm.components import EDGE_SCHEMA, connected_components, with_components
from evenmark.llm.minhash import (
    SIGNATURE_BYTES,
    MinHashMatcher,
    connect_buckets,
    shingle_sets,
    compute_signatures,
)
from evenmark.llm.sieve import BitmapFilter, exclude_doc_ids
from evenmark.llm.tasks import MEGABYTE, select_id_and_text, map_texts
from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.workspace import release_tables, tabled

# Block capacity, as a number of texts or as bytes of text, whichever is reached first.
BLOCK_TEXTS = 512
BLOCK_BYTES = 16 * MEGABYTE

# Signatures are small, so a single task compares this many blocks of them.
SIGNATURE_BLOCKS = 64


def find_near_duplicates(
    docs: DataFrame,
    matcher: MinHashMatcher = MinHashMatcher(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` for each row.

    Null or blank texts have no shingles and never match. Rows with a null id never match either. Rows that share an id
    are treated as one document, linked to everything that any of them matches. The similarity threshold is inclusive.
    Texts are never truncated, other columns are ignored, and empty input gives empty output. ``block_texts`` only
    affects partitioning, never the result.
    """
    docs = select_id_and_text(docs)
    sketch_schema = "doc_id long, n_shingles long, text_bytes long, set_hash binary, signature binary"
    sketches = tabled(
        map_texts(docs, partial(_compute_sketches, matcher), sketch_schema)
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    load = F.greatest(F.max("text_bytes") / BLOCK_BYTES, F.lit(1 / block_texts))
    distinct_sets = valid_sketches.groupBy("set_hash", "n_shingles", "signature").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), load.alias("load")
    )
    distinct_sets = tabled(distinct_sets)

    buckets = tabled(_find_shared_buckets(distinct_sets, matcher))
    candidates = tabled(
        _build_candidate_groups(buckets, distinct_sets, matcher, block_texts)
    )
    total_load, max_blocks = candidates.selectExpr(
        "coalesce(sum(load), 0)", "coalesce(max(blocks), 0)"
    ).first()
    edges = _verify_candidates(
        docs, _plan_initial_tiles(candidates, int(total_load) + 1), matcher
    )
    if max_blocks > 1:
        edges = connected_components(edges)
        edges = edges.union(
            tabled(
                _verify_candidates(
                    docs, _plan_remaining_tiles(candidates, buckets, edges), matcher
                )
            )
        )

    duplicate_sets = distinct_sets.filter("copies > 1").selectExpr(
        "set_hash", "id AS linked_id"
    )
    exact_edges = null_safe_join(
        valid_sketches.selectExpr("doc_id AS id", "set_hash"),
        duplicate_sets,
        ["set_hash"],
        "inner",
    ).drop("set_hash")
    result = with_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", edges.union(exact_edges)
    )
    release_tables(distinct_sets, buckets, candidates)
    return result


def drop_near_duplicates(
    docs: DataFrame, matcher: MinHashMatcher = MinHashMatcher()
) -> DataFrame:
    """Keep only the original rows of the document with the smallest id in each :func:`find_near_duplicates` group."""
    return exclude_doc_ids(docs, find_near_duplicates(docs, matcher).filter("NOT kept"))


def _compute_sketches(matcher: MinHashMatcher, batch: pa.RecordBatch) -> dict:
    sets = shingle_sets(batch["text"], matcher.words_per_shingle)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.lengths,
        "text_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
        "set_hash": [xxhash.xxh3_128_digest(sets.at(i)) for i in range(len(batch))],
        "signature": [signature.tobytes() for signature in compute_signatures(sets)],
    }


def _find_shared_buckets(
    distinct_sets: DataFrame, matcher: MinHashMatcher
) -> DataFrame:
    """Return ``id``, ``band`` and ``bucket`` for LSH buckets with multiple members, plus their size and smallest id."""
    band_width = matcher.band_bytes
    banded = distinct_sets.selectExpr(
        "id", "signature", f"explode(sequence(0, {matcher.bands - 1})) AS band"
    ).selectExpr(
        "id",
        "band",
        f"xxhash64(band, substring(signature, band * {band_width} + 1, {band_width})) AS bucket",
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("id").alias("first_id")
    )
    shared = tabled(bucket_stats.filter("members > 1"))
    return (
        BitmapFilter(shared.select("bucket"))
        .passing(banded, ["bucket"])
        .join(shared.hint("shuffle_hash"), "bucket")
    )


def _build_candidate_groups(
    buckets: DataFrame,
    distinct_sets: DataFrame,
    matcher: MinHashMatcher,
    block_texts: int,
) -> DataFrame:
    """Return each candidate ``id`` with its ``load``, its group (``neighbourhood``) and the group's ``blocks`` count.

    A bucket too large for one task is not pruned here: all of its members go into the same group.
    """
    is_oversized = F.col("members") > block_texts
    n_tiles = buckets.count() // (SIGNATURE_BLOCKS * block_texts) + 1
    with_signatures = buckets.filter(~is_oversized).join(
        distinct_sets.hint("shuffle_hash"), "id"
    )
    tiled = with_signatures.select(
        "id",
        "bucket",
        "n_shingles",
        "signature",
        _hash_partition(n_tiles, "bucket").alias("tile"),
    )
    candidate_edges = tiled.groupBy("tile").applyInArrow(
        lambda tile: _find_candidate_edges(matcher, tile), EDGE_SCHEMA
    )
    components = connected_components(
        candidate_edges.union(
            buckets.filter(is_oversized).select("id", "first_id")
        ).distinct()
    )

    members = components.union(
        components.selectExpr("linked_id AS id", "linked_id").distinct()
    ).toDF("id", "neighbourhood")
    with_load = members.join(distinct_sets.select("id", "load"), "id")
    return with_group_aggregates(
        with_load,
        ["neighbourhood"],
        _block_count(F.sum("load"), F.count("*")).alias("blocks"),
    )


def _plan_initial_tiles(candidates: DataFrame, n_shared_tiles: int) -> DataFrame:
    """Assign candidates to tiles. Small groups share tiles; large ones are partitioned twice so their blocks overlap."""
    block_tiles = (
        F.xxhash64(
            "neighbourhood", F.lit(seed), _hash_partition("blocks", "id", F.lit(seed))
        )
        for seed in range(2)
    )
    tile_ids = F.when(F.col("blocks") > 1, F.array(*block_tiles)).otherwise(
        F.array(_hash_partition(n_shared_tiles, "neighbourhood"))
    )
    assignments = candidates.select("id", F.explode(tile_ids).alias("tile"))
    return assignments.selectExpr(
        "id", "tile", "id AS component", "0L AS block", "int(NULL) AS band"
    )


def _plan_remaining_tiles(
    candidates: DataFrame, buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Plan tiles covering all pairs in a large candidate group that share a bucket but are not yet connected.

    In each bucket, the largest (``main``) component occupies the last blocks, and all other components occupy the
    first ``loose`` blocks.
    """
    large_groups = candidates.filter("blocks > 1").join(components, "id", "left")
    labelled = large_groups.selectExpr(
        "id", "neighbourhood", "load", "blocks", "coalesce(linked_id, id) AS component"
    )
    members = tabled(labelled.join(buckets.select("id", "band", "bucket"), "id"))

    bucket_key = ["neighbourhood", "bucket"]
    component_stats = members.groupBy(*bucket_key, "component").agg(
        F.sum("load").alias("load"), F.count("*").alias("texts")
    )
    largest_component = F.expr("max(struct(load, texts, component)) AS main")
    bucket_stats = component_stats.groupBy(*bucket_key).agg(
        largest_component, F.sum("load").alias("load"), F.sum("texts").alias("texts")
    )
    unresolved_buckets = bucket_stats.filter("texts > main.texts").select(
        *bucket_key,
        F.expr("load <= 1 AS fits"),
        F.col("main.component").alias("main_component"),
        _block_count(F.col("main.load"), F.col("main.texts")).alias("main"),
        _block_count(F.expr("load - main.load"), F.expr("texts - main.texts")).alias(
            "loose"
        ),
    )
    members = null_safe_join(members, unresolved_buckets, bucket_key, "inner")

    in_main = F.col("component") == F.col("main_component")
    block = F.when(in_main, F.col("loose") + _hash_partition("main", "id")).otherwise(
        _hash_partition("loose", "id")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, F.col("loose")).otherwise(F.col("loose") + F.col("main")) - 1,
    )
    pair_tiles = F.transform(
        paired_blocks,
        lambda other: F.xxhash64(
            *bucket_key, F.least(block, other), F.greatest(block, other)
        ),
    )
    shared_tile = F.array(
        F.xxhash64("neighbourhood", "band", _hash_partition("blocks", "bucket"))
    )
    return members.select(
        "id",
        F.explode(F.when(F.col("fits"), shared_tile).otherwise(pair_tiles)).alias(
            "tile"
        ),
        "component",
        F.when(F.col("fits"), 0).otherwise(block).alias("block"),
        "band",
    )


def _block_count(load: Column, n_texts: Column) -> Column:
    return F.least(F.ceil(load), n_texts)


def _hash_partition(n_partitions: int | str, *keys: Column | str) -> Column:
    return F.pmod(
        F.xxhash64(*keys),
        F.lit(n_partitions) if isinstance(n_partitions, int) else n_partitions,
    )


def _verify_candidates(
    docs: DataFrame, tiles: DataFrame, matcher: MinHashMatcher
) -> DataFrame:
    """Join each text to its tiles, and return the verified edges that connect different components."""
    tiles = tabled(tiles)
    candidate_docs = BitmapFilter(tiles.select("id")).passing(docs, ["doc_id"])
    texts = candidate_docs.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set(F.make_valid_utf8("text")).alias("text")
    )
    tiled_texts = texts.join(tiles.hint("shuffle_hash"), "id").withColumn(
        "text", F.explode("text")
    )
    return tiled_texts.groupBy("tile").applyInArrow(
        lambda tile: _find_verified_edges(matcher, tile), EDGE_SCHEMA
    )


def _find_candidate_edges(matcher: MinHashMatcher, tile: pa.Table) -> pa.Table:
    ids = tile["id"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(-1, SIGNATURE_BYTES)
    filter_pairs = partial(matcher.plausible, signatures, tile["n_shingles"].to_numpy())
    return _to_forest_edges(
        ids,
        connect_buckets(tile["bucket"].to_numpy(), _initial_roots(ids), filter_pairs),
    )


def _find_verified_edges(matcher: MinHashMatcher, tile: pa.Table) -> pa.Table:
    sets, signatures = [], []
    for texts in tile["text"].chunks:
        for text_slice in iter_text_slices(texts, MEGABYTE):
            shingles = shingle_sets(texts[text_slice], matcher.words_per_shingle)
            sets += np.split(shingles.values, shingles.offsets[1:-1])
            signatures.append(compute_signatures(shingles))
    components = tile["component"].to_numpy()
    band = tile["band"][0].as_py()
    bands = range(matcher.bands) if band is None else [band]
    roots = matcher.connect(
        sets,
        np.concatenate(signatures),
        _initial_roots(components),
        tile["block"].to_numpy(),
        bands,
    )
    return _to_forest_edges(components, roots)


def _initial_roots(ids: np.ndarray) -> np.ndarray:
    _, first_indices, inverse = np.unique(ids, return_index=True, return_inverse=True)
    return first_indices[inverse]


def _to_forest_edges(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    unique_ids, first_indices = np.unique(ids, return_index=True)
    root_ids = ids[roots[first_indices]]
    return pa.table({"id": unique_ids, "linked_id": root_ids}).filter(
        unique_ids != root_ids
    )
