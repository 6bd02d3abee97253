"""Tests for near-duplicate vector detection against an exact all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evenmark.llm import vector_duplicates
from evenmark.llm.queries import COSINE_THRESHOLD, similar_vector_groups
from evenmark.llm.vector_duplicates import (
    cosine_upper_bounds,
    find_similar_vectors,
    quantise,
)
from tests.helpers import assert_rows_equal, make_df, sort_rows, collect_sorted
from tests.llm.corpora import with_conflicting_columns, save, run_reference_sql

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Return clusters with cosine similarities near the threshold, a heavily duplicated vector, and invalid vectors."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    vectors = [
        (centres[n % 6] + rng.normal(scale=0.33, size=16)).tolist() for n in range(240)
    ]
    invalid_vectors = [
        None,
        [0.0] * 16,
        *(
            [invalid_value, *vectors[0][1:]]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    labelled = [(vector, (1, 1, 1, 2, None)[n % 5]) for n, vector in enumerate(vectors)]
    labelled += [(vector, 1) for vector in [vectors[0]] * 100 + invalid_vectors * 2]
    return [
        (n, *labelled[index])
        for n, index in enumerate(rng.permutation(len(labelled)).tolist())
    ]


def test_query_matches_reference_sql(spark, rows, tmp_path):
    data_dir = save(
        tmp_path,
        embeddings=with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA)),
    )
    result_df = similar_vector_groups(spark, data_dir)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_rows_equal(
        collect_sorted(result_df), run_reference_sql(data_dir, "similar_vector_groups")
    )


@pytest.mark.parametrize("ample_blocks", [64, 3], ids=["as asked for", "grown"])
def test_small_blocks_count_each_link_once(
    crowded, rows, tmp_path, monkeypatch, ample_blocks
):
    monkeypatch.setattr(vector_duplicates, "AMPLE_BLOCKS", ample_blocks)
    vectors_df = make_df(crowded, rows, VECTOR_SCHEMA)
    expected = run_reference_sql(
        save(tmp_path, embeddings=vectors_df), "similar_vector_groups"
    )
    assert_rows_equal(
        collect_sorted(
            find_similar_vectors(vectors_df, COSINE_THRESHOLD, block_vectors=9)
        ),
        expected,
    )


def test_block_size_for_large_labels_is_capped_to_fit_in_one_task(spark):
    sizes = [
        (10, 64, 1),
        (100_000, 64, 25),
        (4_000_000, 64, 64),
        (2**26, 64, 1024),
        (2**26, 4096, 8192),
    ]
    label_sizes_df = make_df(spark, sizes, "vectors long, dimensions int, blocks long")
    block_count = vector_duplicates._block_count(
        F.col("vectors"), vector_duplicates.VECTORS_PER_BLOCK
    )
    assert collect_sorted(label_sizes_df.withColumn("blocks", block_count)) == sizes


def test_dense_cluster_spanning_many_tasks_counts_each_link_once(spark):
    vectors = (1 + np.random.default_rng(4).normal(scale=0.3, size=(2500, 16))).astype(
        np.float32
    )
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    vectors_df = make_df(
        spark,
        ((n, vector, 1) for n, vector in enumerate(vectors.tolist())),
        VECTOR_SCHEMA,
    )
    actual = collect_sorted(
        find_similar_vectors(vectors_df, COSINE_THRESHOLD, block_vectors=1300),
        "vec_id",
        "n_links",
    )
    assert actual == list(
        enumerate((unit_vectors @ unit_vectors.T >= COSINE_THRESHOLD).sum(axis=1) - 1)
    )


@pytest.mark.parametrize("blocks", [1, 2])
def test_tile_splitting_is_independent_of_row_order(blocks):
    rng = np.random.default_rng(5)
    count = 3 * vector_duplicates.VERIFY_BLOCK_VECTORS
    tile = pa.table(
        {
            "digest": [{"high": n % 7, "low": n // 7} for n in range(count)],
            "coded": vector_duplicates._encode(
                pa.array(rng.normal(1, 0.5, (count, 16)).tolist())
            ),
            "block": np.arange(count) % blocks,
            "low_block": [0] * count,
            "high_block": [blocks - 1] * count,
        }
    )
    permuted_tiles = (
        tile.take(rng.permutation(count)).sort_by("block") for _ in range(2)
    )
    first, second = (
        vector_duplicates._prefilter_tile(permuted, COSINE_THRESHOLD).flatten()
        for permuted in permuted_tiles
    )
    sort_keys = [(name, "ascending") for name in first.column_names]
    assert len(first) and first.sort_by(sort_keys).equals(second.sort_by(sort_keys))


def test_handles_threshold_ties_mixed_dimensions_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, [3.0, 4.0], 1),
        (2, [0.0, 1e30], 1),
        (3, [3.0, 4.0, 0.0], 1),
        (4, [], 1),
        (None, [3.0, 4.0], 1),
    ]
    rows += [(5, [1.0] * 5000, 1)] * 2
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (None, 0, None, True),
    ]
    assert collect_sorted(
        find_similar_vectors(make_df(spark, rows, VECTOR_SCHEMA), 0.8)
    ) == sort_rows(expected + [(5, 1, 5, True)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(find_similar_vectors(make_df(spark, [], VECTOR_SCHEMA), 0.9))
        == []
    )


@pytest.mark.parametrize("dimensions", [2, 64, 3000])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    vectors = np.random.default_rng(dimensions).laplace(size=(300, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = quantise(unit_vectors)
    gaps = cosine_upper_bounds(quantised, quantised) - unit_vectors @ unit_vectors.T
    assert quantised.codes.dtype == np.int8
    assert 0 <= gaps.min() and gaps.max() < 0.06
