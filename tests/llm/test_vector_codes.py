"""Tests for vector codes against a brute-force, pure-Python implementation of product quantisation."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from evenmark.llm.grid_search import GridSearch
from evenmark.llm.queries import embedding_codes
from evenmark.llm.vector_codes import Codebooks, compress_vectors, encode_vectors
from tests.helpers import make_df, sort_rows, simulate_executor_loss, collect_sorted
from tests.llm.corpora import with_conflicting_columns, save

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def nearest(subvector: list[int], codebook: list[list[int]]) -> tuple[int, int]:
    """Return the squared distance to the nearest centroid and its index in the codebook."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def reference_vector_codes(rows: list[tuple]) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows = sort_rows(
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    )
    width = len(valid_rows[0][1]) // 8
    codebooks, assignments = [], []
    for start in range(0, 8 * width, width):
        subvectors = [vector[start : start + width] for _, vector, _ in valid_rows]
        codebook = subvectors[:16]
        for _ in range(6):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[nearest(subvector, codebook)[1]].append(subvector)
            codebook = [
                [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks += [component for centroid in codebook for component in centroid]
        assignments.append([nearest(subvector, codebook) for subvector in subvectors])
    codes = [
        "".join(f"{index:02x}" for _, index in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    errors = [
        sum(distance for distance, _ in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    return sort_rows(
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    )


def integer_points_strategy(max_points: int):
    return arrays(
        np.int64,
        st.tuples(st.integers(1, max_points), st.just(3)),
        elements=st.integers(-6, 6),
    )


@given(
    integer_points_strategy(9),
    integer_points_strategy(40),
    st.sampled_from([None, 1, 2, 5, 100]),
    st.sampled_from([1, 200, 10_000]),
)
def test_grid_search_is_exact_with_ties_for_any_cell_width_and_cache_size(
    centroids, points, cell_width, cache_bytes
):
    search = GridSearch(centroids, cell_width, cache_bytes)
    for batch in (points, points[::-1]):
        indexes, distances = search.nearest(batch)
        assert list(zip(distances, indexes)) == [
            nearest(point, centroids.tolist()) for point in batch.tolist()
        ]


def test_cell_cache_skips_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(13)
    centroids = rng.integers(-4000, 4000, (16, 8))
    search = GridSearch(centroids)
    for _ in range(10):
        search.nearest(
            centroids[rng.integers(0, 16, 2000)] + rng.integers(-300, 300, (2000, 8))
        )
    assert search.cells < search.points / 50
    assert search.distances < search.points * 16 / 3


def test_codes_match_reference_on_edge_case_rows(either, tmp_path):
    rng = random.Random(13)
    component_values = [-1.0, -0.5, -1e-9, 0.0, 1 / 4096, 0.5, 1.0]
    vectors = (
        [rng.choices(component_values, k=16) for _ in range(120)]
        + [[0.25] * 16] * 60
        + [[0.0] * 16, [9000.0] * 16]
    )
    vectors += [
        None,
        *(
            [invalid_value, *[0.5] * 15]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ] * 3
    ids = rng.sample(range(-20, 300), len(vectors))
    rows = [
        (vec_id, vector, rng.choice([1, 1, 1, 2, None]))
        for vec_id, vector in zip(ids, vectors)
    ]
    rows += [
        (None, vectors[0], 3),
        (-30, vectors[1], 1),
        (-30, vectors[2], 1),
        (-30, vectors[2], 1),
        (-40, None, 4),
    ]
    codes_df = embedding_codes(
        either,
        save(
            tmp_path,
            embeddings=with_conflicting_columns(make_df(either, rows, VECTOR_SCHEMA)),
        ),
    )
    codes_df.collect()
    simulate_executor_loss(either)
    assert collect_sorted(codes_df) == reference_vector_codes(rows)


def test_codes_match_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    assert collect_sorted(embedding_codes(spark, sample_dir)) == reference_vector_codes(
        list(zip(*table.to_pydict().values()))
    )


def test_small_input_is_encoded_losslessly_and_invalid_vectors_get_null_codes(
    spark, tmp_path
):
    valid_rows = [(1, [0.5, 1.0, -2.0], 1), (2, [0.25, 1.0, 3.0], 1)]
    invalid_rows = [(0, [], 1), (3, [1.0], 1), (4, [1e30, 0.0, 0.0], 2)]
    codebooks, codes_df = compress_vectors(
        make_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA), parts=2, rounds=1
    )
    assert collect_sorted(codes_df, "vec_id", "code", "error", "label_error") == [
        (0, None, None, 0),
        (1, b"\0\0", 0, 0),
        (2, b"\1\1", 0, 0),
        (3, None, None, 0),
        (4, None, None, None),
    ]

    codebooks.save(spark, str(tmp_path))
    loaded = Codebooks.load(spark, str(tmp_path))
    (encoded_row,) = encode_vectors(
        make_df(spark, [(9, [0.5, 1.0, 2.0], None)], VECTOR_SCHEMA), loaded
    ).collect()
    assert (loaded.decode(encoded_row.code).tolist(), encoded_row.error) == (
        [0.5, 1.0, 3.0],
        4096**2,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [math.nan] * 8, 1)]])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    codebooks, codes_df = compress_vectors(make_df(spark, rows, VECTOR_SCHEMA))
    assert codes_df.collect() == [] and codebooks.entries.size == 0
