"""Test near-duplicate detection against an exact all-pairs comparison."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from evenmark.llm.minhash import (
    BATCH_BYTES,
    MinHashMatcher,
    connect_buckets,
    shingle_sets,
    compute_signatures,
)
from evenmark.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from evenmark.llm.queries import NEAR_DUPLICATE_THRESHOLD, near_copy_groups
from tests.helpers import (
    assert_rows_equal,
    sort_rows,
    simulate_executor_loss,
    collect_sorted,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    replace_random_words,
    generate_words,
    save,
    run_reference_sql,
)


def make_numbered_text(prefix: str, start: int, n_shingles: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + n_shingles + 4))


@pytest.fixture(scope="module")
def texts():
    """Variants of one text (only some match), a transitive chain, duplicates, borderline pairs and edge cases."""
    rng = random.Random(5)
    base_words = generate_words(rng, 150)
    variants = [
        replace_random_words(rng, base_words, rng.randint(0, 5)) for _ in range(90)
    ]
    near_duplicates = [f"{text} end" for text in variants[:25]]
    chain = [make_numbered_text("c", 4 * step, 60) for step in range(25)]
    borderline = [
        make_numbered_text("t", 0, 85),
        make_numbered_text("t", 0, 100),
        make_numbered_text("u", 0, 84),
        make_numbered_text("u", 0, 99),
    ]
    corpus = [
        *variants,
        *near_duplicates,
        *chain,
        *borderline,
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "two wordS again",
        *["One"] * 30,
    ]
    rng.shuffle(corpus)
    return corpus


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = near_copy_groups(spark, sample_dir)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    simulate_executor_loss(spark)
    assert_rows_equal(
        collect_sorted(result_df), run_reference_sql(sample_dir, "near_copy_groups")
    )


@pytest.mark.parametrize(
    "block_texts", [1024, 8], ids=["whole neighbourhoods", "small blocks"]
)
def test_components_match_reference_regardless_of_block_size(
    spark, texts, tmp_path, block_texts
):
    docs = make_documents_df(spark, enumerate(texts))
    result_df = find_near_duplicates(
        docs, MinHashMatcher(NEAR_DUPLICATE_THRESHOLD), block_texts
    )
    assert_rows_equal(
        collect_sorted(result_df),
        run_reference_sql(save(tmp_path, documents=docs), "near_copy_groups"),
    )


def test_handles_null_ids_duplicate_rows_and_very_long_texts(spark):
    long_text = make_numbered_text("w", 0, 200_000)
    same_prefix_text = make_numbered_text("w", 0, 100_000) + make_numbered_text(
        " v", 0, 99_996
    )
    rows = [
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (3, None),
        (4, ""),
        (5, "c"),
        (5, "a b"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*rows, (6, long_text), (7, f"{long_text} more"), (8, same_prefix_text)],
        )
    )
    expected = [
        (1, 1, 1, True),
        (None, 1, None, True),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]
    expected += [(2, 1, 1, False), (5, 1, 1, False)] * 2
    expected += [(6, 200_000, 6, True), (7, 200_001, 6, False), (8, 200_000, 8, True)]
    assert collect_sorted(find_near_duplicates(docs)) == sort_rows(expected)
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 5, 7)")
    )


def test_handles_empty_input(spark):
    assert collect_sorted(find_near_duplicates(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
@pytest.mark.parametrize("miss_probability", [1e-2, 1e-5])
def test_false_negative_rate_at_threshold_is_within_bound(threshold, miss_probability):
    matcher = MinHashMatcher(threshold, miss_probability=miss_probability)
    p_match = threshold + (1 - threshold) / 256
    counts = range(BATCH_BYTES + 1)
    batch_pmf = [
        math.comb(BATCH_BYTES, k) * p_match**k * (1 - p_match) ** (BATCH_BYTES - k)
        for k in counts
    ]
    unpruned_mass = np.ones(1)
    for min_matches in matcher.least_matches:
        unpruned_mass = np.convolve(unpruned_mass, batch_pmf)
        unpruned_mass[:min_matches] = 0
    assert (
        1 - unpruned_mass.sum() + (1 - p_match**matcher.band_bytes) ** matcher.bands
        <= miss_probability
    )


def test_signature_agreement_is_binomial_and_dissimilar_pairs_are_pruned():
    texts = [
        make_numbered_text(f"g{group}w", start, 90)
        for group in range(400)
        for start in (0, 10, 30)
    ]
    shingles = shingle_sets(pa.array(texts), 5)
    signatures = compute_signatures(shingles)
    base_indices = np.arange(0, len(texts), 3)
    agreement = (signatures[base_indices] == signatures[base_indices + 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(math.sqrt(0.8 * 0.2 / 256), rel=0.15)
    candidate_counts = [
        len(
            MinHashMatcher().plausible(
                signatures, shingles.lengths, base_indices, base_indices + step
            )[0]
        )
        for step in (1, 2)
    ]
    assert candidate_counts == [400, 0]


def test_bucket_of_mutual_near_duplicates_needs_one_comparison_per_row():
    comparison_counts = []

    def accept_all(left, right):
        comparison_counts.append(len(left))
        return left, right

    assert not connect_buckets(np.zeros(2000), np.arange(2000), accept_all).any()
    assert sum(comparison_counts) == 1999


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="between 0 and 1"):
        MinHashMatcher(85)
