"""Test exact deduplication against a reference that groups by text."""

from evenmark.llm import exact_duplicates
from evenmark.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from evenmark.llm.queries import exact_copy_groups
from tests.helpers import assert_rows_equal, sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    save,
    run_reference_sql,
)

LONG_PREFIX = "same beginning " * 70_000
SIMILAR_TEXTS = (
    "abc",
    "abd",
    "Abc",
    "abc ",
    "é",
    "ab",
    f"{LONG_PREFIX}a",
    f"{LONG_PREFIX}b",
)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = exact_copy_groups(spark, sample_dir)
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert_rows_equal(
        collect_sorted(result_df), run_reference_sql(sample_dir, "exact_copy_groups")
    )


def test_distinct_texts_with_same_length_or_prefix_are_not_duplicates(
    crowded, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *SIMILAR_TEXTS,
        *EDGE_CASE_TEXTS[::2],
        f"{LONG_PREFIX}b",
        *["hot"] * 50,
    ]
    data_dir = save(
        tmp_path,
        documents=with_conflicting_columns(
            make_documents_df(crowded, enumerate(texts))
        ),
    )
    assert_rows_equal(
        collect_sorted(exact_copy_groups(crowded, data_dir)),
        run_reference_sql(data_dir, "exact_copy_groups"),
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, None), (3, ""), (3, "c")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [(1, 1, 3, True)] * 2 + [(None, 1, 3, False), (None, None, 1, True)]
    expected += [(2, 3, 2, False), (3, 3, 2, True), (3, 3, 1, True)]
    assert collect_sorted(find_exact_duplicates(docs_df)) == sort_rows(expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df) == collect_sorted(
        with_conflicting_columns(
            make_documents_df(spark, [(1, "a"), (None, "b"), (3, ""), (3, "c")])
        )
    )


def test_full_hash_is_computed_only_for_texts_with_same_length_and_prefix(
    spark, monkeypatch
):
    materialized_dfs = []
    original_tabled = exact_duplicates.tabled
    monkeypatch.setattr(
        exact_duplicates,
        "tabled",
        lambda df: materialized_dfs.append(df) or original_tabled(df),
    )
    result_df = find_exact_duplicates(
        make_documents_df(spark, enumerate(SIMILAR_TEXTS))
    )
    (hashed_df,) = (df for df in materialized_dfs if "full_hash" in df.columns)
    assert collect_sorted(hashed_df, "row.doc_id") == [(6,), (7,)]
    assert not any(
        "Python" in df._jdf.queryExecution().executedPlan().toString()
        for df in (*materialized_dfs, result_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(find_exact_duplicates(make_documents_df(spark, [])))
        == collect_sorted(drop_exact_duplicates(make_documents_df(spark, [])))
        == []
    )
