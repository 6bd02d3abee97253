"""Test word hashing, n-gram sharding, bitmap filters and connected components against their reference definitions."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenmark.llm import sieve
from evenmark.llm.arrays import iter_text_slices
from evenmark.llm.components import EDGE_SCHEMA, connected_components
from evenmark.llm.ngrams import ShardLayout, flatten_to_numpy
from evenmark.llm.tasks import map_texts, apply_text_udf
from evenmark.llm.words import hash_words
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import with_conflicting_columns, make_documents_df

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "A", "é", "É", "\x00", " ", "\n", "\x1f", "\xa0", "abcdefgh", "x" * 31]
)
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join),
    min_size=2,
    max_size=8,
)


@settings(database=None, derandomize=True, deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(texts, pa.string())[1:])
    words = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        for text in texts[1:]
    ]
    assert hashed.lengths.tolist() == list(map(len, words))
    flat_words = [word for text_words in words for word in text_words]
    assert (
        len(set(zip(flat_words, hashed.values)))
        == len(set(flat_words))
        == len(set(hashed.values))
    )


@settings(database=None, derandomize=True, deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 200))
def test_slices_cover_each_text_exactly_once(texts, max_bytes):
    assert [
        text
        for rows in iter_text_slices(pa.array(texts, pa.string()), max_bytes)
        for text in texts[rows]
    ] == texts


def test_text_udfs_replace_invalid_utf8(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    expected = [("a\N{REPLACEMENT CHARACTER}b",)]
    assert (
        collect_sorted(
            invalid_df.select(
                apply_text_udf(
                    "text", lambda texts: pa.array(texts.to_pylist()), "string"
                )
            )
        )
        == expected
    )
    assert (
        collect_sorted(
            map_texts(invalid_df, lambda batch: batch.to_pydict(), "text string")
        )
        == expected
    )


def test_each_ngram_appears_once_in_its_shard(spark):
    layout = ShardLayout(
        2, 20, pd.Index([7]), np.array([100]), np.array([4], np.uint64)
    )
    ngrams = np.random.default_rng(0).integers(0, 2**64, (2, 500), np.uint64)
    ngrams[0, :100] = 0
    sharded = pa.table(layout.by_shard(ngrams, number=np.arange(500)))
    rows = (
        spark.createDataFrame(sharded, layout.schema("number")).repartition(3).toArrow()
    )
    indices = flatten_to_numpy(rows["number"])
    assert (
        sorted(indices) == list(range(500))
        and (layout.matrix(rows) == ngrams[:, indices]).all()
    )
    assert (
        sorted(rows["shard"].to_pylist()) == list(range(20))
        and len(set(layout.shards_of(ngrams[:, :100]))) == 4
    )
    for row in rows.to_pylist():
        assert set(layout.shards_of(ngrams[:, row["number"]])) == {row["shard"]}


@pytest.mark.parametrize("max_rows", [1, 1 << 20], ids=["overfull", "sparse"])
def test_bitmap_filter_has_no_false_negatives_at_any_broadcast_size(
    spark, monkeypatch, max_rows
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_ROWS", max_rows)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ((n, "") for n in range(300)))
    )
    keys_df = docs_df.where("doc_id < 40").select("doc_id")
    bitmap = sieve.BitmapFilter(keys_df)
    passed, rejected = (
        collect_sorted(filter_fn(docs_df, ["doc_id"]), "doc_id")
        for filter_fn in (bitmap.passing, bitmap.stopped)
    )
    assert passed[:40] == collect_sorted(keys_df) and (len(passed) > 40) == (
        max_rows == 1
    )
    assert sorted(passed + rejected) == collect_sorted(docs_df, "doc_id")
    assert collect_sorted(sieve.exclude_doc_ids(docs_df, keys_df)) == collect_sorted(
        docs_df.where("doc_id >= 40")
    )


@pytest.mark.parametrize("links_per_task", [5, 1000], ids=["in rounds", "in one task"])
def test_connected_components_on_chain_and_star_graphs(spark, links_per_task):
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 950)),
        (900, 999),
        (77, 77),
        (None, 900),
    ]
    components_df = connected_components(
        make_df(spark, edges, EDGE_SCHEMA).repartition(6), links_per_task
    )
    assert collect_sorted(components_df) == [(n, -50) for n in range(-49, 50)] + [
        (n, 900) for n in (*range(901, 950), 999)
    ]
