"""Test the filter-order audit against a reference that applies the filters sequentially. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenmark.llm import filter_audit
from evenmark.llm.filter_audit import (
    DUPLICATE_FILTER,
    audit_filters,
    compute_failure_masks,
)
from evenmark.llm.prefix_ranges import MAX_PREFIX_BYTES, fit_ranges, prefix_key
from evenmark.llm.queries import filter_order_effects
from evenmark.llm.radix_trie import RadixTrie
from evenmark.llm.text_filters import contains_any, too_short
from tests.helpers import make_df, sort_rows, simulate_executor_loss, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    generate_words,
    run_reference_sql,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(docs: list[tuple]) -> list[set[str]]:
    failed_filters = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lower_id_texts = (
            other or ""
            for other_id, other, _ in docs
            if None not in (doc_id, other_id) and other_id < doc_id
        )
        conditions = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": text in lower_id_texts,
        }
        failed_filters.append({name for name, fails in conditions.items() if fails})
    return failed_filters


def reference_filter_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    evaluated = [
        (doc_id, source or "", failed)
        for (doc_id, _, source), failed in zip(docs, get_failed_filters(docs))
    ]
    rows, shapley = [], Counter()
    for part in {source for _, source, _ in evaluated}:
        part_docs = [
            (doc_id, failed) for doc_id, source, failed in evaluated if source == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(name in failed for _, failed in part_docs) - len(
                    removed
                )
                unique = sum(failed == {name} for _, failed in part_docs)
                lost_counts = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                rows.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *lost_counts,
                    )
                )
                shapley[part, name] += len(removed)
    return sort_rows((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def make_edge_case_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(11)
    words = [f"w{i}" for i in range(200)]
    boundary_texts = [
        " ".join(tokens)
        for tokens in (words, words[1:], words[:100] * 2, words[:100] * 2 + ["w0"])
    ]
    boundary_texts += [
        "A" + "é" * 49,
        "A" + "é" * 48,
        "É" * 9,
        "a A a A",
        *"#$%&*|",
        "x" * 300_000,
        "x" * 300_001,
    ]
    shared_prefix_texts = [
        "same opening " * 40 + suffix for suffix in ("", "a", "b", "ab", " ")
    ]
    random_texts = [
        " ".join(generate_words(rng, rng.choice([5, 250]))) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *shared_prefix_texts,
        *random_texts,
    ] * 2 + [boundary_texts[0]] * 90
    ids = rng.sample(range(-50, 400), len(texts))
    docs = [
        (doc_id, text, rng.choice(["web", "web", "Web", "", None]))
        for doc_id, text in zip(ids, texts)
    ]
    docs += [
        docs[0],
        docs[20],
        (None, random_texts[0], "web"),
        (None, "no id", "rare"),
        (None, "no id", "rare"),
    ]
    docs += [
        (ids[5], "a second text under one id", "web"),
        (-99, "twice", None),
        (-99, "twice", None),
    ]
    labels = [
        (rng.choice([*ids, None, 999]), *rng.choices([0, 1, None], k=2))
        for _ in range(200)
    ]
    return docs, labels


@given(
    st.lists(
        st.tuples(
            st.text("ab\x00é", max_size=6).map(str.encode),
            st.none() | st.integers(-3, 3),
        )
    )
)
def test_trie_matches_dict_reference(rows):
    trie, entries_by_text = RadixTrie(), {}
    for entry, (text, doc_id) in enumerate(rows):
        trie.insert(text, doc_id, entry)
        entries_by_text.setdefault(text, []).append(entry)
    min_ids = {
        text: min({rows[entry][1] for entry in entries} - {None}, default=None)
        for text, entries in entries_by_text.items()
    }
    assert sorted(trie) == sorted(
        (text, min_ids[text], entries) for text, entries in entries_by_text.items()
    )


def test_trie_depth_can_exceed_recursion_limit():
    trie = RadixTrie()
    for length in range(3000, 0, -1):
        trie.insert(b"a" * length, length)
    assert [(len(terminal.text), terminal.first_id) for terminal in trie] == [
        (n, n) for n in range(1, 3001)
    ]


def test_audit_matches_sequential_filtering_for_every_permutation(either):
    docs, labels = make_edge_case_corpus()
    audit_df = audit_filters(
        with_conflicting_columns(make_df(either, docs, DOCUMENT_SCHEMA)),
        with_conflicting_columns(make_df(either, labels, LABEL_SCHEMA)),
    )
    audit_df.collect()
    simulate_executor_loss(either)
    assert collect_sorted(audit_df) == reference_filter_audit(docs, labels)


def test_failure_masks_are_independent_of_partitioning_and_batch_size(crowded):
    session = crowded.newSession()
    for name, value in {
        "spark.evenmark.smallInputBytes": 0,
        "spark.sql.shuffle.partitions": 24,
    }.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    docs = [row for row in make_edge_case_corpus()[0] if len(row[1] or "") < 2000]
    masks_df = compute_failure_masks(
        make_df(session, docs, DOCUMENT_SCHEMA).repartition(7), bytes_per_sample=1
    )
    expected = [
        (doc_id, source or "", sum(1 << "ABCDE".index(name) for name in failed))
        for (doc_id, _, source), failed in zip(docs, get_failed_filters(docs))
    ]
    assert collect_sorted(masks_df) == sort_rows(expected)


def test_key_collisions_do_not_merge_distinct_texts_across_batches():
    rows = [(b"one", 1), (b"other", 2), (b"other", 3), (b"one", 4)]
    records = [
        {"key": b"k", "shared": False, "text": text, "first_id": n, "members": 0}
        for text, n in rows
    ]
    result_batches = filter_audit._evaluate_range(
        [], (pa.RecordBatch.from_pylist([row]) for row in records)
    )
    assert [batch["first_id"][0].as_py() for batch in result_batches] == [1, 2, 2, 1]


def test_range_boundaries_lengthen_for_shared_prefixes_and_split_hot_keys(crowded):
    session = crowded.newSession()
    rng = random.Random(5)
    for name, value in {
        "spark.evenmark.smallInputBytes": 0,
        "spark.sql.shuffle.partitions": 12,
    }.items():
        session.conf.set(name, value)
    random_texts = [f"{rng.getrandbits(80):x}" for _ in range(400)]
    texts = [
        *random_texts,
        *("x" * 1000 + text for text in random_texts),
        *["the hot text"] * 400,
    ]
    texts_df = make_df(session, zip(texts), "text string")
    ranges = fit_ranges(texts_df, bytes_per_sample=1)
    keys = dict(texts_df.select("text", prefix_key()).collect())

    assert (
        min(map(len, ranges.borders)) <= 3
        and max(map(len, ranges.borders)) > MAX_PREFIX_BYTES
    )
    assert [text for text, key in keys.items() if ranges.is_shared(key)] == [
        "the hot text"
    ]
    range_sizes = Counter(
        ranges.number(keys[text], salt) for salt, text in enumerate(texts)
    )
    assert len(range_sizes) >= 10 and max(range_sizes.values()) < len(texts) / 8


def test_audit_supports_custom_filters_and_grouping_column(spark):
    docs_df = make_df(
        spark,
        [(1, "a ]", 7), (2, "a ]", 7), (3, "b", 7), (4, "b c", 7)],
        "doc_id int, text string, mask int",
    )
    filters = {"x": DUPLICATE_FILTER, "y": contains_any("]^"), "z": too_short(2)}
    audit_df = audit_filters(
        docs_df, make_df(spark, [(2, 1, 0)], LABEL_SCHEMA), filters, part="mask"
    ).filter("filter_order = 'xzy'")
    assert collect_sorted(
        audit_df, "part", "step", "kept", "removed", "redundant", "good_lost", "shapley"
    ) == [
        ("7", 1, 3, 1, 0, 1, 3),
        ("7", 2, 2, 1, 0, 0, 6),
        ("7", 3, 1, 1, 1, 0, 9),
    ]
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(docs_df, docs_df, {"short": too_short(2)})


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            make_df(spark, [], DOCUMENT_SCHEMA), make_df(spark, [], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_sorted(filter_order_effects(spark, sample_dir)) == sort_rows(
        run_reference_sql(sample_dir, "filter_order_effects")
    )
