"""Test the sharded Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import pytest

from evenmark.llm import katz
from evenmark.llm.good_turing import discount_factors
from evenmark.llm.katz import KatzModel, train_katz
from evenmark.llm.lm_scoring import score_documents
from evenmark.llm.queries import language_model_scores
from tests.helpers import assert_rows_equal, simulate_executor_loss, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    save,
    run_reference_sql,
)

START, END = " start ", " end "


def extract_ngrams(text, order):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    padded = [START] * (order - 1) + words + [END]
    return [tuple(padded[start : start + order]) for start in range(len(words) + 1)]


def reference_katz_backoff(texts, order):
    """Return a function that computes P(word | context), along with the vocabulary."""
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram
        for text in texts
        for n in range(1, order + 1)
        for ngram in extract_ngrams(text, n)
    ):
        counts_by_context[ngram[:-1]][ngram[-1]] += 1
    count_of_counts = Counter(
        (len(context), count)
        for context, words in counts_by_context.items()
        for count in words.values()
    )

    def discounted_count(context, r):
        n = [count_of_counts[len(context), count] for count in range(7)]
        if r > 5 or 6 * n[6] >= n[1]:
            return r
        factor = ((r + 1) * n[r + 1] / n[r] / r - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return r * factor if 0 < factor < 1 else r

    @cache
    def observed_probabilities(context):
        counts = {
            word: discounted_count(context, count)
            for word, count in counts_by_context[context].items()
        }
        total = counts_by_context[context].total()
        return {
            word: count / (total + (sum(counts.values()) == total))
            for word, count in counts.items()
        }

    @cache
    def backoff_weight(context):
        remaining_mass = 1 - sum(observed_probabilities(context).values())
        if not context:
            return remaining_mass / (len(observed_probabilities(())) + 1)
        return remaining_mass / (
            1
            - sum(
                probability(context[1:], word)
                for word in observed_probabilities(context)
            )
        )

    def probability(context, word):
        if word in observed_probabilities(context):
            return observed_probabilities(context)[word]
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    return probability, list(observed_probabilities(()))


@pytest.fixture(scope="module")
def texts():
    """Zipf-distributed texts, skewed so that one word and one bigram account for a large share of all tokens."""
    rng = random.Random(8)
    words = [f"w{n}" for n in range(3000)]
    weights = [1 / (n + 1) for n in range(3000)]
    zipf_texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(80))) for _ in range(120)
    ]
    return [*zipf_texts, *EDGE_CASE_TEXTS, *zipf_texts[:5], "W0 w1 " * 800]


@pytest.mark.parametrize(
    ("order", "storage"),
    [
        (2, {}),
        (2, {"shard_tokens": 400, "max_frequent_words": 50}),
        (3, {"shard_tokens": 700}),
        (4, {}),
    ],
)
def test_scores_match_reference_across_storage_layouts(
    spark, texts, monkeypatch, order, storage
):
    monkeypatch.setattr(katz, "MAX_TASKS", 5)
    training_texts = [text for n, text in enumerate(texts) if n % 4 != 1]
    model = train_katz(
        with_conflicting_columns(make_documents_df(spark, enumerate(training_texts))),
        order,
        **storage,
    )
    scored_df = score_documents(
        model,
        with_conflicting_columns(make_documents_df(spark, enumerate(texts))),
        task_tokens=200,
    )
    simulate_executor_loss(spark)

    probability, vocabulary = reference_katz_backoff(training_texts, order)
    ngrams = [extract_ngrams(text, order) for text in texts]
    _, n_tokens, n_known, _, scores = zip(*collect_sorted(scored_df))
    assert list(n_tokens) == list(map(len, ngrams))
    assert list(n_known) == [
        sum(ngram[-1] in vocabulary for ngram in doc_ngrams) for doc_ngrams in ngrams
    ]
    expected = [
        sum(math.log10(probability(ngram[:-1], ngram[-1])) for ngram in doc_ngrams)
        for doc_ngrams in ngrams
    ]
    assert scores == pytest.approx(expected, rel=1e-8, abs=1e-8)
    for context in {ngram[:-1] for ngram in ngrams[0] + ngrams[1] + ngrams[-1]}:
        oov_mass = (len(vocabulary) + 1) * probability(context, "never seen")
        assert sum(
            probability(context, word) for word in vocabulary
        ) + oov_mass == pytest.approx(1, abs=1e-12)


def test_model_tables_store_counts_and_are_partitioned_by_shard(spark, texts):
    model = train_katz(
        make_documents_df(spark, enumerate(texts)),
        order=3,
        shard_tokens=2000,
        max_frequent_words=50,
    )
    counts = Counter(
        ngram for text in texts for n in (1, 2, 3) for ngram in extract_ngrams(text, n)
    )
    expected = sorted(
        (len(ngram), count, counts[ngram[1:]])
        for ngram, count in counts.items()
        if len(ngram) > 1
    )
    assert collect_sorted(model.ngrams, "n", "count", "shorter_count") == expected
    for table in (model.ngrams, model.contexts):
        assert (
            len({re.search("/shard=([0-9]+)/", path)[1] for path in table.inputFiles()})
            == model.layout.value.shards
        )


def test_scoring_uses_backoff_weights_from_contexts_table(spark):
    model = train_katz(make_documents_df(spark, [(1, "a b c")]))
    docs = make_documents_df(spark, [(1, "a b c"), (2, "a c")])
    scaled_model = replace(
        model,
        contexts=model.contexts.withColumn("backoff", model.contexts["backoff"] * 10),
    )
    before, after = (
        collect_sorted(score_documents(variant, docs), "doc_id", "score")
        for variant in (model, scaled_model)
    )
    assert [new - old for (_, old), (_, new) in zip(before, after)] == pytest.approx(
        [0, 1], abs=1e-8
    )


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    training_ids = docs.filter("crc32(string(doc_id)) % 5 != 1").select("doc_id")
    expected = sorted(
        run_reference_sql(
            save(tmp_path, documents=docs, training_ids=training_ids),
            "word_count_scores",
        )
    )
    actual = collect_sorted(language_model_scores(spark, sample_dir))
    assert [(row[0], *row[2:5]) for row in actual] == [row[:4] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )
    assert [row[:1] for row in actual if not row[1]] == collect_sorted(training_ids)
    assert (
        sum(
            score - base_score
            for _, held_out, *_, base_score, score in actual
            if held_out
        )
        > 0
    )


def test_duplicate_ids_are_scored_independently_and_long_text_is_not_truncated(spark):
    model = train_katz(make_documents_df(spark, [(1, "a b c")]))
    texts = ["a b", "c", None, "a z " * 400_000]
    metrics_by_text = [
        metrics
        for _, *metrics in collect_sorted(
            score_documents(model, make_documents_df(spark, enumerate(texts)))
        )
    ]
    assert metrics_by_text[3][:2] == [800_001, 400_001]

    rows = [(1, 0), (2, 0), (2, 0), (2, 1), (None, 0), (None, 2), (3, 1)]
    scored_df = score_documents(
        model,
        with_conflicting_columns(
            make_documents_df(spark, ((doc_id, texts[n]) for doc_id, n in rows))
        ),
    )
    assert_rows_equal(
        collect_sorted(scored_df), [(doc_id, *metrics_by_text[n]) for doc_id, n in rows]
    )
    assert collect_sorted(score_documents(model, make_documents_df(spark, []))) == []


def test_partial_scores_aggregate_across_shards_for_boundary_ids(spark, texts):
    ids = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]
    model = train_katz(
        make_documents_df(spark, enumerate(texts[:20])), shard_tokens=200
    )
    probability, _ = reference_katz_backoff(texts[:20], 2)
    expected = [
        sum(
            math.log10(probability(bigram[:1], bigram[1]))
            for bigram in extract_ngrams(text, 2)
        )
        for text in texts[:6]
    ]
    actual_ids, scores = zip(
        *collect_sorted(
            score_documents(model, make_documents_df(spark, zip(ids, texts))),
            "doc_id",
            "score",
        )
    )
    assert model.layout.value.shards > 2
    assert dict(zip(actual_ids, scores)) == pytest.approx(
        dict(zip(ids, expected)), abs=1e-7
    )
    assert len(actual_ids) == len(ids)


def test_save_and_load_preserves_scores(spark, texts, tmp_path):
    docs = make_documents_df(spark, enumerate(texts))
    model = train_katz(docs.filter("doc_id % 2 = 0"), order=3, shard_tokens=2000)
    model.save(str(tmp_path))
    assert len(list(tmp_path.glob("ngrams/shard=*"))) > 1
    assert collect_sorted(
        score_documents(KatzModel.load(spark, str(tmp_path)), docs)
    ) == collect_sorted(score_documents(model, docs))


def test_model_trained_on_empty_corpus_has_no_known_words(spark):
    scored_df = score_documents(
        train_katz(make_documents_df(spark, [])), make_documents_df(spark, [(1, "a b")])
    )
    assert collect_sorted(scored_df) == [(1, 3, 0, 0, 0)]


def test_discount_factors_from_count_of_counts():
    factors = discount_factors({1: 600, 2: 150, 3: 60, 4: 30, 5: 30, 6: 10})
    assert factors == pytest.approx(
        [1, 0.4 / 0.9, 0.5 / 0.9, (2 / 3 - 0.1) / 0.9, 1, 0.3 / 0.9, 1]
    )
