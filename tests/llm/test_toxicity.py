"""Tests for the toxicity classifier on held-out texts. The insults and misspellings are synthetic."""

import random
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenmark.llm.arrays import extend_hash
from evenmark.llm.queries import toxicity_scores
from evenmark.llm.subword_bags import BUCKETS, HeldBags, DistributedBags, build_bags
from evenmark.llm.toxicity import TrainingConfig, drop_toxic, train_toxicity
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    replace_random_words,
    generate_words,
    save,
)

INSULTS = ("blockhead", "nincompoop", "scoundrel")
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_insults(rng: random.Random, *insults: str) -> str:
    words = [*generate_words(rng, 60), *insults]
    rng.shuffle(words)
    return " ".join(words)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with almost no subwords in common."""
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            make_text_with_insults(
                rng, *rng.choices(INSULTS, k=(1, 0, 0, 2, 0, 0)[n % 6])
            ),
        )
        for n in range(600)
    ]
    rows += [(600, None), (601, ""), (None, "blockhead"), rows[0], (602, "unlabelled")]
    labels = [(n, int(n % 3 == 0)) for n in range(600)] + [
        (600, 0),
        (601, 0),
        (None, 1),
        (0, 1),
        (602, None),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    return train_toxicity(
        docs_df,
        with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA)),
        TrainingConfig(max_rows=300),
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = toxicity_scores(spark, sample_dir)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    predictions = scored_df.toArrow().sort_by("doc_id")
    labelled = predictions.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pandas()
    held_out = labelled[labelled.held_out]
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.75

    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_dir = save(
        tmp_path,
        documents=spark.read.parquet(f"{sample_dir}/documents.parquet"),
        labels=flipped_df,
    )
    assert (
        toxicity_scores(spark, flipped_dir).toArrow().sort_by("doc_id") == predictions
    )


def test_generalises_to_unseen_misspellings(model):
    rng = random.Random(3)
    misspellings = [
        "blockheadd",
        "bl0ckhead",
        "NINCOMPOOPS!",
        "nincompop",
        "scoundrell",
        "skoundrel",
    ]
    assert (
        model.predict(
            pa.array([make_text_with_insults(rng, word, word) for word in misspellings])
        ).min()
        >= 0.5
    )
    assert (
        model.predict(pa.array([make_text_with_insults(rng) for _ in range(200)])).max()
        < 0.5
    )


@pytest.mark.parametrize("edits", [0, 2], ids=["exact", "near"])
def test_duplicate_toxic_documents_count_once_and_do_not_reduce_recall(spark, edits):
    rng = random.Random(4)
    duplicated_words = random_words(rng, 250)
    rows = [
        (n, make_text_with_insults(rng, *rng.choices(INSULTS, k=2 * (n % 4 == 0))))
        for n in range(400)
    ]
    rows += [
        (n, replace_random_words(rng, duplicated_words, edits)) for n in range(400, 600)
    ]
    labels_df = make_df(
        spark, [(n, int(n % 4 == 0 or n >= 400)) for n in range(600)], LABEL_SCHEMA
    )
    held_out = pa.array(
        [
            make_text_with_insults(rng, *rng.choices(INSULTS, k=2 * (n < 100)))
            for n in range(200)
        ]
    )
    scores = train_toxicity(make_documents_df(spark, rows), labels_df).predict(held_out)
    assert (scores[:100] >= 0.5).mean() >= 0.95
    assert (scores[100:] < 0.5).mean() >= 0.95
    assert scores == pytest.approx(
        train_toxicity(make_documents_df(spark, rows[:401]), labels_df).predict(
            held_out
        )
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(5)
    insults = random_words(rng, 200)
    texts = [make_text_with_insults(rng, word, word) for word in insults * 4] + [
        make_text_with_insults(rng) for _ in range(800)
    ]
    labels_df = make_df(spark, [(n, int(n < 800)) for n in range(1600)], LABEL_SCHEMA)
    model = train_toxicity(make_documents_df(spark, enumerate(texts)), labels_df)
    assert (
        model.predict(
            pa.array([make_text_with_insults(rng, word, word) for word in insults])
        ).min()
        >= 0.5
    )
    assert (
        model.predict(pa.array([make_text_with_insults(rng) for _ in range(200)])).max()
        < 0.5
    )


def test_score_is_softmax_of_mean_embedding(model):
    base_score, diluted_score, empty_score = model.predict(
        pa.array(["blockhead" + " q" * 99, "blockhead" + " q" * 199, ""])
    )
    logits = np.log(
        np.array([base_score, diluted_score, empty_score])
        / (1 - np.array([base_score, diluted_score, empty_score]))
    )
    assert logits[2] == pytest.approx(model.biases[1] - model.biases[0])
    assert logits[0] - logits[2] == pytest.approx(2 * (logits[1] - logits[2]))


def plain_bag(text: str) -> np.ndarray:
    """Return the text's character n-gram count per hash bucket, divided by its word count."""
    bag = np.zeros(BUCKETS)
    for word in (
        f"<{word.lower().strip(string.punctuation)}>" for word in text.split()
    ):
        for ngram in (
            word[start : start + size]
            for size in range(3, 9)
            for start in range(len(word) - size + 1)
        ):
            hashed, *remaining_chars = np.array([list(map(ord, ngram))], np.uint64).T
            for char in remaining_chars:
                hashed = extend_hash(hashed, char)
            bag[hashed[0] % BUCKETS] += 1 / len(text.split())
    return bag


def test_scores_match_reference_forward_pass(model):
    texts = [
        "",
        "a",
        "(Blockheads!) " + "or an émigré " * 40,
        make_text_with_insults(random.Random(6), "scoundrl"),
    ]
    exp_logits = np.exp(
        [
            plain_bag(text) @ model.embeddings @ model.weights + model.biases
            for text in texts
        ]
    )
    assert model.predict(pa.array(texts)) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-6
    )


@pytest.mark.parametrize(
    ("held_bytes", "form"), [(1 << 20, HeldBags), (0, DistributedBags)]
)
def test_in_memory_and_distributed_bags_match_reference_gradient(
    spark, held_bytes, form
):
    texts = ["you fool, you FOOL", "a fine day", "", "foolish é😀"]
    labels = [1, 0, 0, 1]
    weights = [0.4, 0.3, 0.2, 0.1]
    schema = "example long, text string, label int, weight double"
    examples_df = make_df(spark, zip(range(4), texts, labels, weights), schema)
    features = np.stack(list(map(plain_bag, texts)))
    buckets = np.flatnonzero(features.any(axis=0))[::-1]
    margins = np.random.default_rng(1).normal(size=len(buckets)).astype(np.float32)
    bags = build_bags(examples_df, buckets, held_bytes)
    gradient = bags.slope(margins, 0.5)

    probabilities = 1 / (1 + np.exp(-features[:, buckets] @ margins - 0.5))
    errors = (probabilities - labels) * weights
    assert isinstance(bags, form) and gradient.by_bucket == pytest.approx(
        errors @ features[:, buckets], abs=1e-6
    )
    loss = -np.log(np.where(labels, probabilities, 1 - probabilities)) @ weights
    assert (gradient.loss, gradient.by_bias) == pytest.approx(
        (loss, errors.sum()), abs=1e-5
    )


def test_training_memory_on_long_texts_is_bounded_by_bucket_count(spark):
    # These texts contain 20 million n-grams, so their bags alone would take 160 bytes per bucket.
    unique_words_sql = "array_join(transform(sequence(1, 60000), n -> conv(xxhash64(id, n), 10, 36)), ' ')"
    docs_df = spark.range(6).selectExpr(
        "id AS doc_id",
        f"{unique_words_sql} || repeat(' blockhead', id % 2 * 60000) AS text",
    )
    labels_df = spark.range(6).selectExpr("id AS doc_id", "id % 2 AS toxic")
    tracemalloc.start()
    model = train_toxicity(
        docs_df, labels_df, TrainingConfig(held_bytes=1 << 20, dimensions=2, epochs=5)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(
        model.predict(pa.array(["123456 blockhead", "123456 654321"])) >= 0.5
    ) == [True, False]
    assert peak_bytes < 100 * BUCKETS


def test_drop_toxic_keeps_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *clean_rows,
                (60, "fine " * 500_000 + "scoundrel " * 20_000),
                (None, "blockhead"),
            ],
        )
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_sorted(docs_df.select(model.score()))
    )
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(
        with_conflicting_columns(make_documents_df(spark, clean_rows))
    )
    assert collect_sorted(drop_toxic(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1)], [(1, 1), (2, 0)]],
    ids=["none", "one class", "nothing telling"],
)
def test_predicts_non_toxic_without_training_signal(spark, labels):
    docs_df = make_documents_df(spark, [(1, None), (2, "")])
    assert (
        train_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
        .predict(pa.array(["blockhead", None]))
        .max()
        < 0.5
    )
