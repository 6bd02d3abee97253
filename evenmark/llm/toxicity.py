"""A toxicity classifier on bags of subwords (Joulin et al., "Bag of Tricks for Efficient Text Classification").

A word's embedding is the sum of its character n-gram embeddings, a text's embedding is the mean over its words,
and a linear softmax layer gives the probability that the text is toxic. Both layers are trained jointly. An
unseen misspelling still shares most of its n-grams, and therefore their embeddings, with the original word.
N-grams are hashed into a fixed number of buckets (the hashing trick), so none is out of vocabulary.
"""

from collections import deque
from concurrent.futures import Executor, ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName
from evenmark.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from evenmark.llm.near_duplicates import find_near_duplicates
from evenmark.llm.sieve import BitmapFilter
from evenmark.llm.subword_bags import (
    BUCKETS,
    HeldBags,
    DistributedBags,
    build_bags,
    hash_words_to_buckets,
    count_words_per_text,
    sigmoid,
)
from evenmark.llm.tasks import MEGABYTE, select_id_and_text, map_texts, apply_text_udf
from evenmark.llm.words import dictionary_encode_words
from evenmark.operators.joins import with_group_aggregates
from evenmark.operators.skew import task_count
from evenmark.workspace import release_tables, materialize_step, tabled

TOXICITY_THRESHOLD = 0.5

# Oversample by this factor to allow for duplicates. If the sample is still too small, retry with 4x the fraction.
_OVERSAMPLING_FACTOR = 1.25

_CHUNK_ELEMENTS = 1 << 19
_PAIR_BATCH_SIZE = 1 << 16
_TRAINING_THREADS = 6


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a model on at most ``max_rows`` untruncated texts.

    The subword bags are collected to the driver only if they fit in ``held_bytes``. Otherwise they stay in the shared
    directory and tasks sum the gradients, which gives the same model. Training runs for ``epochs``, or stops early
    once the relative change in the regularised loss over ``patience`` epochs is below ``tolerance``.
    """

    max_rows: int = 8_000
    held_bytes: int = 160 * MEGABYTE
    dimensions: int = 16
    epochs: int = 250
    tolerance: float = 0.02
    patience: int = 20
    learning_rate: float = 0.3
    weight_decay: float = 3e-4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: one row of ``embeddings`` for each of the ``BUCKETS`` hash buckets, and the softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores as having no known subwords."""
        predict = self._predictor()
        return apply_text_udf(
            text, lambda texts: pa.array(predict(texts)), "double", 4 * MEGABYTE
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Score in-memory texts in the same way as :meth:`score`."""
        return self._predictor()(texts)

    def _predictor(self) -> partial[np.ndarray]:
        # Both layers are linear, so the output layer can be applied before averaging. Tasks need one scalar per bucket.
        margins = np.einsum(
            "ij,j->i", self.embeddings, self.weights[:, 1] - self.weights[:, 0]
        )
        return partial(_predict, margins, self.biases[1] - self.biases[0])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the documents that have a row in ``labels`` (``doc_id``, ``toxic`` of 0 or 1).

    Exact and near duplicates with the same label are deduplicated. Up to half of ``training.max_rows`` documents
    per class are then sampled by id hash, and the classes are weighted equally. Null labels are ignored. A duplicate
    id counts once, with its maximum text and label. If a class has no examples, or no subword separates the classes,
    the model classifies every text as non-toxic. Very long texts are not truncated and need no extra driver memory.
    """
    examples = materialize_step(_sample_examples, docs, labels, training)
    repartitioned = examples.repartition(task_count(examples))
    buckets, bucket_scores = _score_buckets(repartitioned)
    if not bucket_scores.any():
        release_tables(examples)
        return ToxicityModel(
            np.zeros((BUCKETS, 1)), np.zeros((1, 2)), np.array([1.0, -1.0])
        )

    with ThreadPoolExecutor(_TRAINING_THREADS) as pool, closing(
        build_bags(repartitioned, buckets, training.held_bytes)
    ) as bags:
        chunks, weights, biases = _fit(pool, bags, bucket_scores, training)
    release_tables(examples)
    embeddings = np.zeros((BUCKETS, training.dimensions), np.float32)
    for chunk, offset in zip(
        chunks, lengths_to_offsets([len(chunk) for chunk in chunks])
    ):
        embeddings[buckets[offset : offset + len(chunk)]] = chunk
    return ToxicityModel(embeddings, weights, biases)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, with all columns unchanged.

    Each row is scored on its full text only, even if its id is null or duplicated. Empty input gives an empty result.
    """
    return docs.filter(model.score() < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    docs = select_id_and_text(docs)
    doc_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
    doc_labels = doc_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = tabled(doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    target_size = training.max_rows // 2
    sample_key = F.xxhash64(F.lit(training.seed), "doc_id") / 2.0**64 + 0.5
    fractions = [
        _OVERSAMPLING_FACTOR * target_size / class_sizes.get(label, 1)
        for label in (0, 1)
    ]
    while True:
        sampled = doc_labels.filter(sample_key <= F.lit(fractions)[F.col("toxic")])
        by_id = (
            BitmapFilter(sampled.select("doc_id"))
            .passing(docs, ["doc_id"])
            .groupBy("doc_id")
        )
        texts = tabled(
            by_id.agg(F.max("text").alias("text"))
            .join(sampled, "doc_id")
            .repartition(task_count(sampled))
        )
        deduplicated = materialize_step(_deduplicate_examples, texts)
        sample_sizes = dict(deduplicated.groupBy("toxic").count().collect())
        needs_more = [
            sample_sizes.get(label, 0) < target_size and fraction < 1
            for label, fraction in enumerate(fractions)
        ]
        if not any(needs_more):
            break
        fractions = [
            fraction * 4 if too_small else fraction
            for fraction, too_small in zip(fractions, needs_more)
        ]
        release_tables(texts, deduplicated)
    clean, toxic = (
        deduplicated.filter(f"toxic = {label}")
        .orderBy(sample_key, "doc_id")
        .limit(target_size)
        for label in (0, 1)
    )
    weighted = with_group_aggregates(
        tabled(clean.union(toxic)), ["toxic"], F.expr("0.5D / count(*) AS weight")
    )
    examples = texts.drop("toxic").join(F.broadcast(weighted), "doc_id")
    return examples.selectExpr("doc_id AS example", "text", "toxic AS label", "weight")


def _deduplicate_examples(texts: DataFrame) -> DataFrame:
    components = find_near_duplicates(texts).join(texts.drop("text"), "doc_id")
    # Blank texts have no shingles to match on, so group them under a null key to deduplicate them too.
    groups = components.groupBy(
        F.expr("IF(n_shingles > 0, component_id, NULL)"), "toxic"
    )
    return groups.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")


def _predict(margins: np.ndarray, bias: float, texts: pa.Array) -> np.ndarray:
    words, text_words = dictionary_encode_words(texts)
    buckets = hash_words_to_buckets(words)
    word_margins = RaggedArray(margins[buckets.values], buckets.offsets).sums()
    means = RaggedArray(
        word_margins[text_words.values], text_words.offsets
    ).sums() / np.maximum(text_words.lengths, 1)
    return sigmoid(means + bias)


def _count_bucket_labels(batch: pa.RecordBatch) -> dict:
    words, text_words = dictionary_encode_words(batch["text"])
    buckets, (text_ids, word_ids, _) = hash_words_to_buckets(
        words
    ), count_words_per_text(text_words)
    pairs = np.zeros(0, np.int64)
    for start in range(0, len(text_ids), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        sizes = buckets.lengths[word_ids[chunk]]
        new_pairs = (
            np.repeat(text_ids[chunk] * BUCKETS, sizes)
            + buckets.values[concat_ranges(buckets.offsets[word_ids[chunk]], sizes)]
        )
        pairs = np.unique_counts(np.concatenate([pairs, new_pairs])).values
    text_ids, bucket_ids = np.divmod(pairs, BUCKETS)
    is_toxic = batch["label"].to_numpy()[text_ids] == 1
    toxic, clean = (
        np.bincount(bucket_ids[mask], minlength=BUCKETS)
        for mask in (is_toxic, ~is_toxic)
    )
    observed = np.flatnonzero(toxic + clean)
    return {"bucket": observed, "toxic": toxic[observed], "clean": clean[observed]}


def _score_buckets(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and a log-likelihood ratio for how well each separates toxic from clean texts.

    Frequent buckets are sorted first, so that they are contiguous in memory and stay in the CPU cache.
    """
    partial_counts = map_texts(
        examples,
        _count_bucket_labels,
        "bucket long, toxic long, clean long",
        MEGABYTE // 2,
    )
    totals = partial_counts.groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    totals = totals.select(
        *(F.col(name).cast("int") for name in totals.columns)
    ).toArrow()
    totals = totals.sort_by([("clean", "descending"), ("bucket", "ascending")])
    counts = np.stack([totals["toxic"].to_numpy(), totals["clean"].to_numpy()])
    expected = np.outer(counts.sum(axis=1) / max(counts.sum(), 1), counts.sum(axis=0))
    ratios = np.divide(counts, expected, out=np.ones(counts.shape), where=counts > 0)
    return totals["bucket"].to_numpy(), (counts * np.log(ratios)).sum(axis=0)


class _AdamParameters:
    """A parameter array with its Adam first and second moment estimates."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def descend(self, gradient: np.ndarray) -> None:
        """Apply one Adam update in place, overwriting ``gradient`` as a scratch buffer."""
        self._steps += 1
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        scale = ((1 - 0.99**self._steps) / 0.01) ** 0.5
        step = np.sqrt(self._square, out=gradient)
        step += 1e-12 * scale
        np.divide(self._mean, step, out=step)
        step *= self._rate * scale * 0.1 / (1 - 0.9**self._steps)
        self.values -= step


def _fit(
    pool: Executor,
    bags: HeldBags | DistributedBags,
    bucket_scores: np.ndarray,
    training: TrainingConfig,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Minimise cross-entropy with Adam, returning the observed buckets' embeddings in chunks, the weights and biases.

    Updates to a bucket's embedding are scaled by its score. Otherwise rare words from a few toxic texts would be
    learnt as fast as the insults common to all of them.
    """
    bucket_scales = (bucket_scores / bucket_scores.max(initial=1e-9)).astype(np.float32)
    lr = training.learning_rate
    decay = training.weight_decay / len(bags)
    rng = np.random.default_rng(training.seed)
    weights = _AdamParameters(rng.normal(size=(training.dimensions, 2)), lr)
    biases = _AdamParameters(np.zeros(2), lr)
    splits = range(0, len(bucket_scales), _CHUNK_ELEMENTS // training.dimensions)[1:]
    chunks = [
        _AdamParameters(np.zeros((training.dimensions, len(scales)), np.float32), lr)
        for scales in np.split(bucket_scales, splits)
    ]

    def update_chunk(
        weight_diff: np.ndarray, chunk: _AdamParameters, margin_gradient: np.ndarray
    ) -> np.ndarray:
        weight_gradient = np.einsum("ji,i->j", chunk.values, margin_gradient)
        gradient = np.outer(weight_diff, margin_gradient)
        gradient += decay * chunk.values
        chunk.descend(gradient)
        return weight_gradient

    losses = deque(maxlen=training.patience)
    for _ in range(training.epochs):
        weight_diff = (weights.values[:, 1] - weights.values[:, 0]).astype(np.float32)
        margins = pool.map(
            partial(np.einsum, "j,ji->i", weight_diff),
            (chunk.values for chunk in chunks),
        )
        gradients = bags.slope(
            np.concatenate(list(margins)) * bucket_scales,
            biases.values[1] - biases.values[0],
        )
        squared_norms = pool.map(
            lambda layer: np.einsum("ij,ij", layer.values, layer.values),
            [weights, *chunks],
        )
        losses.append(gradients.loss + decay / 2 * sum(squared_norms))
        if len(losses) == training.patience and max(losses) < min(losses) * (
            1 + training.tolerance
        ):
            break
        weight_gradient = sum(
            pool.map(
                partial(update_chunk, weight_diff),
                chunks,
                np.split(gradients.by_bucket * bucket_scales, splits),
            )
        )
        weights.descend(np.outer(weight_gradient, [-1, 1]) + decay * weights.values)
        biases.descend(gradients.by_bias * np.array([-1, 1]))
    for chunk, scales in zip(chunks, np.split(bucket_scales, splits)):
        chunk.values *= scales
    return [chunk.values.T for chunk in chunks], weights.values, biases.values
