"""In-memory and distributed bags of hashed character n-grams for training a linear text classifier."""

import string
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.llm.arrays import (
    RaggedArray,
    code_points,
    extend_hash,
    lengths_to_offsets,
    concat_ranges,
)
from evenmark.llm.tasks import map_texts
from evenmark.llm.words import dictionary_encode_words
from evenmark.workspace import release_tables, tabled

SUBWORD_CHARS = range(3, 9)
BUCKETS = 1 << 20

# In-memory bags are collected in this many partitions, which are then processed in parallel.
IN_MEMORY_PARTS = 6

# Cap the number of tasks that read distributed bags, since each task returns one value per bucket.
MAX_GRADIENT_TASKS = 32

WORD_BATCH_SIZE = 4096


class LossGradient(NamedTuple):
    """Weighted cross-entropy loss and its gradients with respect to the per-bucket margins and the bias."""

    loss: float
    by_bucket: np.ndarray
    by_bias: float


def hash_words_to_buckets(words: pa.Array) -> RaggedArray:
    """Hash each word's character n-grams to buckets.

    Words are first lowercased, stripped of leading and trailing punctuation, and wrapped in boundary markers.
    """
    buckets, counts = [], []
    for start in range(0, max(len(words), 1), WORD_BATCH_SIZE):
        subwords = _hash_subwords(words[start : start + WORD_BATCH_SIZE])
        buckets.append((subwords.values & (BUCKETS - 1)).astype(np.int32))
        counts.append(subwords.lengths)
    return RaggedArray(
        np.concatenate(buckets), lengths_to_offsets(np.concatenate(counts))
    )


def count_words_per_text(
    text_words: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word index and occurrence count of each distinct (text, word) pair."""
    pairs, counts = np.unique(
        text_words.owners << 32 | text_words.values, return_counts=True
    )
    return *np.divmod(pairs, 1 << 32), counts


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Return the softmax probability of the positive class, given the difference between the two logits."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def build_bags(
    examples: DataFrame, buckets: np.ndarray, max_driver_bytes: int
) -> "HeldBags | StoredBags":
    """Build n-gram bags from rows with a unique ``example``, a ``text``, a ``label`` of 0 or 1 and a ``weight``.

    ``buckets`` lists every bucket that occurs, in the same order as the margins. Both implementations produce the
    same gradients. Bags are collected to the driver only if they are known to fit in ``max_driver_bytes``; training
    steps then run without launching Spark jobs.
    """
    places = np.zeros(BUCKETS, np.int32)
    places[buckets] = np.arange(len(buckets))
    by_word = map_texts(
        examples, _compute_word_weights, "example long, word string, share float"
    ).groupBy("word")
    words = tabled(
        by_word.agg(
            F.sort_array(F.collect_list(F.struct("example", "share"))).alias("texts")
        )
    )
    size_bytes = words.selectExpr(
        f"sum(8 * size(texts) + 4L * {len(SUBWORD_CHARS)} * length(word))"
    ).first()[0]
    bags = (
        HeldBags(examples, words, places)
        if size_bytes <= max_driver_bytes
        else DistributedBags(examples, places)
    )
    release_tables(words)
    return bags


class HeldBags:
    """In-memory text-by-bucket matrix, factored into much smaller text-by-word and word-by-bucket matrices."""

    def __init__(self, examples: DataFrame, words: DataFrame, places: np.ndarray):
        label_table = (
            examples.select("example", "label", "weight").toArrow().sort_by("example")
        )
        ids, self._labels, self._weights = (
            column.to_numpy() for column in label_table.columns
        )
        self._parts = []
        self._pool = ThreadPoolExecutor(IN_MEMORY_PARTS)
        for partition_id in range(IN_MEMORY_PARTS):
            table = words.filter(
                f"pmod(xxhash64(word), {IN_MEMORY_PARTS}) = {partition_id}"
            ).toArrow()
            chunks = np.split(
                pc.sort_indices(table["word"]).to_numpy(),
                range(WORD_BATCH_SIZE, len(table), WORD_BATCH_SIZE),
            )
            self._parts.append(
                [_WordBlock(table.take(chunk), ids, places) for chunk in chunks]
            )
        pa.default_memory_pool().release_unused()

    def __len__(self) -> int:
        return len(self._labels)

    def slope(self, margins: np.ndarray, bias: float) -> LossGradient:
        means = sum(
            self._pool.map(
                lambda blocks: sum(block.by_text(margins) for block in blocks),
                self._parts,
            )
        )
        loss, errors = _loss_and_gradient(means + bias, self._labels, self._weights)

        def compute_bucket_gradient(blocks: list[_WordBlock]) -> np.ndarray:
            gradient = np.zeros_like(margins)
            text_errors = errors.astype(margins.dtype)
            for block in blocks:
                block.add_by_bucket(text_errors, gradient)
            return gradient

        return LossGradient(
            loss,
            sum(self._pool.map(compute_bucket_gradient, self._parts)),
            errors.sum(),
        )

    def close(self) -> None:
        self._pool.shutdown()
        self._parts.clear()


class DistributedBags:
    """A table with one bag per text and at most one entry per bucket in each bag. Gradients are summed per task."""

    def __init__(self, examples: DataFrame, places: np.ndarray):
        schema = "label int, weight double, places array<int>, shares array<float>"
        self._bags = tabled(
            map_texts(examples, partial(_compute_bucket_weights, places), schema)
        )

    def __len__(self) -> int:
        return self._bags.count()

    def slope(self, margins: np.ndarray, bias: float) -> LossGradient:
        margins_bc = self._bags.sparkSession.sparkContext.broadcast(margins)
        schema = "loss double, by_bucket array<float>, by_bias double"
        sums = (
            self._bags.coalesce(MAX_GRADIENT_TASKS)
            .mapInArrow(partial(_sum_gradients, margins_bc, bias), schema)
            .toArrow()
        )
        margins_bc.destroy()
        bucket_gradient = sum(
            task_gradient.values.to_numpy() for task_gradient in sums["by_bucket"]
        )
        return LossGradient(
            pc.sum(sums["loss"]).as_py(),
            bucket_gradient,
            pc.sum(sums["by_bias"]).as_py(),
        )

    def close(self) -> None:
        release_tables(self._bags)


class _WordBlock:
    def __init__(self, words: pa.Table, example_ids: np.ndarray, places: np.ndarray):
        ids, term_freqs = pc.list_flatten(words["texts"]).flatten()
        text_indices = np.searchsorted(example_ids, ids.to_numpy()).astype(np.int32)
        self._word_texts = RaggedArray(
            text_indices,
            lengths_to_offsets(pc.list_value_length(words["texts"]).to_numpy()),
        )
        self._shares = term_freqs.to_numpy().copy()
        self._texts = len(example_ids)
        buckets, offsets = hash_words_to_buckets(words["word"].combine_chunks())
        self._word_buckets = RaggedArray(places[buckets], offsets)

    def by_text(self, bucket_values: np.ndarray) -> np.ndarray:
        word_sums = RaggedArray(
            bucket_values.take(self._word_buckets.values), self._word_buckets.offsets
        ).sums()
        terms = np.repeat(word_sums, self._word_texts.lengths) * self._shares
        return np.bincount(self._word_texts.values, terms, self._texts)

    def add_by_bucket(self, text_values: np.ndarray, bucket_sums: np.ndarray) -> None:
        word_sums = RaggedArray(
            text_values.take(self._word_texts.values) * self._shares,
            self._word_texts.offsets,
        ).sums()
        np.add.at(
            bucket_sums,
            self._word_buckets.values,
            np.repeat(word_sums, self._word_buckets.lengths),
        )


def _loss_and_gradient(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted cross-entropy loss and its gradient with respect to each text's margin."""
    return (
        weights @ np.logaddexp(0, (1 - 2 * labels) * margins),
        (sigmoid(margins) - labels) * weights,
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), string.punctuation)


def _hash_subwords(words: pa.Array) -> RaggedArray:
    normalized = _normalize_words(words)
    lengths = pc.utf8_length(normalized).to_numpy() + 2
    chars = code_points("".join(f"<{word}>" for word in normalized.to_pylist())).astype(
        np.uint64
    )
    hashes, hashes_by_size = chars, []
    for size in range(2, SUBWORD_CHARS.stop):
        hashes = extend_hash(hashes, np.roll(chars, 1 - size))
        if size in SUBWORD_CHARS:
            hashes_by_size.append(hashes.view(np.int64))
    chars_left = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
    in_bounds = chars_left[:, None] >= np.array(SUBWORD_CHARS)
    ngram_counts = np.clip(chars_left - SUBWORD_CHARS.start + 1, 0, len(SUBWORD_CHARS))
    return RaggedArray(
        np.stack(hashes_by_size, axis=1)[in_bounds],
        lengths_to_offsets(ngram_counts)[lengths_to_offsets(lengths)],
    )


def _compute_word_weights(batch: pa.RecordBatch) -> dict:
    words, text_words = dictionary_encode_words(batch["text"])
    text_indices, word_indices, counts = count_words_per_text(text_words)
    term_freqs = (counts / text_words.lengths[text_indices]).astype(np.float32)
    return {
        "example": batch["example"].take(text_indices),
        "word": _normalize_words(words).take(word_indices),
        "share": term_freqs,
    }


def _compute_bucket_weights(places: np.ndarray, batch: pa.RecordBatch) -> dict:
    feature_indices, feature_values = [], []
    for row in range(len(batch)):
        words, (word_indices, _) = dictionary_encode_words(batch["text"][row : row + 1])
        term_freqs = np.bincount(word_indices) / max(len(word_indices), 1)
        bucket_weights = np.zeros(BUCKETS)
        for start in range(0, len(words), WORD_BATCH_SIZE):
            buckets = hash_words_to_buckets(words[start : start + WORD_BATCH_SIZE])
            np.add.at(
                bucket_weights, buckets.values, term_freqs[start + buckets.owners]
            )
        nonzero_buckets = np.flatnonzero(bucket_weights)
        feature_indices.append(places[nonzero_buckets])
        feature_values.append(bucket_weights[nonzero_buckets].astype(np.float32))
    return {
        "label": batch["label"],
        "weight": batch["weight"],
        "places": feature_indices,
        "shares": feature_values,
    }


def _sum_gradients(
    margins: Broadcast[np.ndarray], bias: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total_loss = 0.0
    bucket_gradient = np.zeros(len(margins.value))
    bias_gradient = 0.0
    for batch in batches:
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("places", "shares")
        )
        terms = RaggedArray(
            margins.value[indices] * values,
            lengths_to_offsets(batch["places"].value_lengths().to_numpy()),
        )
        loss, errors = _loss_and_gradient(
            terms.sums() + bias, batch["label"].to_numpy(), batch["weight"].to_numpy()
        )
        np.add.at(bucket_gradient, indices, np.repeat(errors, terms.lengths) * values)
        total_loss = total_loss + loss
        bias_gradient = bias_gradient + errors.sum()
    yield pa.record_batch(
        {
            "loss": [total_loss],
            "by_bucket": [bucket_gradient.astype(np.float32)],
            "by_bias": [bias_gradient],
        }
    )
