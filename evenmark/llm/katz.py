"""Train a Katz backoff model on all n-grams of a corpus.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context count. An unseen
n-gram gets the context's backoff weight times its lower-order probability. The weights normalize the word
probabilities to exactly 1 in every context. If nothing in a context is discounted, a pseudocount of one is added to
it so that no text has zero probability.

N-grams are not pruned. The model is stored as two Parquet tables in the shared folder, with one row per n-gram and
per context, partitioned into a number of shards that scales with its size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from evenmark.llm.arrays import iter_text_slices
from evenmark.llm.good_turing import MAX_DISCOUNTED_COUNT, Unigrams, discount_factors
from evenmark.llm.ngrams import (
    ShardLayout,
    flatten_to_numpy,
    hash_ngrams,
    suffix_sort_key,
    count_distinct_ngrams,
    hash_tokens,
)
from evenmark.llm.tasks import MEGABYTE, map_texts, use_system_memory_pool
from evenmark.operators.joins import null_safe_join
from evenmark.workspace import release_tables, tabled

ORDER = 2
SHARD_TOKENS = 1 << 21
SLICE_BYTES = 4 * MEGABYTE

# Maximum number of frequent words to broadcast. They get compact codes; the limit does not affect the model.
MAX_FREQUENT_WORDS = 1 << 20

# With more shards than this, each task processes several shards sequentially.
MAX_TASKS = 1 << 16

_BATCH_NGRAMS = 1 << 16

_NGRAM_SCHEMA = "shard int, n int, context long, shorter long, home int, parts int, word long, count long, shorter_count long"
_CONTEXT_SCHEMA = "shard int, context long, total long, denominator long, shorter_denominator long, backoff double"


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model.

    ``ngrams`` has one row per n-gram of order ``n`` >= 2, with its ``context``, last ``word`` and ``count``, plus the
    ``shorter_count`` of that word after the lower-order context ``shorter``. A context spans ``parts`` shards starting
    at shard ``home``, and ``contexts`` replicates its ``total``, ``denominator`` and ``backoff`` weight to each of
    them. ``factors`` holds the discount factors for each order.
    """

    layout: Broadcast[ShardLayout]
    unigrams: Unigrams
    factors: dict[int, np.ndarray]
    ngrams: DataFrame
    contexts: DataFrame

    def save(self, folder: str) -> None:
        """Write the model to a new folder, with both tables partitioned by shard, for reuse across sessions."""
        layout = self.layout.value
        unigrams = self.unigrams
        summary = {
            "shards": layout.shards,
            "frequent": layout.frequent.to_numpy(),
            "counts": layout.counts,
            "parts": layout.parts.astype(np.int64),
            "tokens": unigrams.tokens,
            "words": unigrams.words,
            "freed": unigrams.freed,
            "factors": list(self.factors.values()),
        }
        for name, table in {"ngrams": self.ngrams, "contexts": self.contexts}.items():
            table.repartition("shard").write.parquet(
                f"{folder}/{name}", partitionBy="shard", compression="zstd"
            )
        self.ngrams.sparkSession.createDataFrame(
            pa.Table.from_pylist([summary])
        ).write.parquet(f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model written by :meth:`save`."""
        summary = spark.read.parquet(f"{folder}/summary").first()
        factors = dict(enumerate(map(np.array, summary.factors), start=1))
        frequent_words = pd.Index(summary.frequent, np.int64)
        counts = np.array(summary.counts, np.int64)
        layout = ShardLayout(
            len(factors),
            summary.shards,
            frequent_words,
            counts,
            np.array(summary.parts, np.uint64),
        )
        return cls(
            spark.sparkContext.broadcast(layout),
            Unigrams(summary.tokens, summary.words, factors[1], summary.freed),
            factors,
            spark.read.schema(_NGRAM_SCHEMA).parquet(f"{folder}/ngrams"),
            spark.read.schema(_CONTEXT_SCHEMA).parquet(f"{folder}/contexts"),
        )


def train_katz(
    docs: DataFrame,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> KatzModel:
    """Train on the full ``text`` of every row, including duplicates. A null text contributes only its end token.

    Empty input gives an empty vocabulary. ``shard_tokens`` and ``max_frequent_words`` affect only the storage layout.
    Above order 2, contexts that end in a very frequent word are replicated to each of that word's shards, which suits
    training sets of up to a few billion tokens; the corpus being scored can be any size.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    texts = docs.select("text")
    partial_word_counts = map_texts(
        texts, _count_words, "word long, count long", 8 * MEGABYTE
    )
    vocabulary = tabled(
        partial_word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    unigrams, layout = _fit_unigrams_and_layout(
        vocabulary, order, shard_tokens, max_frequent_words
    )
    layout = docs.sparkSession.sparkContext.broadcast(layout)

    partial_counts = map_texts(
        texts, partial(_count_ngrams, layout), layout.value.schema("count"), SLICE_BYTES
    )
    shards = group_by_task(partial_counts, layout.value.shards, F.col("shard"), "shard")
    counts = tabled(
        shards.applyInArrow(
            lambda table: _merge_counts(layout.value, table), _NGRAM_SCHEMA
        ),
        ["shard"],
        "zstd",
    )

    # Only frequent word counts are broadcast, so bigrams ending in any other word get its count through a join.
    word_counts = vocabulary.withColumnRenamed("count", "shorter_count")
    rare_bigrams = _partition_by_shard(
        counts.where("shorter_count = 0")
        .drop("shorter_count")
        .join(word_counts, "word"),
        layout.value,
    )
    release_tables(vocabulary)
    ngrams = counts.where("shorter_count > 0").unionByName(rare_bigrams)
    factors = {1: unigrams.factors, **_compute_discounts(ngrams, order)}
    return KatzModel(
        layout,
        unigrams,
        factors,
        ngrams,
        _contexts(ngrams, layout.value, unigrams, factors),
    )


def group_by_task(
    df: DataFrame, n_tasks: int, task_id: Column, *keys: str
) -> GroupedData:
    """Partition and group rows by explicit task id. Hash partitioning would spread shards unevenly across tasks."""
    n_tasks = min(n_tasks, MAX_TASKS)
    return (
        df.withColumn("task", (task_id % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", *keys)
    )


def _partition_by_shard(df: DataFrame, layout: ShardLayout) -> DataFrame:
    return tabled(
        df.repartitionById(min(layout.shards, MAX_TASKS), "shard"), ["shard"], "zstd"
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    tokens = [
        hash_tokens(batch["text"][rows]).values
        for rows in iter_text_slices(batch["text"], MEGABYTE)
    ]
    words, counts = np.unique(np.concatenate(tokens), return_counts=True)
    return {"word": words.view(np.int64), "count": counts}


def _fit_unigrams_and_layout(
    vocabulary: DataFrame, order: int, shard_tokens: int, max_frequent_words: int
) -> tuple[Unigrams, ShardLayout]:
    # Counts above 16 are rounded down to a power of two, so the histogram has fewer than a hundred rows.
    bucket = F.expr(
        "IF(count <= 16, count, shiftleft(1L, length(bin(count)) - 1)) AS step"
    )
    histogram = sorted(
        vocabulary.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    frequencies = {count: n_words for count, n_words, _ in histogram}
    unigrams = Unigrams.estimate(
        sum(n_tokens for *_, n_tokens in histogram),
        sum(frequencies.values()),
        frequencies,
    )

    cumulative_words = np.cumsum(list(frequencies.values()))
    count_cutoff = max(
        (
            count
            for count, n_words in zip(frequencies, cumulative_words)
            if n_words > max_frequent_words
        ),
        default=0,
    )
    frequent_words = vocabulary.where(F.col("count") > count_cutoff).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    n_shards = unigrams.tokens // shard_tokens + 1
    counts = frequent_words["count"].to_numpy()
    # Limit skew by splitting frequent words, so none contributes much more than a quarter of any shard's tokens.
    parts = np.minimum(counts * 4 // shard_tokens + 1, n_shards).astype(np.uint64)
    return unigrams, ShardLayout(
        order,
        n_shards,
        pd.Index(frequent_words["word"].to_numpy()),
        counts,
        parts[parts > 1],
    )


def _count_ngrams(layout: Broadcast[ShardLayout], batch: pa.RecordBatch) -> dict:
    ngrams, _ = layout.value.ngrams(batch["text"])
    distinct_indices, counts = count_distinct_ngrams(ngrams)
    return layout.value.by_shard(ngrams.take(distinct_indices, axis=1), count=counts)


def _merge_counts(layout: ShardLayout, table: pa.Table) -> pa.Table:
    """Merge one shard's partial highest-order counts from each corpus slice into n-gram counts for every order."""
    use_system_memory_pool()
    max_order_ngrams = layout.matrix(table)
    partial_counts = flatten_to_numpy(table["count"])
    batches, lower_order_counts = [], None
    for n in range(2, layout.order + 1):
        distinct_indices, counts = count_distinct_ngrams(
            max_order_ngrams[-n:], partial_counts
        )
        sort_indices = np.argsort(
            suffix_sort_key(max_order_ngrams[-2:].take(distinct_indices, axis=1))
        )
        ngrams = max_order_ngrams[-n:].take(distinct_indices[sort_indices], axis=1)
        counts = counts[sort_indices]
        home_shards, parts = layout.homes(ngrams[-2])
        columns = {
            "shard": pa.repeat(table["shard"][0], len(counts)),
            "n": np.full(len(counts), n, np.int32),
            "context": hash_ngrams(ngrams[:-1]),
            "shorter": hash_ngrams(ngrams[1:-1]),
            "home": home_shards.astype(np.int32),
            "parts": parts.astype(np.int32),
            "word": ngrams[-1].view(np.int64),
            "count": counts,
            "shorter_count": (
                layout.counts_of(ngrams[-1])
                if n == 2
                else lower_order_counts.loc[hash_ngrams(ngrams[1:])].to_numpy()
            ),
        }
        batches += pa.table(columns).to_batches(_BATCH_NGRAMS)
        if n < layout.order:
            lower_order_counts = pd.Series(counts, hash_ngrams(ngrams))
    return pa.Table.from_batches(batches)


def _compute_discounts(ngrams: DataFrame, order: int) -> dict[int, np.ndarray]:
    frequencies = (
        ngrams.where(F.col("count") <= MAX_DISCOUNTED_COUNT + 1)
        .groupBy("n", "count")
        .agg(F.count("*"))
        .collect()
    )
    return {
        n: discount_factors(
            {
                count: n_distinct
                for length, count, n_distinct in frequencies
                if length == n
            }
        )
        for n in range(2, order + 1)
    }


def _contexts(
    ngrams: DataFrame,
    layout: ShardLayout,
    unigrams: Unigrams,
    factors: dict[int, np.ndarray],
) -> DataFrame:
    """Compute each context's backoff weight: its freed mass divided by the lower-order mass of its unseen words."""
    factors_by_order = F.lit(
        [order_factors.tolist() for order_factors in factors.values()]
    )

    def apply_discount(count_col: str, n: Column) -> Column:
        return (
            F.col(count_col)
            * factors_by_order[n - 1][
                F.least(count_col, F.lit(MAX_DISCOUNTED_COUNT + 1)).cast("int")
            ]
        )

    contexts = ngrams.groupBy("context", "shorter", "home", "parts").agg(
        F.sum("count").alias("total"),
        F.sum(F.col("count") - apply_discount("count", F.col("n"))).alias("freed"),
        F.sum(apply_discount("shorter_count", F.col("n") - 1)).alias("covered"),
    )
    contexts = contexts.selectExpr("*", "total + int(freed = 0) AS denominator")
    if layout.order > 2:
        contexts = tabled(contexts)
        with_lower_order = null_safe_join(
            contexts,
            contexts.selectExpr("context AS shorter", "denominator AS whole"),
            ["shorter"],
        )
    else:
        with_lower_order = contexts.selectExpr("*", "NULL AS whole")
    weighted = with_lower_order.withColumn(
        "whole", F.expr(f"coalesce(whole, {unigrams.denominator}L)")
    ).selectExpr(
        f"explode(transform(sequence(home, home + parts - 1), part -> part % {layout.shards})) AS shard",
        "context",
        "total",
        "denominator",
        "whole AS shorter_denominator",
        "IF(freed = 0, 1, freed) / denominator / (1 - covered / whole) AS backoff",
    )
    weighted = _partition_by_shard(weighted, layout)
    release_tables(contexts)
    return weighted
