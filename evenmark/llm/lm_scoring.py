"""Distributed document scoring with a Katz backoff model that does not fit on a single machine.

Each token is shuffled, with its context, to the shard that holds all of its backoff n-grams. There the backoff
recursion computes its probability relative to its unigram probability. The unigram probability is added in the word's
own shard, where the next token is routed; the start-of-text marker substitutes for the end-of-text marker. Each token
is therefore shuffled once, regardless of the model order. Tasks pre-aggregate scores by document, then shuffle these
partial scores by document group for the final sum.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from evenmark.llm.arrays import RaggedArray, extend_hash, mix64, run_offsets
from evenmark.llm.good_turing import MAX_DISCOUNTED_COUNT, Unigrams
from evenmark.llm.katz import SHARD_TOKENS, SLICE_BYTES, KatzModel, group_by_task
from evenmark.llm.ngrams import ShardLayout, flatten_to_numpy, hash_ngrams
from evenmark.llm.sieve import BitmapFilter
from evenmark.llm.tasks import select_id_and_text, map_texts, use_system_memory_pool
from evenmark.operators.joins import null_safe_join
from evenmark.operators.reshape import union_by_name
from evenmark.workspace import release_tables, tabled

TASK_TOKENS = 2 * SHARD_TOKENS
PASSES = 2

# Fraction of rows sampled to estimate each shard's load. This only affects partitioning; all rows are scored.
_PLANNING_SAMPLE_FRACTION = 1 / 32

# Partial scores are shuffled as fixed-point integers in this unit, so their sum does not depend on the order.
_SCORE_UNIT = 2.0**-32

_PARTIAL_SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def score_documents(
    model: KatzModel,
    docs: DataFrame,
    task_tokens: int = TASK_TOKENS,
    passes: int = PASSES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``n_tokens`` includes the end-of-text token, and ``n_known`` counts in-vocabulary tokens. ``score`` is the log10
    probability under the model, and ``base_score`` the one under :meth:`Unigrams.log_baseline`. Both are always finite.
    A null text is treated as empty. Each row is scored on its own text, even if its id is null or duplicated. Texts
    are never truncated, other columns are ignored, and empty input gives empty output.

    A shard with more than ``task_tokens`` tokens to score is replicated across several tasks. The shards are split
    over ``passes`` sequential passes. Each pass rereads the texts, but frees its shuffle files before the next one and
    is not recomputed if an executor is lost later.
    """
    docs = select_id_and_text(docs)
    ambiguous_ids = tabled(
        docs.groupBy("doc_id")
        .count()
        .where("count > 1 OR doc_id IS NULL")
        .select("doc_id")
    )
    if ambiguous_ids.isEmpty():
        return _score_by_id(model, docs, task_tokens, passes)

    # Scores are aggregated by id. For null or duplicate ids, use a hash of the text as a surrogate key.
    id_filter = BitmapFilter(ambiguous_ids)
    hashed = id_filter.passing(docs, ["doc_id"]).withColumn(
        "text_hash", F.xxhash64("text")
    )
    distinct_texts = tabled(
        hashed.selectExpr("text_hash AS doc_id", "text").dropDuplicates(["doc_id"])
    )
    scores_by_text = _score_by_id(
        model, distinct_texts, task_tokens, passes
    ).withColumnRenamed("doc_id", "text_hash")
    scores_by_id = _score_by_id(
        model, id_filter.stopped(docs, ["doc_id"]), task_tokens, passes
    )
    return scores_by_id.unionByName(
        null_safe_join(hashed.drop("text"), scores_by_text, ["text_hash"]).drop(
            "text_hash"
        )
    )


def _score_by_id(
    model: KatzModel, docs: DataFrame, task_tokens: int, passes: int
) -> DataFrame:
    """Score documents like :func:`score_documents`, assuming unique, non-null ids."""
    shards = range(model.layout.value.shards)
    sampled = _tokens_by_shard(
        model.layout, docs.sample(_PLANNING_SAMPLE_FRACTION, seed=0), shards
    )
    load = F.sum(F.size("doc_id")) / _PLANNING_SAMPLE_FRACTION / task_tokens
    shard_loads = tabled(sampled.groupBy("shard").agg(load.alias("load")))
    # A document has at most one partial score per token, so each group gets at most about half a task's load.
    n_groups = max(
        len(shards), math.ceil(2 * (shard_loads.agg(F.sum("load")).first()[0] or 0))
    )
    shards_per_pass = math.ceil(len(shards) / passes)
    shard_ranges = (
        shards[start : start + shards_per_pass] for start in shards[::shards_per_pass]
    )
    partial_scores = union_by_name(
        [
            tabled(_score_pass(model, docs, shard_range, shard_loads, n_groups))
            for shard_range in shard_ranges
        ]
    )
    release_tables(shard_loads)
    grouped = group_by_task(partial_scores, n_groups, F.col("group"), "group")
    totals = grouped.applyInArrow(
        _sum_partial_scores,
        ", ".join(f"{name} long" for name in _PARTIAL_SCORE_COLUMNS),
    )
    return totals.withColumns(
        {name: -F.col(name) * _SCORE_UNIT for name in ("base_score", "score")}
    )


def _score_pass(
    model: KatzModel,
    docs: DataFrame,
    shards: range,
    shard_loads: DataFrame,
    n_groups: int,
) -> DataFrame:
    """Compute partial document scores for the given shards, reading only their partitions of the model."""
    layout = model.layout
    unigrams = model.unigrams
    factors = model.factors
    in_pass = F.col("shard").between(shards[0], shards[-1])
    n_tasks = max(
        len(shards),
        math.ceil(shard_loads.where(in_pass).agg(F.sum("load")).first()[0] or 0),
    )
    replica_counts = shard_loads.where("load > 1").selectExpr(
        "shard", "int(ceil(load)) AS copies"
    )

    def with_replica_count(rows: DataFrame) -> DataFrame:
        return (
            rows.where(in_pass)
            .join(replica_counts, "shard", "left")
            .fillna({"copies": 1})
        )

    def replicate(rows: DataFrame) -> DataFrame:
        return with_replica_count(rows).selectExpr(
            "* EXCEPT (copies)", "explode(sequence(0, copies - 1)) AS copy"
        )

    def group_by_replica(rows: DataFrame) -> GroupedData:
        task_id = F.expr(f"(shard - {shards[0]}) * {n_tasks}L DIV {len(shards)} + copy")
        return group_by_task(rows, n_tasks, task_id, "shard", "copy")

    salt_sql = "int(pmod(xxhash64(doc_id), copies)) AS copy"
    tokens = with_replica_count(_tokens_by_shard(layout, docs, shards)).selectExpr(
        "* EXCEPT (copies)", salt_sql
    )
    # The counts of frequent words are broadcast to every task, so they need not be shuffled with each bigram.
    has_broadcast_count = f"n = 2 AND word >= 0 AND word < {len(layout.value.frequent)}"
    ngrams = model.ngrams.selectExpr(
        "shard",
        "n",
        "context",
        "word",
        "count",
        f"IF({has_broadcast_count}, 0, shorter_count) AS shorter_count",
    )
    # Give context rows empty arrays, because Spark takes quadratic time to serialize consecutive null arrays to Python.
    empty_token_cols = dict.fromkeys(
        [*layout.value.places, "doc_id"], F.array().cast("array<long>")
    )
    tokens_and_contexts = tokens.unionByName(
        replicate(model.contexts).withColumns(empty_token_cols),
        allowMissingColumns=True,
    )
    cogrouped = group_by_replica(tokens_and_contexts).cogroup(
        group_by_replica(replicate(ngrams))
    )
    return cogrouped.applyInArrow(
        lambda rows, model_ngrams: _pack_partial_scores(
            _score_shard(layout.value, unigrams, factors, rows, model_ngrams), n_groups
        ),
        ", ".join(
            ["group long", *(f"{name} array<long>" for name in _PARTIAL_SCORE_COLUMNS)]
        ),
    )


class _Shard:
    """In-memory lookup tables for one shard of a model."""

    def __init__(
        self,
        layout: ShardLayout,
        factors: dict[int, np.ndarray],
        ngrams: pa.Table,
        contexts: pa.Table,
    ):
        self._contexts = pd.Index(contexts["context"].to_numpy())
        # get_indexer returns -1 for a missing key, so the last element of each array is the default for unseen keys.
        self._totals = np.append(contexts["total"].to_numpy(), 0)
        self._log_backoffs = np.append(np.log10(contexts["backoff"].to_numpy()), 0)
        scales = (
            contexts["shorter_denominator"].to_numpy()
            / contexts["denominator"].to_numpy()
        )
        discounts_by_order = np.stack(list(factors.values()))

        def apply_discount(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
            return (
                counts
                * discounts_by_order[
                    n - 1, np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
                ]
            )

        keys, log_ratios = [np.zeros(0, np.int64)], []
        for batch in ngrams.select(
            ["n", "context", "word", "count", "shorter_count"]
        ).to_batches():
            n, context, word, count, lower_order_count = (
                column.to_numpy() for column in batch.columns
            )
            lower_order_count = np.where(
                lower_order_count > 0,
                lower_order_count,
                layout.counts_of(word.view(np.uint64)),
            )
            ratios = apply_discount(count, n) / apply_discount(lower_order_count, n - 1)
            log_ratios.append(
                np.log10(ratios * scales[self._contexts.get_indexer(context)])
            )
            keys.append(_pair_keys(context, word))
        self._seen = pd.Index(np.concatenate(keys))
        self._gains = np.concatenate([*log_ratios, [np.nan]])

    def totals(self, contexts: np.ndarray) -> np.ndarray:
        """Return how often each context occurred in the training data."""
        return self._totals[self._contexts.get_indexer(hash_ngrams(contexts))]

    def gains(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ``log10(P(word | context) / P(word))`` for the last word of each n-gram."""
        if len(ngrams) == 1:
            return np.zeros(ngrams.shape[1])
        context_hashes = hash_ngrams(ngrams[:-1])
        log_ratios = self._gains[
            self._seen.get_indexer(_pair_keys(context_hashes, ngrams[-1]))
        ]
        is_unseen = np.isnan(log_ratios)
        log_ratios[is_unseen] = self._log_backoffs[
            self._contexts.get_indexer(context_hashes[is_unseen])
        ]
        return log_ratios + self.gains(ngrams[1:])


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return extend_hash(contexts.view(np.uint64), words.view(np.uint64)).view(np.int64)


def _tokens_by_shard(
    layout: Broadcast[ShardLayout], docs: DataFrame, shards: range
) -> DataFrame:
    """Return the tokens assigned to the given shards, each with its context and ``doc_id``."""

    def extract_tokens(batch: pa.RecordBatch) -> dict:
        ngrams, lengths = layout.value.ngrams(batch["text"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
        shard_ids = layout.value.shards_of(ngrams)
        selected = np.flatnonzero(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )
        return layout.value.by_shard(
            ngrams.take(selected, axis=1), doc_id=doc_ids[selected]
        )

    return map_texts(docs, extract_tokens, layout.value.schema("doc_id"), SLICE_BYTES)


def _score_shard(
    layout: ShardLayout,
    unigrams: Unigrams,
    factors: dict[int, np.ndarray],
    rows: pa.Table,
    model_ngrams: pa.Table,
) -> np.ndarray:
    """Compute one shard's partial scores per document. ``rows`` holds both its token rows and its context rows."""
    use_system_memory_pool()
    is_context = rows["context"].is_valid().to_numpy()
    shard = _Shard(
        layout,
        factors,
        model_ngrams,
        rows.drop_columns([*layout.places, "doc_id"]).filter(is_context),
    )
    partial_scores = [np.zeros((len(_PARTIAL_SCORE_COLUMNS), 0), np.int64)]
    for tokens in (rows.slice(i, 1) for i in np.flatnonzero(~is_context)):
        ngrams, (doc_indices, doc_ids) = layout.matrix(tokens), pd.factorize(
            flatten_to_numpy(tokens["doc_id"]), sort=True
        )
        counts = shard.totals(ngrams[-2:-1])
        scores = (
            unigrams.log_baseline(counts),
            unigrams.log_probability(counts) + shard.gains(ngrams),
        )
        sums = [
            np.bincount(doc_indices, weights)
            for weights in (None, counts > 0, *(-s / _SCORE_UNIT for s in scores))
        ]
        partial_scores.append(np.vstack([doc_ids, np.rint(sums).astype(np.int64)]))
    return np.concatenate(partial_scores, axis=1)


def _pack_partial_scores(partial_scores: np.ndarray, n_groups: int) -> pa.Table:
    """Hash-partition partial scores by document into one row per ``group``, with an array column for each field."""
    group_ids = (mix64(partial_scores[0].view(np.uint64)) % n_groups).view(np.int64)
    sort_order = np.argsort(group_ids, kind="stable")
    offsets = run_offsets(group_ids[sort_order]).astype(np.int32)
    arrays = (
        pa.ListArray.from_arrays(offsets, values[sort_order])
        for values in partial_scores
    )
    return pa.table(
        [group_ids[sort_order[offsets[:-1]]], *arrays],
        ["group", *_PARTIAL_SCORE_COLUMNS],
    )


def _sum_partial_scores(rows: pa.Table) -> pa.Table:
    """Sum partial scores by document, given all :func:`_pack_partial_scores` rows for one group."""
    use_system_memory_pool()
    doc_ids = flatten_to_numpy(rows["doc_id"])
    sort_order = np.argsort(doc_ids)
    offsets = run_offsets(doc_ids[sort_order])
    sums = (
        RaggedArray(flatten_to_numpy(rows[name])[sort_order], offsets).sums()
        for name in _PARTIAL_SCORE_COLUMNS[1:]
    )
    return pa.table(
        [doc_ids[sort_order[offsets[:-1]]], *sums], list(_PARTIAL_SCORE_COLUMNS)
    )
