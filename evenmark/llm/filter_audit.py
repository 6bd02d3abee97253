"""Audit the overlap between corpus filters and how many documents each removes under every filter order.

Whether a document fails a filter is independent of the order, so one bitmask per document is sufficient. Texts are
range-partitioned by prefix and inserted in full into radix tries. A trie traversal visits each distinct text once, with
its minimum id, which determines the duplicate bit and lets the other filters run once per text. The masks are then
counted, and the metrics for every order are derived from that small set of counts.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.functions import quoted
from evenmark.llm.arrays import run_offsets
from evenmark.llm.prefix_ranges import (
    BYTES_PER_SAMPLE,
    PrefixRanges,
    fit_ranges,
    prefix_key,
)
from evenmark.llm.radix_trie import RadixTrie, Terminal
from evenmark.llm.tasks import use_system_memory_pool
from evenmark.llm.text_filters import (
    Text,
    TextFilter,
    contains_any,
    too_many_capitals,
    too_repetitive,
    too_short,
)
from evenmark.operators.joins import with_group_aggregates
from evenmark.operators.reshape import union_by_name
from evenmark.workspace import tabled

# Sentinel used in place of a text filter: a document fails if any row with a smaller id has the same text.
DUPLICATE_FILTER = "later copy"

Filters = Mapping[str, TextFilter | str]

FILTERS: Filters = {
    "A": too_short(200),
    "B": too_repetitive(50),
    "C": too_many_capitals(2),
    "D": contains_any("#$%&*|"),
    "E": DUPLICATE_FILTER,
}

# Seven filters already produce 5,040 permutations.
MAX_FILTERS = 7

_MEMBERS_FIELD = "members array<struct<doc_id: long, part: string>>"


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Filters = FILTERS, part: str = "source"
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and ``step``.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops. Of the removed documents,
    ``good_lost`` have ``quality`` = 1 and ``toxic_lost`` have ``toxic`` = 1. ``redundant`` counts documents that fail
    the step's filter but were removed earlier, and ``unique_fails`` those that fail only this filter. ``shapley`` is
    the filter's ``removed`` summed over all orders; divide it by the number of orders to get the Shapley value.

    Filter names must be single letters. See :func:`compute_failure_masks` for edge cases. If an id has several labels,
    any label equal to 1 counts, once per document row with that id. Null labels and null ids never match.
    """
    if not 0 < len(filters) <= MAX_FILTERS or not all(
        len(name) == 1 and name.isalpha() for name in filters
    ):
        raise ValueError(
            f"expected 1 to {MAX_FILTERS} filters, each named by one letter, found {list(filters)}"
        )
    return _aggregate_filter_orders(
        _count_masks(compute_failure_masks(docs, filters, part), labels),
        "".join(filters),
    )


def compute_failure_masks(
    docs: DataFrame,
    filters: Filters = FILTERS,
    part: str = "source",
    *,
    bytes_per_sample: int = BYTES_PER_SAMPLE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` as a string, and a ``mask`` with bit ``i`` set if it fails filter ``i``.

    A null text or part is treated as empty, and texts are compared in full regardless of length. Identical rows are
    preserved and, because they share an id, are not duplicates of each other. A row with a null id is never flagged as
    a duplicate and never causes another row to be. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.selectExpr(
        f"struct(bigint(doc_id) AS doc_id, make_valid_utf8(coalesce(string({quoted(part)}), '')) AS part) AS member",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    ranges = fit_ranges(texts, bytes_per_sample)
    group_duplicates = partial(
        _group_duplicates, docs.sparkSession.sparkContext.broadcast(ranges)
    )
    evaluate_range = partial(_evaluate_range, list(filters.values()))
    evaluated = tabled(
        texts.withColumn("key", prefix_key())
        .mapInArrow(
            group_duplicates,
            f"range int, shared boolean, key binary, text binary, {_MEMBERS_FIELD}",
        )
        .repartitionById(len(ranges), "range")
        .selectExpr("*", "array_min(members.doc_id) AS first_id")
        .sortWithinPartitions("key", F.asc_nulls_last("first_id"))
        .mapInArrow(
            evaluate_range,
            f"shared_text binary, first_id long, mask long, {_MEMBERS_FIELD}",
        )
    )

    # A heavily duplicated text can span several ranges, each with its own minimum id, so take the global minimum.
    shared = evaluated.filter("shared_text IS NOT NULL").withColumnRenamed(
        "first_id", "first_in_range"
    )
    shared = with_group_aggregates(
        shared, ["shared_text"], F.expr("min(first_in_range) AS first_id")
    )
    rows = union_by_name([evaluated.filter("shared_text IS NULL"), shared]).selectExpr(
        "inline(members)", "first_id", "mask"
    )
    duplicate_bits = sum(
        1 << bit
        for bit, predicate in enumerate(filters.values())
        if predicate == DUPLICATE_FILTER
    )
    return rows.selectExpr(
        "doc_id", "part", f"mask | IF(doc_id > first_id, {duplicate_bits}L, 0L) AS mask"
    )


def _group_duplicates(
    ranges: Broadcast[PrefixRanges], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch by text, emitting one row per distinct text with its target range and its ``members`` rows."""
    use_system_memory_pool()
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        text_codes = batch["text"].dictionary_encode().indices.to_numpy()
        sort_indices = np.argsort(text_codes)
        offsets = run_offsets(text_codes[sort_indices])
        distinct = batch.take(sort_indices[offsets[:-1]])
        keys = distinct["key"].to_pylist()
        yield pa.record_batch(
            {
                "range": pa.array(
                    [ranges.value.number(key, partition_id) for key in keys], pa.int32()
                ),
                "shared": pa.array(map(ranges.value.is_shared, keys), pa.bool_()),
                "key": distinct["key"],
                "text": distinct["text"].cast(pa.binary()),
                "members": pa.ListArray.from_arrays(
                    offsets, batch["member"].take(sort_indices)
                ),
            }
        )


def _evaluate_range(
    filters: Sequence[TextFilter | str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the minimum id and the bitmask of failed text filters for each duplicate group in a range.

    Groups arrive sorted by key and then id. However large the range is, the trie therefore only needs to hold the
    current batch plus the texts carried over from the previous batch's last key.
    """
    use_system_memory_pool()
    text_filters = [
        (1 << bit, predicate)
        for bit, predicate in enumerate(filters)
        if predicate != DUPLICATE_FILTER
    ]
    carryover: list[Terminal] = []
    last_key = None
    for batch in batches:
        trie, keys = RadixTrie(), batch["key"].to_pylist()
        for terminal in carryover:
            trie.insert(terminal.text, terminal.first_id)
        for row, (text, first_id) in enumerate(
            zip(batch["text"].to_pylist(), batch["first_id"].to_pylist())
        ):
            trie.insert(text, first_id, row)

        first_ids = np.empty(len(batch), object)
        masks = np.empty(len(batch), np.int64)
        carryover = []
        for terminal in trie:
            if terminal.entries:
                text = Text(terminal.text)
                masks[terminal.entries] = sum(
                    bit for bit, predicate in text_filters if predicate(text)
                )
                first_ids[terminal.entries] = terminal.first_id
            if (keys[terminal.entries[0]] if terminal.entries else last_key) == keys[
                -1
            ]:
                carryover.append(terminal)
        last_key = keys[-1]
        is_unshared = ~batch["shared"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "shared_text": batch["text"].take(
                    pa.array(np.arange(len(batch)), mask=is_unshared)
                ),
                "first_id": pa.array(first_ids, pa.int64()),
                "mask": masks,
                "members": batch["members"],
            }
        )


def _count_masks(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``counts`` array for each part, with the ``docs``, ``good`` and ``toxic`` document counts per mask."""
    label_flags = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    labelled = masks.join(label_flags.filter("good OR toxic"), "doc_id")
    counts = (
        union_by_name([masks.withColumn("listed", F.lit(True)), labelled])
        .groupBy("part", "mask")
        .agg(
            F.expr("count_if(listed) AS docs"),
            F.expr("count_if(good) AS good"),
            F.expr("count_if(toxic) AS toxic"),
        )
    )
    return counts.groupBy("part").agg(
        F.expr("collect_list(struct(mask, docs, good, toxic)) AS counts")
    )


def _aggregate_filter_orders(mask_counts: DataFrame, filter_names: str) -> DataFrame:
    def filter_bit_at(step: str) -> str:
        return f"shiftleft(1, instr('{filter_names}', substr(filter_order, {step}, 1)) - 1)"

    def sum_if(value: str, condition: str) -> str:
        return f"aggregate(counts, 0L, (so_far, c) -> so_far + IF({condition}, {value}, 0L))"

    orders = ",".join(map("".join, permutations(filter_names)))
    steps = (
        mask_counts.selectExpr("*", f"explode(split('{orders}', ',')) AS filter_order")
        .selectExpr("*", f"explode(sequence(1, {len(filter_names)})) AS step")
        .selectExpr(
            "*",
            f"{filter_bit_at('step')} AS own",
            f"aggregate(sequence(1, step), 0, (bits, earlier) -> bits | {filter_bit_at('earlier')}) AS applied",
        )
    )
    fails_filter = "c.mask & own != 0"
    removed_at_step = "c.mask & applied = own"
    return steps.selectExpr(
        "part",
        "filter_order",
        "step",
        f"{sum_if('c.docs', 'c.mask & applied = 0')} AS kept",
        f"{sum_if('c.docs', removed_at_step)} AS removed",
        f"{sum_if('c.docs', f'{fails_filter} AND NOT {removed_at_step}')} AS redundant",
        f"{sum_if('c.docs', 'c.mask = own')} AS unique_fails",
        f"{sum_if('c.good', removed_at_step)} AS good_lost",
        f"{sum_if('c.toxic', removed_at_step)} AS toxic_lost",
        # Among the filters a document fails, each comes first in the same number of permutations.
        f"{sum_if(f'c.docs * ({factorial(len(filter_names))} DIV bit_count(c.mask))', fails_filter)} AS shapley",
    )
