"""Exact deduplication by progressive refinement, using only built-in functions.

Texts are grouped by length, then by prefix hash, and only those that collide on both are hashed in full. Every
grouping is an aggregation, so partial aggregation shrinks large duplicate groups within each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import quoted
from evenmark.llm.sieve import BitmapFilter
from evenmark.operators.joins import semi_join, with_group_aggregates
from evenmark.workspace import release_tables, tabled

PREFIX_CHARS = 128
FINGERPRINT_COLUMNS = ("length", "prefix_hash")


def find_exact_duplicates(
    docs: DataFrame, extra_columns: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``extra_columns`` for every input row.

    The largest id in each duplicate group is kept. Null text equals empty text, and a null id sorts lowest.
    Identical rows each count towards ``group_size`` and get the same result. Texts are compared in full, other
    columns are ignored, and empty input gives empty output.
    """
    row = F.struct("doc_id", *map(quoted, extra_columns)).alias("row")
    fingerprints = tabled(docs.select(row, *_fingerprint_columns(prefix_chars)))
    candidate_filter = _build_candidate_filter(fingerprints)

    candidates = tabled(
        candidate_filter.passing(docs, _fingerprint_columns(prefix_chars)).select(
            row, _full_hash()
        )
    )
    aggregates = (
        F.expr("max(row.doc_id) AS keep_id"),
        F.expr("count(*) AS group_size"),
    )
    candidate_groups = with_group_aggregates(
        candidates, ["full_hash"], *aggregates
    ).drop("full_hash")
    singletons = candidate_filter.stopped(fingerprints, FINGERPRINT_COLUMNS).selectExpr(
        "row", "row.doc_id AS keep_id", "1L AS group_size"
    )
    return candidate_groups.unionByName(singletons).selectExpr(
        "row.doc_id",
        "keep_id",
        "group_size",
        "row.doc_id <=> keep_id AS kept",
        *(f"row.{quoted(name)}" for name in extra_columns),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by text, returning all columns of the row that :func:`find_exact_duplicates` keeps.

    If several rows tie on that id, exactly one is kept. Only candidate duplicates are shuffled.
    """
    fingerprints = tabled(docs.select(*_fingerprint_columns(prefix_chars)))
    candidate_filter = _build_candidate_filter(fingerprints)
    release_tables(fingerprints)

    candidates = candidate_filter.passing(
        docs, _fingerprint_columns(prefix_chars)
    ).select(F.struct("*").alias("row"), _full_hash())
    deduplicated = (
        candidates.groupBy("full_hash")
        .agg(F.expr("max_by(row, struct(row.doc_id)) AS row"))
        .select("row.*")
    )
    return candidate_filter.stopped(docs, _fingerprint_columns(prefix_chars)).union(
        deduplicated
    )


def _fingerprint_columns(prefix_chars: int) -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [
        F.octet_length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix_hash"),
    ]


def _full_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("full_hash")


def _build_candidate_filter(fingerprints: DataFrame) -> BitmapFilter:
    same_length = semi_join(
        fingerprints, _find_duplicate_keys(fingerprints, ["length"])
    )
    return BitmapFilter(_find_duplicate_keys(same_length, FINGERPRINT_COLUMNS))


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).count().filter("count > 1").drop("count")
