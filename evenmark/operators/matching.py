"""Fuzzy-match misspelled names against a reference list without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.operators.ranking import top_n_per_group
from evenmark.operators.skew import repartition_if_small
from evenmark.workspace import tabled

CHUNK_LENGTH = 3


def fuzzy_match_names(
    df: DataFrame,
    name_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_edits: int,
) -> DataFrame:
    """Add the closest reference name and its ``edit_distance``; both are null if none is within ``max_edits``.

    Names in ``df`` must be unique. Ties are broken by code point order.

    An edit changes at most one chunk of a name, so of any ``max_edits + 1`` chunks, at least one appears unchanged
    and at a nearby offset in every match. The rarest chunks of each reference name serve as blocking keys, which
    stops common words such as UNIVERSITY from inflating the candidate pairs, without losing any match.
    """
    chunk_keys = ["chunk_no", "chunk"]
    chunks = (
        reference_df.select(reference_col)
        .dropna()
        .distinct()
        .selectExpr(
            reference_col, _chunk_indexes_sql(f"length({reference_col})", max_edits)
        )
        .selectExpr(
            "*",
            f"substring({reference_col}, chunk_no * {CHUNK_LENGTH} + 1, {CHUNK_LENGTH}) AS chunk",
        )
    )
    chunks = with_group_aggregates(chunks, chunk_keys, F.expr("count(*) AS names"))
    rarest_chunks = top_n_per_group(
        chunks, [reference_col], ["names", "chunk_no"], max_edits + 1
    )
    # Materialize so the join strategy is based on the actual size; estimates ignore the fan-out of the probes.
    rarest_chunks = tabled(rarest_chunks.select(reference_col, *chunk_keys))

    start = f"chunk_no * {CHUNK_LENGTH} + 1"
    probes = (
        repartition_if_small(df)
        .selectExpr(
            name_col, _chunk_indexes_sql(f"length({name_col}) + {max_edits}", max_edits)
        )
        .selectExpr(
            "*",
            f"explode(sequence(greatest({start} - {max_edits}, 1), {start} + {max_edits})) AS start",
        )
        .selectExpr(
            name_col,
            "chunk_no",
            f"substring({name_col}, start, {CHUNK_LENGTH}) AS chunk",
        )
    )
    length_filter = f"abs(length({name_col}) - length({reference_col})) <= {max_edits}"
    candidate_pairs = null_safe_join(probes, rarest_chunks, chunk_keys, "inner").filter(
        length_filter
    )
    distance = f"levenshtein({name_col}, {reference_col}) AS edit_distance"
    nearest = candidate_pairs.groupBy(name_col).agg(
        F.expr(f"min(struct({distance}, {reference_col})) AS nearest")
    )
    matches = nearest.selectExpr(
        name_col, f"nearest.{reference_col}", "nearest.edit_distance"
    )
    return null_safe_join(
        df, matches.filter(f"edit_distance <= {max_edits}"), [name_col]
    )


def _chunk_indexes_sql(length_expr: str, max_edits: int) -> str:
    """Build SQL that explodes a string's chunk indexes. Short strings are padded to ``max_edits + 1`` with empty chunks."""
    return f"explode(sequence(0, greatest({max_edits}, int(({length_expr} - 1) DIV {CHUNK_LENGTH})))) AS chunk_no"
