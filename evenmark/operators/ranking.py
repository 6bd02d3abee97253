"""Ranking, cutoff scores and top-N selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ordered import RunningTotal, with_window_columns
from evenmark.operators.skew import split_skewed_groups
from evenmark.policy import COHORT_KEY, INTERVIEW_PLACES


def ranking_order(*scores: ColumnOrName, tie_break: str = "cas_id") -> list[Column]:
    """Return a sheet's sort order: scores descending with nulls last, then a unique tiebreaker for determinism."""
    return [*map(F.desc_nulls_last, scores), F.asc(tie_break)]


def add_rank(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = COHORT_KEY,
    name: str = "sheet_rank",
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per group. Skewed groups are split across tasks; see :func:`with_window_columns`."""
    return with_window_columns(
        df, by, order, {name: RunningTotal("1")}, sized_by=sized_by
    )


def compute_medians_by_sorting(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact median per group of a non-null column whose cardinality is too high for Spark's ``median``.

    The built-in aggregate holds a group's distinct values in one task, whereas this range-partitions them.
    """
    median_values = compute_rank_counts(df, by, value_col).filter(
        "total BETWEEN 2 * below AND 2 * (below + tied)"
    )
    return median_values.groupBy(*by).agg(F.avg(value_col).alias(value_col))


def compute_rank_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """For each distinct value in a group, count the rows ``below``, ``tied`` and ``above``, and the group ``total``.

    The window runs over pre-aggregated value counts rather than raw rows, and is range-partitioned if a group has too
    many distinct values for one task. ``weight_col`` optionally gives each row's frequency weight.
    """
    counts = df.groupBy(*by, value_col).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("tied")
    )
    counts, skewed_counts = split_skewed_groups(counts, by)
    window = Window.partitionBy(*by).orderBy(value_col)
    tied_sum = F.sum("tied")
    totals = counts.withColumns(
        {
            "_through": tied_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": tied_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    if skewed_counts is not None:
        cumulative = with_window_columns(
            skewed_counts, by, [value_col], {"_through": RunningTotal("tied")}
        )
        totals = totals.unionByName(
            null_safe_join(
                cumulative, skewed_counts.groupBy(*by).agg(tied_sum.alias("total")), by
            )
        )
    return totals.selectExpr(
        "* EXCEPT (_through)", "_through - tied AS below", "total - _through AS above"
    )


def add_rank_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add the counts from :func:`compute_rank_counts` to every row. ``above + 1`` is the descending rank, shared by ties."""
    return null_safe_join(df, compute_rank_counts(df, by, value_col), [*by, value_col])


def top_n_with_ties(
    df: DataFrame, by: Sequence[str], value_col: str, places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, including all ties, with their rank counts."""
    top_values = compute_rank_counts(df, by, value_col).filter(f"above < {places:d}")
    return null_safe_join(df, top_values, [*by, value_col], "inner")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    places: int,
    name: str = "place",
) -> DataFrame:
    """Return each group's first ``places`` rows, numbered. Spark applies the limit per partition before the shuffle."""
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"{name} <= {places:d}")


def add_cutoff_score(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = COHORT_KEY,
    places: int = INTERVIEW_PLACES,
) -> DataFrame:
    """Add ``cut_score``: the value ranked at position ``places``, or the group's minimum if it has fewer rows."""
    top_rows = top_n_per_group(
        df.select(*by, value_col), by, [F.desc(value_col)], places
    )
    return null_safe_join(
        df, top_rows.groupBy(*by).agg(F.min(value_col).alias("cut_score")), by
    )
