"""Skew-tolerant joins.

None of these joins forces a broadcast. The number of cohorts and reviewers grows with the data, so Spark
broadcasts a side only if it is below the session's broadcast threshold, and shuffles it otherwise.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import quoted


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``right`` to ``left``, treating null join keys as equal.

    Besides matching rows with a null reviewer, null-safe keys keep skew join optimization available. Adaptive
    query execution splits a skewed join only if it has its own shuffles, and a join on plain keys would
    share them with the preceding or following aggregation.

    If ``on`` is empty, ``right`` must have a single row, whose columns are added to every row of ``left``.
    """
    if not on:
        return (
            left.withColumn("_only", right.select(F.struct("*")).scalar())
            .select("*", "_only.*")
            .drop("_only")
        )
    key_aliases = {key: f"_{key}_twin" for key in on}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns."""
    return null_safe_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys_df``."""
    return null_safe_join(df, keys_df.distinct(), keys_df.columns, "left_anti")


def apply_exclusion_list(
    df: DataFrame, exclusions: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Drop the rows that match an exclusion list. Rows with a null join key are always kept.

    ``on`` maps each column of ``exclusions`` to the expression on ``df`` that it is compared with.
    """
    exclusions = exclusions.select(
        [F.col(name).alias(f"_{name}_listed") for name in on]
    )
    return df.join(
        exclusions,
        [expr == F.col(f"_{name}_listed") for name, expr in on.items()],
        "left_anti",
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if ``by`` is empty.

    Unlike a window, this does not require all of a group's rows to be in one partition.
    """
    return null_safe_join(df, df.groupBy(*by).agg(*aggregates), by)


def star_join(
    base_df: DataFrame, dfs: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left-join DataFrames that each have at most one row per key. All joins share the same partitioning.

    Each has about as many rows as ``base_df``, so a sort-merge join is used regardless of Spark's size estimates.
    """
    return reduce(
        lambda acc, df: acc.join(df.hint("merge"), list(on), "left"), dfs, base_df
    )
