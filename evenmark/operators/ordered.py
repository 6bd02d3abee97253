"""Skew-tolerant window functions: running totals and lag/lead values for groups of any size.

A regular window processes each group in one task, which is the fastest plan for groups of ordinary size. Only skewed
groups are range-partitioned into equal parts. The window then runs within each partition, and a small summary table
carries totals and boundary values across partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName
from evenmark.operators.joins import anti_join, semi_join, null_safe_join
from evenmark.operators.skew import find_skewed_keys, task_count
from evenmark.workspace import checkpoint_to_shared_dir, tabled


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of a non-null SQL expression, including the current row."""

    value: str

    def over(self, window: WindowSpec) -> Column:
        return self.of_piece().over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def of_piece(self) -> Column:
        return F.expr(f"sum({self.value})")

    def carry(self, summary_col: str, pieces: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            pieces.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_col: str, carry_col: str) -> Column:
        return F.expr(f"{local_col} + coalesce({carry_col}, 0)")


@dataclass(frozen=True)
class NearestNonNull:
    """The previous non-null value of a SQL expression, or the next one if ``after`` is set."""

    value: str
    after: bool = False

    def over(self, window: WindowSpec) -> Column:
        return self.carry(self.value, window)

    def of_piece(self) -> Column:
        agg_fn = "min_by" if self.after else "max_by"
        return F.expr(
            f"{agg_fn}({self.value}, _position) FILTER (WHERE ({self.value}) IS NOT NULL)"
        )

    def carry(self, summary_col: str, pieces: WindowSpec) -> Column:
        return F.expr(
            f"{'lead' if self.after else 'lag'}({summary_col}) IGNORE NULLS"
        ).over(pieces)

    def combine(self, local_col: str, carry_col: str) -> Column:
        return F.coalesce(local_col, carry_col)


WindowStep = RunningTotal | NearestNonNull


def with_window_columns(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    steps: Mapping[str, WindowStep],
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add one window column per step, partitioned by ``by`` and sorted by ``order``, which must have no ties.

    ``sized_by`` is a DataFrame used for skew detection that is cheaper to count than ``rows``, usually the raw
    input. It must have at least as many rows per group, when grouped by whichever ``by`` columns it contains.
    """
    sizing_df = rows if sized_by is None else sized_by
    skewed_keys = find_skewed_keys(
        sizing_df, [key for key in by if key in sizing_df.columns]
    )
    window = Window.partitionBy(*by).orderBy(*order)
    window_cols = {name: step.over(window) for name, step in steps.items()}
    if skewed_keys is None:
        return rows.withColumns(window_cols)
    if not skewed_keys.columns:
        return _walk_in_pieces(rows, by, order, steps)
    rows = tabled(rows)
    skewed_result = _walk_in_pieces(semi_join(rows, skewed_keys), by, order, steps)
    return (
        anti_join(rows, skewed_keys).withColumns(window_cols).unionByName(skewed_result)
    )


def _walk_in_pieces(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    # Range boundaries are sampled. Checkpoint so they stay the same for both uses below and across retries.
    partitioned = checkpoint_to_shared_dir(
        rows.repartitionByRange(task_count(rows), *by, *order)
        .sortWithinPartitions(*by, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _piece",
            "monotonically_increasing_id() AS _position",
        )
    )
    carry_cols = {name: f"_{name}_carried" for name in steps}

    summaries = partitioned.groupBy(*by, "_piece").agg(
        *(step.of_piece().alias(name) for name, step in steps.items())
    )
    group_window = Window.partitionBy(*by)
    carry_df = summaries.select(
        *by,
        "_piece",
        F.count("*").over(group_window).alias("_pieces"),
        *(
            step.carry(name, group_window.orderBy("_piece")).alias(carry_cols[name])
            for name, step in steps.items()
        ),
    )
    # Only a partition's first and last group can cross its boundaries, so at most two rows per partition are broadcast.
    carry_df = F.broadcast(carry_df.filter("_pieces > 1").drop("_pieces"))

    partition_window = Window.partitionBy(*by, "_piece").orderBy("_position")
    local_df = partitioned.withColumns(
        {name: step.over(partition_window) for name, step in steps.items()}
    )
    return (
        null_safe_join(local_df, carry_df, [*by, "_piece"])
        .withColumns(
            {name: step.combine(name, carry_cols[name]) for name, step in steps.items()}
        )
        .drop("_piece", "_position", *carry_cols.values())
    )
