"""Index categorical values in order of first appearance in the source file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.operators.ranking import add_rank


def index_by_first_appearance(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    position_col: str,
    output_col: str = "level",
    *,
    reverse: bool = False
) -> DataFrame:
    """Number each group's distinct non-null values from 1 by ``first_position``, with their counts in ``rows``.

    ``position_col`` must uniquely order a group's rows, e.g. a record number or the position added by
    :func:`evenmark.sources.positions.with_source_position`. Use ``reverse`` for a chart whose axis runs bottom to top.
    """
    first_seen = df.filter(F.isnotnull(value_col)).groupBy(*by, value_col)
    first_seen = first_seen.agg(
        F.min(position_col).alias("first_position"), F.expr("count(*) AS rows")
    )
    return add_rank(
        first_seen,
        [(F.desc if reverse else F.asc)("first_position")],
        by,
        output_col,
        sized_by=df,
    )
