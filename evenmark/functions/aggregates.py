"""Aggregate expressions for scores and fit ratings.

Exact medians and quartiles are safe for groups of any size: partial aggregation reduces each task's rows to
counts per distinct value before the shuffle, and scoring scales have low cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName, literal
from evenmark.policy import LOW_FIT_THRESHOLD

QUARTILE_NAMES = ("p25", "median", "p75")


def quartiles(
    value: ColumnOrName,
    prefix: str = "",
    names: Sequence[str] = QUARTILE_NAMES,
    *,
    accuracy: int | None = None,
) -> list[Column]:
    """Return three aliased quartile columns that share one aggregation buffer.

    Uses linear interpolation: 1, 2, 4, 10 give 1.75, 3 and 5.5. If ``accuracy`` is set, returns observed
    values with a relative rank error of at most ``1 / accuracy`` instead, which suits continuous measures.
    """
    percentages = F.expr("array(0.25D, 0.5D, 0.75D)")
    percentiles = (
        F.percentile_approx(value, percentages, accuracy)
        if accuracy
        else F.percentile(value, percentages)
    )
    return [
        F.get(percentiles, index).alias(prefix + name)
        for index, name in enumerate(names)
    ]


def quartiles_for_columns(names: Sequence[str]) -> list[Column]:
    """Quartiles of several columns, named ``<name>_p25``, ``<name>_median`` and ``<name>_p75``."""
    return [column for name in names for column in quartiles(name, f"{name}_")]


def medians_by_level(value: str, key: str, levels: Mapping[str, str]) -> list[Column]:
    """Return one median column per ``{name: level}`` of ``key``, null if the group has no rows for that level."""
    return [
        F.expr(f"median({value}) FILTER (WHERE {key} = {literal(level)}) AS {name}")
        for name, level in levels.items()
    ]


def null_if_any_missing(
    aggregate: Column, value: ColumnOrName, among: Column | None = None
) -> Column:
    """Return ``aggregate``, or null if any ``value`` is null. If given, ``among`` filters the rows to check."""
    is_missing = F.isnull(value) if among is None else F.isnull(value) & among
    return F.when(F.count_if(is_missing) == 0, aggregate)


def count_low_fits(fit: str = "fit", threshold: float = LOW_FIT_THRESHOLD) -> Column:
    """Count the fit ratings at or below the threshold."""
    return F.expr(f"count_if({fit} <= {threshold})")


def collect_ordered(value: Column, order: Sequence[ColumnOrName]) -> Column:
    """Collect the group's non-null values into an array sorted by ``order``.

    Use only for groups known to be small, such as the slots of one export row.
    """
    entry = F.when(F.isnotnull(value), F.struct(*order, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]


def correlation(x: str, y: str, min_rows: int = 3) -> Column:
    """Return the Pearson correlation, or null for fewer than ``min_rows`` rows or if either column is constant."""
    return F.expr(
        f"IF(count(*) >= {min_rows} AND min({x}) < max({x}) AND min({y}) < max({y}), "
        f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )
