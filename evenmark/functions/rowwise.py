"""Row-wise statistics that ignore nulls and require no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName
from evenmark.policy import LOW_FIT_THRESHOLD


def sorted_values(values: ColumnOrName) -> Column:
    """Return an array's non-null values in ascending order."""
    return F.sort_array(F.array_compact(values))


def array_median(values: ColumnOrName) -> Column:
    """Return the median of an array, or null if it has no non-null values."""

    def median_of_sorted(sorted_array: Column) -> Column:
        size = F.size(sorted_array)
        return (
            F.get(sorted_array, F.shiftright(size - 1, 1))
            + F.get(sorted_array, F.shiftright(size, 1))
        ) / 2

    # A one-element array binds the sorted values to a lambda variable, so they are parsed and sorted only once.
    return F.get(F.transform(F.array(sorted_values(values)), median_of_sorted), 0)


def array_quartiles(values: ColumnOrName) -> Column:
    """Return an array's three linearly interpolated quartiles, all null if it has no non-null values."""

    def quartiles_of_sorted(sorted_array: Column) -> Column:
        def quantile(fraction: Column) -> Column:
            position = (F.size(sorted_array) - 1) * fraction
            lower, upper = (
                F.get(sorted_array, round_fn(position).cast("int"))
                for round_fn in (F.floor, F.ceil)
            )
            return lower + (upper - lower) * (position % 1)

        return F.transform(F.expr("array(0.25D, 0.5D, 0.75D)"), quantile)

    return F.get(F.transform(F.array(sorted_values(values)), quartiles_of_sorted), 0)


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array, or null if it has no non-null values."""
    return F.aggregate(
        values,
        F.expr("double(NULL)"),
        lambda total, value: F.coalesce(total + value, total, value),
    )


def array_count(values: ColumnOrName) -> Column:
    """Count the non-null values in an array."""
    return F.size(F.array_compact(values)).cast("long")


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array, or null if it has no non-null values."""
    return F.try_divide(array_sum(values), array_count(values))


def array_count_low(fits: ColumnOrName, threshold: float = LOW_FIT_THRESHOLD) -> Column:
    """Count the fit ratings in an array that are at or below the threshold."""
    return F.size(F.filter(fits, lambda fit: fit <= threshold)).cast("long")


def row_sum(columns: Sequence[ColumnOrName], empty: float | None = 0.0) -> Column:
    """The sum of several columns; ``empty`` if all of them are null."""
    zero = F.lit(0.0)
    first, *rest = (F.coalesce(column, zero) for column in columns)
    total = sum(rest, first)
    return total if empty == 0 else F.nvl2(F.coalesce(*columns), total, F.lit(empty))


def row_median(columns: Sequence[ColumnOrName]) -> Column:
    """The median of several columns; null if all of them are null."""
    return array_median(F.array(*columns))


def bullet_chart_values(
    target: ColumnOrName, value: ColumnOrName, limit: float, *bands: ColumnOrName
) -> Column:
    """Return bullet chart data as ``[target, value, limit, bands...]``, or null if ``value`` is null."""
    return F.when(
        F.isnotnull(value), F.array(target, value, F.lit(float(limit)), *bands)
    )
