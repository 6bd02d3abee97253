"""Select, rename and transform columns by name, to handle schema drift between yearly exports.

Column name matching is case-insensitive.
"""

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

from evenmark.functions import quoted


def between(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    names = [name.lower() for name in df.columns]
    start, end = sorted((names.index(first.lower()), names.index(last.lower())))
    return df.columns[start : end + 1]


def columns_starting_with(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``."""
    return [name for name in df.columns if name.lower().startswith(prefix.lower())]


def columns_containing(
    df: DataFrame, substring: str, *, without: str | None = None
) -> list[str]:
    """Return the column names that contain ``substring`` and do not contain ``without``."""
    names = [name for name in df.columns if substring.lower() in name.lower()]
    return [
        name for name in names if without is None or without.lower() not in name.lower()
    ]


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns with the given data type."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def require_single_column(names: Sequence[str], purpose: str) -> str:
    """Return the only matched column, or raise. Guessing among several could put the wrong data on a sheet."""
    if len(names) != 1:
        raise ValueError(
            f"expected exactly one column for the {purpose}, found {list(names)}"
        )
    return names[0]


def add_missing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add any of the given columns that are missing, as null string columns."""
    existing = {name.lower() for name in df.columns}
    missing_exprs = [
        f"string(NULL) AS {quoted(name)}"
        for name in names
        if name.lower() not in existing
    ]
    return df.selectExpr("*", *missing_exprs) if missing_exprs else df


def move_columns_first(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the others."""
    return df.selectExpr(*map(quoted, dict.fromkeys([*names, *df.columns])))


def rename_columns(
    df: DataFrame, names: Sequence[str], rename_fn: Callable[[str], str]
) -> DataFrame:
    """Rename the given columns with ``rename_fn``. Raise if this would produce duplicate column names."""
    new_names = [rename_fn(name) if name in names else name for name in df.columns]
    if duplicates := [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]:
        raise ValueError(f"renaming would give several columns the names {duplicates}")
    return df.toDF(*new_names)


def rename_columns_by_regex(
    df: DataFrame, replacements: Mapping[str, str]
) -> DataFrame:
    """Apply :func:`rewrite_column_name` to every column name."""
    return rename_columns(
        df, df.columns, lambda name: rewrite_column_name(name, replacements)
    )


def rewrite_column_name(name: str, replacements: Mapping[str, str]) -> str:
    """Apply each ``{pattern: replacement}`` regex substitution to a column name, in order."""
    for pattern, replacement in replacements.items():
        name = re.sub(pattern, replacement, name, flags=re.IGNORECASE)
    return name


def map_columns(
    df: DataFrame,
    names: Sequence[str],
    transform_fn: Callable[[str], Column],
    name_template: str = "{}",
) -> DataFrame:
    """Apply ``transform_fn`` to the given columns, in place or as new columns named by ``name_template``."""
    return df.withColumns(
        {name_template.format(name): transform_fn(quoted(name)) for name in names}
    )
