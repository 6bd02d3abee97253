"""Pivot and unpivot with dynamic columns and a bounded schema.

Spark's built-in pivot creates a column per key, so dirty or high-cardinality keys can produce thousands. Here only the
most frequent keys become columns and the rest go into a map column, which bounds the schema without losing data. Each
column stores its key in its metadata, which survives a Parquet round trip.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.functions import quoted
from evenmark.workspace import tabled

MAX_COLUMNS = 1000

# The column metadata field that stores the pivot key, and the placeholder for null keys.
_PIVOT_KEY = "pivot_key"
NULL_KEY = "NA"


class PivotResult(NamedTuple):
    """The pivoted ``wide`` table, and all ``keys`` with their ``rows`` count and ``column_name``, if any."""

    wide: DataFrame
    keys: DataFrame


def pivot_top_keys(
    df: DataFrame,
    by: Sequence[str],
    key_col: str,
    value_col: str,
    max_columns: int,
    overflow_col: str = "others",
) -> PivotResult:
    """Pivot to one row per group, with a column for each top key and the remaining keys in the map ``overflow_col``.

    Keys are compared as exact strings and ranked by frequency, with ties broken by code point. Columns are named after
    their keys, with underscores appended to resolve case-insensitive collisions. Duplicate keys within a group fail the
    query rather than silently dropping a row; aggregate them first. The input is scanned twice.
    """
    if not 0 <= max_columns <= MAX_COLUMNS:
        raise ValueError(f"a pivot has 0 to {MAX_COLUMNS} columns, not {max_columns}")
    df = df.select(
        *by,
        F.coalesce(F.col(key_col).cast("string"), F.lit(NULL_KEY)).alias(key_col),
        value_col,
    )
    key_counts = tabled(df.groupBy(key_col).agg(F.expr("count(*) AS rows")))
    top_keys = [
        row[key_col]
        for row in key_counts.orderBy(F.desc("rows"), key_col).take(max_columns)
    ]
    names = _unique_column_names(top_keys, taken=[*by, overflow_col])

    grouped = df.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(key_col, value_col))).alias("_entries")
    )
    has_unique_keys = F.size(F.array_distinct(F.col("_entries")[key_col])) == F.size(
        "_entries"
    )
    duplicate_error = F.raise_error(
        F.concat(F.lit("two rows for one key among "), F.to_json("_entries"))
    )
    entries = F.when(has_unique_keys, F.col("_entries")).otherwise(duplicate_error)
    wide_df = grouped.select(*by, F.map_from_entries(entries).alias("_all")).select(
        *by,
        *(
            F.try_element_at("_all", F.lit(key)).alias(name, metadata={_PIVOT_KEY: key})
            for key, name in zip(top_keys, names)
        ),
        F.map_filter("_all", lambda key, _: ~key.isin(top_keys)).alias(overflow_col),
    )
    name_by_key = F.map_from_arrays(
        *(F.lit(values).cast("array<string>") for values in (top_keys, names))
    )
    return PivotResult(
        wide_df,
        key_counts.withColumn(
            "column_name", F.try_element_at(name_by_key, F.col(key_col))
        ),
    )


def get_pivot_columns(wide_df: DataFrame) -> dict[str, str]:
    """Return the ``{key: column name}`` mapping of a table from :func:`pivot_top_keys`, in column order."""
    return {
        field.metadata[_PIVOT_KEY]: field.name
        for field in wide_df.schema
        if _PIVOT_KEY in field.metadata
    }


def unpivot_top_keys(
    wide_df: DataFrame,
    by: Sequence[str],
    key_col: str,
    value_col: str,
    overflow_col: str = "others",
) -> DataFrame:
    """Unpivot a table from :func:`pivot_top_keys` back to long format, dropping null values."""
    column_maps = (
        F.create_map(F.lit(key), F.col(quoted(name)))
        for key, name in get_pivot_columns(wide_df).items()
    )
    return wide_df.select(
        *by,
        F.explode(F.map_concat(*column_maps, overflow_col)).alias(key_col, value_col),
    ).filter(F.isnotnull(value_col))


def _unique_column_names(keys: Iterable[str], taken: Iterable[str]) -> list[str]:
    used, names = {"", *map(str.lower, taken)}, []
    for name in keys:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names
