"""Deduplicate rows by key.

These operators use aggregations rather than windows, so duplicates or versions of a hot key are combined
map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.functions import quoted


def filter_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column.

    Spark infers this filter from joins, but only for some uses of a DataFrame. Applying it explicitly
    gives all uses the same plan, so they reuse one shuffle.
    """
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per non-null key, assuming that rows with equal keys are exact duplicates."""
    return filter_non_null_keys(df, keys).dropDuplicates(list(keys))


def require_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise unless rows with equal keys are exact duplicates. Only the keys and a row hash are shuffled."""
    # The hash ignores nulls, so without the null flags a value shifted to the next column could go undetected.
    hash_inputs = ", ".join(
        f"{name}, isnull({name})" for name in map(quoted, df.columns)
    )
    hashed = df.selectExpr(*keys, f"xxhash64({hash_inputs}) AS _content")
    compared = hashed.groupBy(*keys).agg(
        F.expr("min(_content) != max(_content) AS _differ")
    )
    if conflict := compared.filter("_differ").drop("_differ").first():
        raise ValueError(f"two different rows for {conflict.asDict()}")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, according to the ``order`` columns."""
    value_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(map(quoted, value_cols))})) AS _latest")
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )
