"""Expressions for building and formatting report labels."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName


def replace_matches(
    text: ColumnOrName, find_regex: ColumnOrName, replacement: ColumnOrName
) -> Column:
    """Replace every match of ``find_regex`` with ``replacement``, which is treated as literal text."""
    pattern = F.col(find_regex) if isinstance(find_regex, str) else find_regex
    return F.regexp_replace(
        text, pattern, F.regexp_replace(replacement, r"[\\$]", r"\\$0")
    )


def abbreviate(label: ColumnOrName, rules: ColumnOrName) -> Column:
    """Apply an array of rules in order with :func:`replace_matches`, each once and to the previous rule's output."""
    abbreviated = F.aggregate(
        rules,
        label,
        lambda acc, rule: replace_matches(acc, rule["find_regex"], rule["replacement"]),
    )
    return F.coalesce(abbreviated, label)


def concat_columns(
    columns: Sequence[ColumnOrName],
    separator: str,
    missing: Literal["skip", "null", "NA"] = "skip",
) -> Column:
    """Concatenate string columns. Depending on ``missing``, nulls are skipped, propagated or written as ``NA``."""
    if missing == "skip":
        return F.concat_ws(separator, *columns)
    if missing == "NA":
        return F.array_join(F.array(*columns), separator, "NA")
    if missing == "null":
        return F.concat(
            columns[0],
            *(part for column in columns[1:] for part in (F.lit(separator), column)),
        )
    raise ValueError(f"unknown treatment of missing parts: {missing!r}")


def level_position(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the 1-based position of a category in the display order ``levels``, or null if it is not listed."""
    value = F.col(value) if isinstance(value, str) else value
    return F.nullifzero(F.array_position(F.lit(list(levels)), value)).cast("int")
