"""Reshape between wide format, with numbered slot columns, and long format."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import literal, quoted
from evenmark.layouts import Slot


def unpivot_slots(
    wide_df: DataFrame,
    slots: Sequence[Slot],
    fields: Sequence[str],
    id_cols: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per slot, with ``kind``, ``slot`` and each field's raw value (null if its column is missing).

    Slots are derived from the column names, so this is a single explode and needs no shuffle.
    """

    def build_struct_sql(slot: Slot) -> str:
        sources = (
            quoted(slot.columns[field]) if field in slot.columns else "NULL"
            for field in fields
        )
        field_exprs = (
            f"string({source}) AS {field}" for source, field in zip(sources, fields)
        )
        return f"struct({literal(slot.kind)} AS kind, {slot.number} AS slot, {', '.join(field_exprs)})"

    if not slots:
        return unpivot_slots(wide_df, [Slot("", 0, {})], fields, id_cols).filter(
            "false"
        )
    return wide_df.selectExpr(
        *map(quoted, id_cols),
        f"inline(array({', '.join(map(build_struct_sql, slots))}))",
    )


def slot_values_array(
    slots: Sequence[Slot], field: str, parser: Callable[[Column], Column]
) -> Column:
    """Build an array column of one field across all slots, applying ``parser`` to each value."""
    columns = ", ".join(
        f"string({quoted(slot.columns[field])})"
        for slot in slots
        if field in slot.columns
    )
    return F.transform(
        F.expr(f"CAST(array({columns}) AS array<string>)"), lambda cell: parser(cell)
    )


def pivot_slot_columns(
    value_exprs: Mapping[str, str], slot_numbers: Iterable[int], among: str = "true"
) -> list[Column]:
    """Build aggregates that pivot long records on ``slot`` into columns named ``<prefix>_<number>``.

    ``value_exprs`` maps each prefix to a SQL expression, and ``among`` is a SQL predicate that filters the records.
    Empty slots still get a column. Multiple records in one slot fail the query rather than being silently dropped.
    """
    columns = []
    slot_numbers = list(slot_numbers)
    for prefix, value_expr in value_exprs.items():
        for number in slot_numbers:
            slot_filter = f"FILTER (WHERE slot = {number:d} AND {among})"
            duplicate_error = f"raise_error('two records in slot {number:d}')"
            columns.append(
                F.expr(
                    f"IF(count(*) {slot_filter} > 1, {duplicate_error}, max({value_expr}) {slot_filter}) AS {prefix}_{number}"
                )
            )
    return columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_by_name`, with a leading column that identifies each row's source DataFrame."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )
