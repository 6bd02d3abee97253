"""Infer the types of string columns from all of their values.

Each cell is compatible with a set of types, and a column with the intersection of its cells' sets. These sets form a
lattice in which an integer is also a decimal and everything is text. They are stored as bitmasks and merged with
``bit_and``, so the result is independent of partitioning, and results from several files merge without a rescan.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from evenmark.functions import ColumnOrName, cells, literal, quoted
from evenmark.operators.columns import columns_of_type
from evenmark.operators.joins import null_safe_join

# Inferred types, from narrowest to widest, mapped to their Spark types.
SPARK_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "decimal": "double",
    "date": "date",
    "text": "string",
}

# Accepted formats for the narrower types. Integers are limited to 18 digits so that they fit in 64 bits.
BOOLEAN_LITERALS = ("T", "F", "TRUE", "FALSE", "True", "False", "true", "false")
INTEGER = r"\A[-+]?[0-9]{1,18}\z"
DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_TYPE_BITS = {name: 1 << position for position, name in enumerate(SPARK_TYPES)}
_NON_TEXT_TYPES = [name for name in SPARK_TYPES if name != "text"]

# A column without values is compatible with every type.
ALL_TYPES_MASK = sum(_TYPE_BITS.values())


def compatible_types_mask(value: ColumnOrName) -> Column:
    """Return the bitmask of types compatible with a cleaned cell. Null is compatible with every type."""
    value = F.col(value) if isinstance(value, str) else value
    mask = (
        F.when(value.isNull(), ALL_TYPES_MASK)
        .when(value.rlike(INTEGER), _TYPE_BITS["integer"] | _TYPE_BITS["decimal"])
        .when(value.rlike(cells.DECIMAL_PATTERN), _TYPE_BITS["decimal"])
        .when(value.isin(*BOOLEAN_LITERALS), _TYPE_BITS["boolean"])
        .when(
            value.rlike(DATE) & value.try_cast("date").isNotNull(), _TYPE_BITS["date"]
        )
        .otherwise(0)
    )
    return mask.bitwiseOR(_TYPE_BITS["text"])


def narrowest_type(mask_sql: str) -> Column:
    """Return the name of the narrowest type in a bitmask, given as a SQL expression."""
    return F.expr(
        f"CASE {' '.join(f'WHEN {mask_sql} & {bit} != 0 THEN {name!r}' for name, bit in _TYPE_BITS.items())} END"
    )


def cast_cell_sql(field: str, type_name: str) -> str:
    """Build SQL that casts a raw field to a compatible type. Missing cells become null."""
    null_markers = ", ".join(map(literal, cells.MISSING_CELLS))
    return f"CAST(IF(trim({field}) IN ({null_markers}), NULL, trim({field})) AS {SPARK_TYPES[type_name]})"


def build_arrow_parsers() -> dict[str, Callable[[pa.ChunkedArray], pa.ChunkedArray]]:
    """Return a serializable Arrow parser for each type, equivalent to :func:`cast_cell_sql` on a column of raw fields."""
    null_markers = cells.MISSING_CELLS

    def parse_text(fields: pa.ChunkedArray) -> pa.ChunkedArray:
        trimmed = pc.ascii_trim(fields, " ")
        return pc.if_else(
            pc.is_in(trimmed, pa.array(null_markers)),
            pa.scalar(None, trimmed.type),
            trimmed,
        )

    return {
        "boolean": lambda fields: pc.starts_with(
            pc.ascii_upper(parse_text(fields)), "T"
        ),
        "integer": lambda fields: pc.ascii_ltrim(parse_text(fields), "+").cast(
            pa.int64()
        ),
        "decimal": lambda fields: pc.ascii_ltrim(parse_text(fields), "+").cast(
            pa.float64()
        ),
        "date": lambda fields: parse_text(fields).cast(pa.date32()),
        "text": parse_text,
    }


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type of each string column in a single pass over all cells."""
    string_cols = columns_of_type(df, StringType)
    fields = df.select(
        F.posexplode(F.array(*map(quoted, string_cols)).cast("array<string>")).alias(
            "place", "field"
        )
    )
    masks = fields.withColumn("value", cells.text("field")).select(
        "place", compatible_types_mask("value").alias("fits")
    )
    types_by_position = dict(
        masks.groupBy("place").agg(narrowest_type("bit_and(fits)")).collect()
    )
    return {
        name: types_by_position.get(position, _NON_TEXT_TYPES[0])
        for position, name in enumerate(string_cols)
    }


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its narrowest type. Cells are trimmed, and missing ones become null."""
    return df.withColumns(
        {
            name: F.expr(cast_cell_sql(quoted(name), type_name))
            for name, type_name in infer_types(df).items()
        }
    )


def profile_columns(
    records: DataFrame, by: Sequence[str], order: str = "record_no"
) -> DataFrame:
    """Profile the values at each position (``place``) of the raw ``fields`` array, for each group of records.

    ``filled`` counts the non-missing cells, and ``fits`` is the bitmask of types compatible with all of them. Among the
    types narrower than the inferred one, ``near_type`` matches the most cells (at least one; ties go to the narrower).
    ``blockers`` counts its mismatches, and ``first_blocked`` is their minimum ``order``. With no such type, all three are null.
    """
    values = records.select(*by, order, F.posexplode("fields").alias("place", "field"))
    values = values.withColumn("value", cells.text("field")).filter("value IS NOT NULL")
    mismatch_filters = {
        name: f"FILTER (WHERE fits & {_TYPE_BITS[name]} = 0)"
        for name in _NON_TEXT_TYPES
    }
    column_stats = (
        values.withColumn("fits", compatible_types_mask("value"))
        .groupBy(*by, "place")
        .agg(
            F.expr("count(*) AS filled"),
            F.expr("bit_and(fits) AS fits"),
            *(
                F.expr(f"count(*) {filter_sql} AS not_{name}")
                for name, filter_sql in mismatch_filters.items()
            ),
            *(
                F.expr(f"min({order}) {filter_sql} AS first_not_{name}")
                for name, filter_sql in mismatch_filters.items()
            ),
        )
    )
    near_type_exprs = (
        f"IF(fits & {2 * _TYPE_BITS[name] - 1} = 0 AND not_{name} < filled, struct(not_{name} AS blockers, "
        f"{_TYPE_BITS[name]} AS near_bit, '{name}' AS near_type, first_not_{name} AS first_blocked), NULL)"
        for name in _NON_TEXT_TYPES
    )
    with_near_type = column_stats.selectExpr(
        "*", f"least({', '.join(near_type_exprs)}) AS near"
    )
    return with_near_type.select(*by, "place", "fits", "filled", "near.*")


def find_type_mismatches(
    records: DataFrame, profile: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per cell that does not match its column's ``near_type``, with its record, ``place`` and ``text``.

    Only groups and columns known to contain mismatches are rechecked.
    """
    mismatched_cols = F.expr(
        "collect_list(struct(place, near_bit, near_type)) AS blocked"
    )
    records_to_check = null_safe_join(
        records,
        profile.filter("near_type IS NOT NULL").groupBy(*by).agg(mismatched_cols),
        by,
        "inner",
    )
    exploded = records_to_check.select(*records.columns, F.inline("blocked"))
    exploded = exploded.withColumn("text", cells.text(F.get("fields", "place")))
    return exploded.filter(
        compatible_types_mask("text").bitwiseAND(F.col("near_bit")) == 0
    ).drop("fields", "near_bit")
