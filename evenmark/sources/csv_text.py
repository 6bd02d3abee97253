"""Parse received exports from a table in which each row holds a whole CSV file with its own header.

Spark's CSV reader requires a single schema for all files and cannot number a file's records. Each file is instead
split within its own row using regular expressions, so parsing stays in the JVM and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName, cells
from evenmark.operators.dedupe import get_latest_records
from evenmark.operators.joins import anti_join, null_safe_join
from evenmark.operators.reshape import union_by_name
from evenmark.operators.skew import repartition_if_small
from evenmark.workspace import tabled

# RFC 4180. A quote opens a quoted field only at the start of a field or after leading spaces; any other is literal.
# Every quantifier is possessive, so that long cells cause neither backtracking nor deep recursion.
QUOTED_PATTERN = r' *+"(?:[^"]++|"")*+"'
_RAW_FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
RECORD_PATTERN = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_UNQUOTED_LINE_PATTERN}|{_RAW_FIELD_PATTERN}(?:,{_RAW_FIELD_PATTERN})*+)"
FIELD_PATTERN = rf"\G((?:{QUOTED_PATTERN})?+[^,]*+),"
PERSON_ID_PATTERN = r"\A[0-9]{1,18}\z"

# Each export is a full snapshot for one EXPORT_KEY; FILE_ORDER determines which snapshot is the latest.
EXPORT_KEY = ("cohort_id", "kind")
FILE_ORDER = ("exported_at", "file_id")

IS_READABLE = "header_fault IS NULL"
IS_ACCEPTED = "status = 'accepted'"


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and any spaces outside those quotes."""

    def unquote(field: Column) -> Column:
        trimmed = F.trim(field)
        unescaped = F.replace(
            F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(trimmed.like('"%"'), unescaped).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def with_headers(files: DataFrame, header_line: Column | None = None) -> DataFrame:
    """Add each file's ``header`` (trimmed and lowercased) and ``header_fault``.

    ``header_fault`` is ``empty``, ``no_id_column`` or ``repeated_column``, or null for a readable file. The header is
    parsed from ``header_line``, which defaults to the first record of ``csv_text``.
    """
    if header_line is None:
        header_line = F.nullif(
            F.regexp_extract("csv_text", RECORD_PATTERN, 1), F.lit("")
        )
    header = F.transform(
        split_fields(F.col("header_line")), lambda name: F.lower(F.trim(name))
    )
    header_fault = F.expr("""
        CASE WHEN header IS NULL THEN 'empty'
             WHEN NOT array_contains(header, 'cas_id') THEN 'no_id_column'
             WHEN size(array_distinct(header)) < size(header) THEN 'repeated_column'
        END""")
    # Emit the header from a generator so that it is parsed once, not again by every filter that references it.
    parsed_df = files.withColumn("header_line", header_line).withColumn(
        "header", F.explode(F.array(header))
    )
    return parsed_df.drop("header_line").withColumn("header_fault", header_fault)


def header_fingerprint() -> Column:
    """Return a hash of the header, equal for files with the same column names in the same order."""
    return F.sha2(F.to_json("header"), 256)


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest readable file for each cohort and kind. Requires the columns from :func:`with_headers`."""
    return get_latest_records(files.filter(IS_READABLE), EXPORT_KEY, FILE_ORDER)


def parse_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per data record. Requires the columns from :func:`with_headers`.

    Adds ``record_no`` (1-based), ``record_text``, ``fields``, ``cas_id`` and ``status``, which is
    ``ragged``, ``bad_id``, ``duplicate`` or ``accepted``. A file that is unreadable or has no records
    yields one row in which all of these are null.
    """

    def build_record_metadata(fields: Column, index: Column) -> Column:
        return F.struct(
            _extract_person_id(fields).alias("cas_id"),
            (index + 1).cast("long").alias("record_no"),
            (F.size(fields) == F.size("header")).alias("complete"),
        )

    lines = F.regexp_extract_all(
        F.expr(f"IF({IS_READABLE}, csv_text, NULL)"), F.lit(RECORD_PATTERN), 1
    )
    # After sorting by id, a record is a duplicate if and only if the previous record has the same id.
    records = F.expr("""
        inline_outer(transform(by_id, (record, index) -> named_struct(
            'record_no', record.record_no,
            'record_text', records[record.record_no - 1],
            'fields', all_fields[record.record_no - 1],
            'cas_id', record.cas_id,
            'status', CASE WHEN NOT record.complete THEN 'ragged'
                           WHEN record.cas_id IS NULL THEN 'bad_id'
                           WHEN record.cas_id = get(by_id, index - 1).cas_id THEN 'duplicate'
                           ELSE 'accepted' END)))""")
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    return (
        repartition_if_small(files)
        .withColumn("lines", lines)
        .withColumn("records", F.expr("slice(lines, 2, array_size(lines))"))
        .withColumn("all_fields", F.transform("records", split_fields))
        .withColumn(
            "by_id", F.sort_array(F.transform("all_fields", build_record_metadata))
        )
        .select(*passthrough_columns, records)
    )


def validate_records(files: DataFrame, records: DataFrame, file_key: str) -> DataFrame:
    """Like :func:`parse_records`, for readable files already split into rows of ``record_no`` and ``record_text``."""
    parsed_df = null_safe_join(records, files, [file_key], "inner").withColumn(
        "fields", split_fields(F.col("record_text"))
    )
    parsed_df = parsed_df.withColumn("cas_id", _extract_person_id(F.col("fields")))
    id_counts_df = parsed_df.groupBy(file_key, "cas_id").agg(
        F.expr("count(*) AS uses"), F.expr("min(record_no) AS first_use")
    )
    status = F.expr("""
        CASE WHEN size(fields) != size(header) THEN 'ragged'
             WHEN cas_id IS NULL THEN 'bad_id'
             WHEN record_no > first_use THEN 'duplicate'
             ELSE 'accepted' END""")
    validated_df = null_safe_join(
        parsed_df, tabled(id_counts_df.filter("uses > 1")), [file_key, "cas_id"]
    ).withColumn("status", status)
    return union_by_name(
        [
            validated_df.drop("uses", "first_use"),
            anti_join(files, records.select(file_key)),
        ]
    )


def _extract_person_id(fields: Column) -> Column:
    """Return the record's id, or null if the id is invalid or the field count differs from the header's."""
    raw_id = F.trim(F.get(fields, position_of("cas_id")))
    return F.when(
        (F.size(fields) == F.size("header")) & raw_id.rlike(PERSON_ID_PATTERN),
        raw_id.try_cast("long"),
    )


def position_of(name: Column | str) -> Column:
    """Return the 0-based index of a column in the header, or a negative value if it is missing."""
    return (F.array_position("header", name) - 1).cast("int")


def find_column_positions(pattern: str) -> Column:
    """Return the 0-based indexes of the header names that contain a match for ``pattern``."""
    return F.array_compact(
        F.transform("header", lambda name, index: F.when(name.rlike(pattern), index))
    )


def cell_at(position: ColumnOrName) -> Column:
    """Return the cleaned cell at ``position``, or null if the value is missing or the position does not exist."""
    return cells.text(F.get("fields", position))


def non_null_cell_map() -> Column:
    """Return a map from column name to value for a record's non-null cells, sorted by name."""
    entries = F.zip_with(
        "header",
        "fields",
        lambda name, field: F.struct(name, cells.text(field).alias("cell")),
    )
    return F.map_from_entries(
        F.sort_array(F.filter(entries, lambda entry: F.isnotnull(entry["cell"])))
    )
