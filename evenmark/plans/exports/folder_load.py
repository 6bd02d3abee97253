"""Load a directory of raw CSV files with differing headers into one typed wide table per export kind."""

import re
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.operators.joins import null_safe_join
from evenmark.operators.pivot import MAX_COLUMNS
from evenmark.operators.ranking import top_n_per_group
from evenmark.plans.exports.sheet_run import (
    report_file_errors,
    report_record_errors,
    record_lineage_columns,
)
from evenmark.session import run_concurrently
from evenmark.sources import csv_text
from evenmark.sources.csv_text import IS_ACCEPTED, IS_READABLE
from evenmark.sources.raw_exports import (
    KIND_FIRST_PARTITIONING,
    RawExports,
    unpack_exports,
)
from evenmark.sources.record_fields import read_all
from evenmark.sources.stored import RESERVED_COLUMNS, publish
from evenmark.sources.tables import read_table
from evenmark.workspace import resolve_output_dir, release_tables, tabled

# Columns whose names match this pattern are numeric. All others except the ID are strings.
NUMERIC_COLUMN_PATTERN = "gpa|_score_[0-9]+$"

# Column names reserved in the wide tables. A conflicting source column gets an underscore suffix.
_RESERVED_NAMES = ("", "file_id", "other_cells", *RESERVED_COLUMNS)


def export_folder_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack the received exports into a directory, load it into typed wide tables, and profile every file's columns.

    The files are written to a new version under ``raw_exports``. See :func:`load_export_folder` for the other outputs.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    files = read_table(spark, data_dir, "export_files")
    return load_export_folder(
        unpack_exports(files, f"{output_dir}/raw_exports", KIND_FIRST_PARTITIONING),
        output_dir,
    )


def load_export_folder(exports: RawExports, out_dir: str) -> DataFrame:
    """Load a directory of raw exports and return a column profile for each file.

    Publishes the accepted records as ``wide_exports/<kind>``, aligned by column name. A table that reaches
    ``MAX_COLUMNS`` stores the less frequent columns in the ``other_cells`` map. Invalid data does not fail the load:
    it is quarantined in ``folder_unreadable_files``, ``folder_rejected_records`` and ``unparsed_cells``.
    """
    spark = exports.files.sparkSession
    files = tabled(exports.files)
    header_names = (
        files.filter(IS_READABLE)
        .selectExpr("kind", "explode(header) AS name")
        .filter("name != 'cas_id'")
    )
    top_columns = top_n_per_group(
        header_names.groupBy("kind", "name").count(),
        ["kind"],
        [F.desc("count"), "name"],
        MAX_COLUMNS,
    )
    by_kind = (
        files.select("kind")
        .distinct()
        .join(top_columns, "kind", "left")
        .groupBy("kind")
    )
    columns_by_kind = dict(by_kind.agg(F.sort_array(F.collect_list("name"))).collect())

    numeric_mask = F.transform(
        "header", lambda name: name.rlike(NUMERIC_COLUMN_PATTERN)
    )
    parsed = exports.records(
        lambda df: df.withColumns(
            {"layout": csv_text.header_fingerprint(), "numbers": numeric_mask}
        )
    )
    records = tabled(
        parsed.select(*record_lineage_columns(), "kind", "layout", "fields", "numbers")
    )
    readable_files = files.filter(IS_READABLE)
    accepted_records = records.filter(IS_ACCEPTED)

    file_columns = readable_files.selectExpr(
        "file_id", "posexplode(header) AS (place, column_name)"
    )
    profile = (
        _explode_typed_cells(accepted_records)
        .groupBy("file_id", "place")
        .agg(
            F.expr("count_if(text IS NOT NULL AND NOT unparsed) AS filled"),
            F.expr("count_if(unparsed) AS unparsed"),
            F.expr("count_if(text IS NULL) AS missing"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("max(length(text)) AS max_chars"),
        )
    )
    profile = tabled(
        file_columns.join(profile, ["file_id", "place"], "left").fillna(
            0, ["filled", "unparsed", "missing"]
        )
    )

    tables = {
        "folder_unreadable_files": report_file_errors(files),
        "folder_rejected_records": report_record_errors(records),
        "unparsed_cells": _find_unparsed_cells(accepted_records, profile),
    }
    for kind, column_names in columns_by_kind.items():
        tables[f"wide_exports/{quote(kind, safe='')}"] = _build_wide_table(
            accepted_records, readable_files, kind, column_names
        )
    run_concurrently(
        spark,
        *(
            partial(publish, df, f"{out_dir}/{table_name}")
            for table_name, df in tables.items()
        ),
    )
    release_tables(files, records)

    name_col = F.col("column_name")
    column_type = (
        F.when(name_col == "cas_id", "bigint")
        .when(name_col.rlike(NUMERIC_COLUMN_PATTERN), "double")
        .otherwise("string")
    )
    return profile.withColumn("column_type", column_type).selectExpr(
        "file_id",
        "column_name",
        "column_type",
        "filled",
        "unparsed",
        "missing",
        "min_value",
        "max_value",
        "IF(column_type = 'string', max_chars, NULL) AS max_chars",
    )


def _build_wide_table(
    records: DataFrame, files: DataFrame, kind: str, column_names: Sequence[str]
) -> DataFrame:
    """Project the records of one kind onto the given columns, resolving positions once per distinct header.

    Cells are parsed as arrays, because one expression per column would generate more code than the JVM compiles.
    """
    parsers = {"text": cells.text, "number": cells.number}
    names_by_type = {"text": [], "number": []}
    columns = []
    for name in column_names:
        cell_type = "number" if re.search(NUMERIC_COLUMN_PATTERN, name) else "text"
        alias = f"{name}_" if name.rstrip("_") in _RESERVED_NAMES else name
        columns.append(
            F.get(f"{cell_type}_cells", len(names_by_type[cell_type])).alias(alias)
        )
        names_by_type[cell_type].append(name)
    if len(column_names) == MAX_COLUMNS:
        overflow_cells = F.map_filter(
            csv_text.non_null_cell_map(),
            lambda name, _: ~name.isin("cas_id", *column_names),
        )
        columns.append(overflow_cells.alias("other_cells"))

    positions = (
        F.transform(F.lit(names).cast("array<string>"), csv_text.position_of).alias(
            f"{cell_type}_at"
        )
        for cell_type, names in names_by_type.items()
    )
    headers = files.filter(F.col("kind") == kind).select("header").distinct()
    headers = headers.select(
        csv_text.header_fingerprint().alias("layout"), "header", *positions
    )
    joined = null_safe_join(
        records.filter(F.col("kind") == kind), headers, ["layout"], "inner"
    )
    typed = joined.withColumns(
        {
            f"{cell_type}_cells": read_all(f"{cell_type}_at", parser)
            for cell_type, parser in parsers.items()
        }
    )
    return typed.select("file_id", "cas_id", *columns)


def _explode_typed_cells(records: DataFrame) -> DataFrame:
    """Explode records into one row per field, with its position (``place``) and parsed values."""
    exploded = records.selectExpr(
        "file_id", "numbers", "posexplode(fields) AS (place, field)"
    )
    numeric_value = F.when(F.expr("numbers[place]"), cells.number("field"))
    typed = exploded.withColumns({"text": cells.text("field"), "number": numeric_value})
    return typed.selectExpr(
        "*", "numbers[place] AND text IS NOT NULL AND number IS NULL AS unparsed"
    )


def _find_unparsed_cells(records: DataFrame, profile: DataFrame) -> DataFrame:
    """Return the cells of numeric columns that failed to parse. Only columns with parse failures are rechecked."""
    failed_columns = F.expr("collect_list(struct(place, column_name)) AS columns")
    affected = null_safe_join(
        records,
        profile.filter("unparsed > 0").groupBy("file_id").agg(failed_columns),
        ["file_id"],
        "inner",
    )
    exploded = affected.select("file_id", "cas_id", "fields", F.inline("columns"))
    field = F.get("fields", "place")
    unparsed = exploded.filter(
        cells.text(field).isNotNull() & cells.number(field).isNull()
    )
    return unparsed.select(
        "file_id", "cas_id", "column_name", cells.text(field).alias("text")
    )
