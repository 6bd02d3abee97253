"""Read exports with differing headers, for any number of cohorts, using Spark's CSV reader.

The reader requires a single schema for all its files, so files are grouped by header fingerprint and each layout is
scanned once, however many cohorts use it. The scans are staged as Parquet, which resolves columns by name, so the
result is a single scan rather than a union.
"""

import uuid
import warnings
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import quoted
from evenmark.operators.columns import rewrite_column_name
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import top_n_per_group
from evenmark.session import run_concurrently
from evenmark.sources import csv_text
from evenmark.sources.csv_chunks import read_lines
from evenmark.sources.csv_files import (
    PERMISSIVE_READ_OPTIONS,
    HEADER_REWRITES,
    CORRUPT_RECORD_COLUMN,
    quarantine_rejects,
)
from evenmark.sources.positions import with_source_position
from evenmark.workspace import qualify_path, get_shared_dir, tabled

# Limits on the header search. A header spans multiple lines only if a column name contains a line break.
MAX_HEADER_BYTES = 1 << 20
MAX_HEADER_LINES = 100

# Lineage columns that identify a record's source file and its position in that file.
SOURCE_POSITION_COLUMNS = ("file_path", "position")

# The portal has used two names for the interview vote. Map both to one column when combining years.
_UNION_HEADER_REWRITES = {**HEADER_REWRITES, "vote_interview_1_yes_0_no_": "vote_yes_"}

_RESERVED_COLUMNS = {"", "cohort_id", CORRUPT_RECORD_COLUMN, *SOURCE_POSITION_COLUMNS}


class CsvLayout(NamedTuple):
    """Files that share a header, with its normalized column ``names``. ``fault`` is set if they are unreadable."""

    names: list[str]
    fault: str | None
    paths: list[str]


def read_exports(
    spark: SparkSession,
    paths: Mapping[int, str] | str,
    rewrites: Mapping[str, str] | None = None,
    rejects_dir: str | None = None,
    *,
    with_origin: bool = False,
    **options: str,
) -> DataFrame:
    """Combine exports into one wide table of string columns. Columns missing from a file are null in its rows.

    ``paths`` is either ``{cohort_id: file or directory}`` or one directory partitioned by ``cohort_id=<n>``.
    Column names are normalized and invalid records quarantined as in :func:`csv_files.read_export`. Files with an
    invalid header are skipped with a warning. ``with_origin`` adds each record's ``file_path`` and ``position``, and
    ``options`` are passed to Spark's CSV reader.
    """
    root_paths = [paths] if isinstance(paths, str) else sorted(set(paths.values()))
    files = tabled(_parse_headers(read_lines(spark, root_paths)))
    layouts = _find_layouts(files, {**_UNION_HEADER_REWRITES, **(rewrites or {})})
    for _, fault, skipped_paths in (layout for layout in layouts if layout.fault):
        warnings.warn(
            f"{len(skipped_paths)} files, such as {skipped_paths[0]}, were passed over: {fault}",
            stacklevel=2,
        )

    records = _scan_layouts(
        spark,
        [layout for layout in layouts if not layout.fault],
        PERMISSIVE_READ_OPTIONS | options,
    )
    if isinstance(paths, str):
        records = records.withColumn(
            "cohort_id", F.regexp_extract("file_path", ".*/cohort_id=([^/]*)/", 1)
        )
    else:
        records = null_safe_join(
            records, _map_files_to_cohorts(files, paths), ["file_path"]
        )
    cohort_id = F.col("cohort_id").try_cast("long")
    cas_id = F.trim("cas_id")
    has_valid_ids = cohort_id.isNotNull() & cas_id.rlike(
        csv_text.PERSON_ID_PATTERN
    ).eqNullSafe(True)
    reason = F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "ragged").when(
        ~has_valid_ids, "bad_id"
    )
    data_columns = (
        quoted(name)
        for name in records.columns
        if name not in (*_RESERVED_COLUMNS, "cas_id")
    )
    return quarantine_rejects(records, reason, "the exports", rejects_dir).select(
        cohort_id.alias("cohort_id"),
        cas_id.try_cast("long").alias("cas_id"),
        *data_columns,
        *(SOURCE_POSITION_COLUMNS if with_origin else ()),
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    non_empty_lines = lines.filter(F.col("position.split") < MAX_HEADER_BYTES).filter(
        ~F.col("value").isin("", "\r")
    )
    leading_text = F.expr(
        r"array_join(sort_array(collect_list(struct(position, value))).value, '\n') || '\n'"
    )
    lines_by_file = top_n_per_group(
        non_empty_lines, ["file_path"], ["position"], MAX_HEADER_LINES
    ).groupBy("file_path")
    return csv_text.with_headers(
        lines_by_file.agg(F.make_valid_utf8(leading_text).alias("csv_text"))
    ).drop("csv_text")


def _find_layouts(files: DataFrame, rewrites: Mapping[str, str]) -> list[CsvLayout]:
    """Group files into layouts, sorted by first path. Paths are collected, as the driver needs them to scan anyway."""
    fingerprinted_df = files.withColumn("fingerprint", csv_text.header_fingerprint())
    layouts = {}
    for fingerprint, header, fault in (
        fingerprinted_df.select("fingerprint", "header", "header_fault")
        .distinct()
        .collect()
    ):
        names = [rewrite_column_name(name, rewrites) for name in header or ()]
        names = [
            f"{name}_" if name.rstrip("_") in _RESERVED_COLUMNS else name
            for name in names
        ]
        layouts[fingerprint] = CsvLayout(
            names,
            fault or ("repeated_column" if len(set(names)) < len(names) else None),
            [],
        )
    for path, fingerprint in sorted(
        fingerprinted_df.select("file_path", "fingerprint").collect()
    ):
        layouts[fingerprint].paths.append(path)
    return sorted(layouts.values(), key=lambda layout: layout.paths[0])


def _scan_layouts(
    spark: SparkSession, layouts: list[CsvLayout], options: Mapping[str, str]
) -> DataFrame:
    names = dict.fromkeys(
        [
            "cas_id",
            *(name for layout in layouts for name in layout.names),
            CORRUPT_RECORD_COLUMN,
            "file_path",
        ]
    )
    schema = ", ".join(
        [
            *(f"{quoted(name)} string" for name in names),
            "position struct<split: long, row: long>",
        ]
    )
    staging_dirs = [
        f"{get_shared_dir(spark)}/layout-{uuid.uuid4().hex}" for _ in layouts
    ]
    run_concurrently(
        spark,
        *(
            partial(_scan, spark, layout, options, folder)
            for layout, folder in zip(layouts, staging_dirs)
        ),
    )
    return spark.read.schema(schema).parquet(*staging_dirs)


def _scan(
    spark: SparkSession, layout: CsvLayout, options: Mapping[str, str], folder: str
) -> None:
    positional_names = [f"field_{index}" for index in range(len(layout.names))]
    reader = (
        spark.read.options(**options)
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
    )
    escaped_paths = [
        path.translate({ord(char): f"\\{char}" for char in "\\*?[]{}"})
        for path in layout.paths
    ]
    scan_df = reader.schema(
        ", ".join(
            f"{name} string" for name in [*positional_names, CORRUPT_RECORD_COLUMN]
        )
    ).csv(escaped_paths)
    alias_exprs = (
        f"{positional_name} AS {quoted(name)}"
        for positional_name, name in zip(positional_names, layout.names)
    )
    with_source_position(scan_df).selectExpr(
        *alias_exprs, CORRUPT_RECORD_COLUMN, *SOURCE_POSITION_COLUMNS
    ).write.parquet(folder)


def _map_files_to_cohorts(files: DataFrame, paths: Mapping[int, str]) -> DataFrame:
    """Map each file to every cohort whose path is that file or one of its ancestor directories."""
    spark = files.sparkSession
    roots_table = pa.table(
        {
            "cohort_id": list(paths),
            "root": [qualify_path(spark, path) for path in paths.values()],
        }
    )
    roots_df = spark.createDataFrame(roots_table, "cohort_id long, root string")
    segments_df = files.selectExpr("file_path", "split(file_path, '/+') AS steps")
    prefixes_df = segments_df.selectExpr(
        "file_path",
        "explode(transform(steps, (step, depth) -> slice(steps, 1, depth + 1))) root",
    )
    return prefixes_df.join(
        roots_df.withColumn("root", F.split("root", "/+")), "root"
    ).drop("root")
