"""CSV I/O for reading portal exports and writing spreadsheet output."""

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from evenmark.functions import quoted
from evenmark.operators.columns import move_columns_first, rename_columns_by_regex
from evenmark.sources.stored import publish
from evenmark.workspace import resolve_output_dir

# RFC 4180 quoting with NA for null. A fixed line separator preserves line breaks inside cells.
COMMON_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "NA",
}
WRITE_OPTIONS = {
    **COMMON_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Skip Hadoop's hidden checksum files on local disk, because users edit these sheets by hand.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
READ_OPTIONS = {
    **COMMON_CSV_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# For externally produced files. Column pruning is off because Spark must parse all columns to detect short records.
CORRUPT_RECORD_COLUMN = "malformed"
PERMISSIVE_READ_OPTIONS = {
    **READ_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}

# Schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Regex replacements, applied in order, that map portal headers to wide-table column names.
# Sites name the video columns after their call software, and the recommendation flag after their hospital.
HEADER_REWRITES = {
    r"[^a-z0-9]+": "_",
    r"^assignment_": "assignments_",
    r"^assignments_application_scoring_(?=phase_ii_|question_)": "",
    r"^(phase_ii_)?question_": r"\1vote_",
    r"^interview_[a-z]+_interview_": "interview_video_",
    r"^custom_field_.+_rec$": "custom_field_in_house_rec",
}


def flatten_arrays(df: DataFrame) -> DataFrame:
    """Convert array columns to comma-separated strings, since CSV does not support nested types."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    if not array_columns:
        return df
    return df.withColumns(
        {
            name: F.expr(
                f"array_join(CAST({quoted(name)} AS array<string>), ',', 'NA')"
            )
            for name in array_columns
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header."""
    flatten_arrays(df).write.options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by this library, preserving their text exactly."""
    return spark.read.options(**READ_OPTIONS, lineSep="\n").schema(schema).csv(path)


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings. ``malformed`` holds the raw text of any record with the wrong field count."""
    reader = spark.read.options(**PERMISSIVE_READ_OPTIONS)
    raw_df = reader.schema(
        reader.csv(path).schema.add(CORRUPT_RECORD_COLUMN, "string")
    ).csv(path)
    return raw_df.toDF(
        *(name.lstrip("\N{BYTE ORDER MARK}").strip().lower() for name in raw_df.columns)
    )


def quarantine_rejects(
    records: DataFrame, reason: Column, path: str, rejects_dir: str | None
) -> DataFrame:
    """Return the records whose ``reason`` is null. Publish the rest with their reason and warn with the location."""
    rejected_df = records.filter(reason.isNotNull()).withColumn("reject_reason", reason)
    # Always publish to an explicit rejects_dir, so that it never shows stale rejects from an earlier run.
    if rejects_dir or rejected_df.first():
        rejects_dir = resolve_output_dir(records.sparkSession, rejects_dir)
        if reject_count := publish(rejected_df, rejects_dir).count():
            warnings.warn(
                f"{reject_count} records of {path} were set aside in {rejects_dir}",
                stacklevel=3,
            )
    return records.filter(reason.isNull()).drop(CORRUPT_RECORD_COLUMN)


def read_typed_csv(
    spark: SparkSession, path: str, schema: str, rejects_dir: str | None = None
) -> DataFrame:
    """Read a manually maintained table, such as a workbook saved as CSV, matching columns to the schema by name.

    Missing columns and values that fail to cast are null. Arrays are parsed from comma-separated values. Records with
    the wrong field count are quarantined as in :func:`read_export`.
    """
    raw_df = quarantine_rejects(
        _read_text_columns(spark, path),
        F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "ragged"),
        path,
        rejects_dir,
    )
    columns = []
    for field in StructType.fromDDL(schema):
        value = (
            F.col(field.name)
            if field.name in raw_df.columns
            else F.lit(None).cast("string")
        )
        if isinstance(field.dataType, ArrayType):
            value = F.split(value, ",")
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return raw_df.select(columns)


def read_export(
    spark: SparkSession,
    path: str,
    cohort_id: int | None = None,
    rewrites: Mapping[str, str] | None = None,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Read portal exports that share one header as a wide table of string columns.

    If ``cohort_id`` is not given, it comes from a column or from ``cohort_id=<n>`` partition directories.
    ``rewrites`` maps patterns in site-specific column names to the standard names. Invalid records never fail the
    read. They are quarantined in ``rejects_dir`` (by default, the shared directory) with a ``reject_reason`` of
    ``ragged`` or ``bad_id``, and a warning is issued.
    """
    export_df = rename_columns_by_regex(
        _read_text_columns(spark, path), {**HEADER_REWRITES, **(rewrites or {})}
    )
    if cohort_id is None and "cohort_id" not in export_df.columns:
        raise ValueError(f"{path} does not say which cohort it belongs to")
    cohort_col = F.col("cohort_id") if cohort_id is None else F.lit(cohort_id)
    id_columns = {
        "cohort_id": cohort_col.try_cast("long"),
        "cas_id": F.col("cas_id").try_cast("long"),
    }
    has_null_id = id_columns["cohort_id"].isNull() | id_columns["cas_id"].isNull()
    reason = F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "ragged").when(
        has_null_id, "bad_id"
    )
    return move_columns_first(
        quarantine_rejects(export_df, reason, path, rejects_dir).withColumns(
            id_columns
        ),
        list(id_columns),
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw files partitioned as ``cohort_id=<n>/kind=<kind>/*.csv`` into an ``export_files`` table.

    The modification time is used for both ``exported_at`` and ``received_at``. A modified file gets a new ``file_id``.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    modified_at = "convert_timezone(current_timezone(), 'UTC', CAST(modificationTime AS timestamp_ntz))"
    return files.selectExpr(
        "xxhash64(path, modificationTime, length) AS file_id",
        "bigint(cohort_id) AS cohort_id",
        "kind",
        "path AS file_path",
        f"{modified_at} AS exported_at",
        f"{modified_at} AS received_at",
        "make_valid_utf8(string(content)) AS csv_text",
    )
