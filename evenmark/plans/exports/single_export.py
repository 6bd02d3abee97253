"""Write and load a single, arbitrarily large CSV export for all cohorts, tracking each record's file position."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells, quoted
from evenmark.operators.skew import task_count
from evenmark.policy import CANDIDATE_KEY
from evenmark.session import run_concurrently
from evenmark.sources import csv_text
from evenmark.sources.csv_chunks import read_lines, split_records
from evenmark.sources.single_file import write_single_csv
from evenmark.sources.stored import RESERVED_COLUMNS, publish
from evenmark.sources.tables import read_table
from evenmark.workspace import (
    next_version_path,
    resolve_output_dir,
    release_tables,
    materialize_step,
)

POSITION_COLUMNS = ("byte_offset", "byte_length", "first_line")

# Column names reserved in the stored records. A conflicting source column gets an underscore suffix.
_RESERVED_NAMES = ("", "record_no", *POSITION_COLUMNS, *RESERVED_COLUMNS)


def single_export_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the export with votes and comments as a single CSV file, then load it with each record's position.

    The file is ``export.csv`` in a new version under ``single_export``. Rows are deduplicated and sorted by candidate
    key, and the non-key columns are ordered by name. See :func:`load_single_export` for the other outputs.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    export = read_table(spark, data_dir, "app_exports_votes")
    # Range partitioning co-locates duplicates, so deduplication and sorting share one shuffle.
    ordered = (
        export.repartitionByRange(task_count(export), *CANDIDATE_KEY)
        .distinct()
        .orderBy(*CANDIDATE_KEY)
    )
    path = f"{next_version_path(spark, f'{output_dir}/single_export')}/export.csv"
    write_single_csv(
        ordered.select(
            *CANDIDATE_KEY, *map(quoted, sorted({*export.columns} - {*CANDIDATE_KEY}))
        ),
        path,
    )
    return load_single_export(spark, path, output_dir)


def load_single_export(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load a CSV file with ``cohort_id`` and ``cas_id`` in parallel, supporting multiline quoted fields.

    Publishes the records as ``export_records``, with their fields unchanged and their record number, line number and
    byte range. Records rejected as ``ragged`` or ``bad_id`` go to ``export_rejected_records``. Returns the position of
    each stored record, with the count (``filled_cells``) and total length (``cell_chars``) of its non-null, non-key cells.
    """
    records = materialize_step(split_records, read_lines(spark, path))
    header = _read_header(records, path)
    parsed = records.filter("record_no > 0").withColumn(
        "fields", csv_text.split_fields(F.col("record_text"))
    )
    key_columns = {
        name: F.get("fields", header.index(name)).try_cast("long")
        for name in CANDIDATE_KEY
    }
    reason_expr = f"CASE WHEN size(fields) != {len(header)} THEN 'ragged' WHEN isnull(cohort_id ^ cas_id) THEN 'bad_id' END"
    parsed = parsed.withColumns(key_columns).withColumn(
        "reject_reason", F.expr(reason_expr)
    )

    aliases = {
        position: name + "_" * (name.rstrip("_") in _RESERVED_NAMES)
        for position, name in enumerate(header)
    }
    aliases = {
        position: quoted(name)
        for position, name in aliases.items()
        if name not in CANDIDATE_KEY
    }
    field_exprs = (
        f"fields[{position}] AS {name}" for position, name in aliases.items()
    )
    accepted = parsed.filter("reject_reason IS NULL").selectExpr(
        "record_no", *CANDIDATE_KEY, *POSITION_COLUMNS, *field_exprs
    )
    rejected = parsed.filter("reject_reason IS NOT NULL").select(
        "record_no", *POSITION_COLUMNS, "reject_reason", "record_text"
    )
    published, _ = run_concurrently(
        spark,
        partial(publish, accepted, f"{out_dir}/export_records"),
        partial(publish, rejected, f"{out_dir}/export_rejected_records"),
    )
    release_tables(records)

    non_key_fields = F.expr(
        f"CAST(array({', '.join(aliases.values())}) AS array<string>)"
    )
    lengths = F.array_compact(
        F.transform(non_key_fields, lambda field: F.length(cells.text(field)))
    )
    return published.select(
        "record_no", *CANDIDATE_KEY, *POSITION_COLUMNS, lengths.alias("lengths")
    ).selectExpr(
        "* EXCEPT (lengths)",
        "size(lengths) AS filled_cells",
        "aggregate(lengths, 0L, (total, length) -> total + length) AS cell_chars",
    )


def _read_header(records: DataFrame, path: str) -> list[str]:
    headers = csv_text.with_headers(
        records.filter("record_no = 0"), F.col("record_text")
    ).take(2)
    if (
        len(headers) != 1
        or headers[0].header_fault
        or "cohort_id" not in headers[0].header
    ):
        raise ValueError(
            f"{path} is not one file whose header has cohort_id and cas_id, and no name twice"
        )
    return headers[0].header
