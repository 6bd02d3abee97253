"""Schema inference and typed loading for raw exports with no declared column types."""

import uuid
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.operators.type_inference import (
    ALL_TYPES_MASK,
    build_arrow_parsers,
    find_type_mismatches,
    narrowest_type,
    profile_columns,
)
from evenmark.plans.exports.sheet_run import (
    report_file_errors,
    report_record_errors,
    record_lineage_columns,
)
from evenmark.session import run_concurrently
from evenmark.sources.csv_text import IS_ACCEPTED, IS_READABLE, header_fingerprint
from evenmark.sources.raw_exports import RawExports, unpack_exports
from evenmark.sources.stored import publish, read_stored_table
from evenmark.sources.tables import read_table
from evenmark.sources.task_files import get_task_filesystem
from evenmark.workspace import (
    next_version_path,
    resolve_output_dir,
    release_tables,
    tabled,
)

TYPE_REPORT_COLUMNS = (
    "file_id",
    "column_name",
    "layout_id",
    "file_type",
    "layout_type",
    "filled",
    "near_type",
    "blockers",
    "first_blocker",
)

# Column names that are reserved in a layout's table. A source column with such a name gets an underscore appended.
_RESERVED_NAMES = ("", "file_id", "layout_id")

# Approximate maximum number of cells per part file of a layout's table.
PART_CELLS = 2_000_000


def export_type_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the type of every export column from its values, and report the cells that prevent a narrower type.

    Files are unpacked to one directory per cohort in a new version of ``raw_exports``. See :func:`infer_export_types`.
    """
    folder = resolve_output_dir(spark, out_dir)
    files = read_table(spark, data_dir, "export_files")
    return infer_export_types(unpack_exports(files, f"{folder}/raw_exports"), folder)


def infer_export_types(exports: RawExports, out_dir: str) -> DataFrame:
    """Return one row per readable file and column, with the narrowest type for that file and for its whole layout.

    A layout is a distinct header, identified by its smallest ``file_id``. A single ``n/a`` widens a numeric column to
    text, so each row also has the closest narrower type, the number of cells that do not fit it, and the first of them.

    Publishes all mismatched cells as ``blocking_cells``, and unusable input as ``typing_unreadable_files`` and
    ``typing_rejected_records``. Each layout's accepted records are written to a typed table; see :func:`read_layout`.
    ``layout_schemas`` is published last and records the schemas and version of these tables.
    """
    spark = exports.files.sparkSession
    files, records = run_concurrently(
        spark,
        partial(tabled, exports.files),
        lambda: tabled(exports.records().select(*record_lineage_columns(), "fields")),
    )
    readable_files = files.filter(IS_READABLE).select(
        "file_id", "header", header_fingerprint().alias("fingerprint")
    )
    readable_files = tabled(
        with_group_aggregates(
            readable_files, ["fingerprint"], F.expr("min(file_id) AS layout_id")
        )
    )
    accepted_records = records.filter(IS_ACCEPTED).select(
        "file_id", "record_no", "cas_id", "fields"
    )

    file_columns = readable_files.selectExpr(
        "file_id", "layout_id", "posexplode(header) AS (place, column_name)"
    )
    profile = file_columns.join(
        profile_columns(accepted_records, ["file_id"]), ["file_id", "place"], "left"
    )
    profile = tabled(profile.fillna({"fits": ALL_TYPES_MASK, "filled": 0}))
    layout_type = narrowest_type("bit_and(fits)").alias("layout_type")
    schemas = tabled(
        profile.groupBy("layout_id", "place", "column_name").agg(
            layout_type, F.expr("count(*) AS files")
        )
    )

    mismatches = find_type_mismatches(accepted_records, profile, ["file_id"]).join(
        file_columns, ["file_id", "place"]
    )
    reports = {
        "blocking_cells": mismatches.select(
            "file_id", "record_no", "cas_id", "column_name", "near_type", "text"
        ),
        "typing_unreadable_files": report_file_errors(files),
        "typing_rejected_records": report_record_errors(records),
    }
    layout_records = null_safe_join(
        accepted_records, readable_files.select("file_id", "layout_id"), ["file_id"]
    )
    version, mismatches, *_ = run_concurrently(
        spark,
        partial(
            _write_by_layout,
            layout_records,
            schemas,
            profile,
            f"{out_dir}/layout_records",
        ),
        *(
            partial(publish, report, f"{out_dir}/{name}")
            for name, report in reports.items()
        ),
    )
    publish(schemas.withColumn("version", F.lit(version)), f"{out_dir}/layout_schemas")
    release_tables(files, readable_files, records)

    mismatch_lookup = mismatches.selectExpr(
        "file_id", "column_name", "record_no AS first_blocked", "text AS first_blocker"
    )
    type_report = null_safe_join(
        profile.join(mismatch_lookup, mismatch_lookup.columns[:-1], "left"),
        schemas,
        ["layout_id", "place", "column_name"],
    )
    return type_report.withColumn("file_type", narrowest_type("fits")).select(
        *TYPE_REPORT_COLUMNS
    )


def read_layout(spark: SparkSession, out_dir: str, layout_id: int) -> DataFrame:
    """Read one layout's typed records, including ``file_id``, from the last completed run."""
    schema_row = (
        read_stored_table(spark, f"{out_dir}/layout_schemas")
        .filter(F.col("layout_id") == layout_id)
        .first()
    )
    if schema_row is None:
        raise KeyError(f"{out_dir} has no layout {layout_id}")
    return spark.read.parquet(
        f"{out_dir}/layout_records/{schema_row.version}/layout_id={layout_id}"
    )


def _write_by_layout(
    records: DataFrame, schemas: DataFrame, profile: DataFrame, folder: str
) -> str:
    """Write one Parquet table per layout to a new version directory, and return the version name.

    Spark's writer supports only one schema per job, so tasks write the files directly, covering all layouts in one
    pass. Writes are atomic and idempotent: a part file appears only when complete, and a retried task produces the
    same file name and rows.
    """
    version_path = next_version_path(records.sparkSession, folder)
    filesystem = get_task_filesystem(records.sparkSession, version_path)
    parsers = build_arrow_parsers()

    def write_part(
        key: tuple[pa.Scalar, ...], rows: pa.Table, schema: pa.Table
    ) -> pa.Table:
        columns = {"file_id": rows["file_id"]}
        for column in schema.sort_by("place").to_pylist():
            name = column["column_name"]
            raw_values = pc.list_element(rows["fields"], column["place"])
            columns[name + "_" * (name.rstrip("_") in _RESERVED_NAMES)] = parsers[
                column["layout_type"]
            ](raw_values)
        partition_dir = f"layout_id={key[0].as_py()}"
        path = f"{partition_dir}/part-{key[1].as_py():05d}.parquet"
        temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
        filesystem.create_dir(partition_dir)
        pq.write_table(pa.table(columns), temp_path, filesystem=filesystem)
        filesystem.move(temp_path, path)
        return pa.table({"path": [path]})

    # Every accepted record has a `cas_id`, so that column's filled count equals the layout's record count.
    cell_count = "sum(IF(column_name = 'cas_id', filled, 0)) * (max(place) + 1)"
    num_parts = F.expr(f"{cell_count} DIV {PART_CELLS} + 1 AS parts")
    part_counts = tabled(profile.groupBy("layout_id").agg(num_parts))
    part_records = null_safe_join(records, part_counts, ["layout_id"]).selectExpr(
        "layout_id",
        "pmod(xxhash64(file_id, record_no DIV 64), parts) AS part",
        "file_id",
        "fields",
    )
    part_schemas = null_safe_join(schemas, part_counts, ["layout_id"]).selectExpr(
        "layout_id AS layout",
        "explode(sequence(0L, parts - 1)) AS part",
        "place",
        "column_name",
        "layout_type",
    )
    cogrouped = part_records.groupBy("layout_id", "part").cogroup(
        part_schemas.groupBy("layout", "part")
    )
    cogrouped.applyInArrow(write_part, "path string").write.format("noop").mode(
        "append"
    ).save()
    release_tables(part_counts)
    return version_path.rpartition("/")[2]
