"""Incrementally load received exports into stored tables. Both jobs can be safely restarted at any point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ordered import NearestNonNull, with_window_columns
from evenmark.session import run_concurrently
from evenmark.sources import csv_text
from evenmark.sources.arrivals import LoadBatch, split_evenly, iter_pending_loads
from evenmark.sources.csv_text import IS_ACCEPTED, FILE_ORDER, IS_READABLE, EXPORT_KEY
from evenmark.sources.stored import KeyedTable, StoredTable
from evenmark.sources.tables import read_table
from evenmark.workspace import resolve_output_dir

SERIES_CANDIDATE_KEY = (*EXPORT_KEY, "cas_id")


def export_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new export files, parsing each with its own header, and return the status of every record.

    Non-null cells of accepted records go to the long-format table ``export_cells``. Rejected records and unreadable
    files go to ``export_quarantine`` with the reason. Both tables are derived from ``export_records``, which is
    written first and atomically, so it also tracks which files have been loaded.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    records_table, cells_table, quarantine_table = (
        StoredTable(spark, f"{output_dir}/export_{name}")
        for name in ("records", "cells", "quarantine")
    )
    files = read_table(spark, data_dir, "export_files")
    if records_table.last_load is not None:
        files = files.join(
            records_table.read().select("file_id").distinct(), "file_id", "left_anti"
        )
    if records_table.last_load is None or not files.isEmpty():
        records_table.add(records_table.next_load, _describe_records(files))

    lineage_columns = ("file_id", *EXPORT_KEY, "record_no", "cas_id")
    new_cells = records_table.read(after=cells_table.last_load).filter(IS_ACCEPTED)
    new_errors = records_table.read(after=quarantine_table.last_load).filter(
        f"NOT ({IS_READABLE} AND {IS_ACCEPTED})"
    )
    new_cells = new_cells.selectExpr(
        *lineage_columns, "explode(cells) AS (column_name, cell)"
    )
    new_errors = new_errors.selectExpr(
        *lineage_columns, "coalesce(header_fault, status) AS reason", "rejected_text"
    )
    load_id = records_table.last_load
    run_concurrently(
        spark,
        lambda: cells_table.add(load_id, new_cells),
        lambda: quarantine_table.add(load_id, new_errors),
    )
    records = records_table.read().filter("record_no IS NOT NULL")
    return records.selectExpr(
        "file_id",
        "record_no",
        "status",
        "cas_id",
        "field_count",
        "filled_cells",
        "cell_chars",
    )


def _describe_records(files: DataFrame) -> DataFrame:
    files = csv_text.with_headers(files).selectExpr(
        "*", f"IF({IS_READABLE}, NULL, csv_text) AS unreadable_text"
    )
    records = csv_text.parse_records(files).withColumns(
        {
            "filled": F.array_compact(F.transform("fields", cells.text)),
            "cells": F.when(F.expr(IS_ACCEPTED), csv_text.non_null_cell_map()),
        }
    )
    return records.selectExpr(
        "file_id",
        *EXPORT_KEY,
        "header_fault",
        "record_no",
        "status",
        "cas_id",
        "cells",
        "array_size(fields) AS field_count",
        "array_size(filled) AS filled_cells",
        "bigint(length(array_join(filled, ''))) AS cell_chars",
        f"IF({IS_ACCEPTED}, NULL, coalesce(record_text, unreadable_text)) AS rejected_text",
    )


class ExportMerge:
    """Maintain a candidate table from successive full snapshot exports, which may arrive out of order.

    ``export_versions`` keeps every accepted record, since a late-arriving export can fall between two loaded ones.
    ``export_candidates`` has one row per candidate, with their latest cell values.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.versions = StoredTable(
            spark, f"{output_dir}/export_versions", bucket_by="cohort_id"
        )
        self.candidates = KeyedTable(
            spark, f"{output_dir}/export_candidates", SERIES_CANDIDATE_KEY
        )

    def load(self, batch: LoadBatch) -> None:
        """Merge a batch of files, recomputing only the affected cohorts and export kinds."""
        records = csv_text.parse_records(
            csv_text.with_headers(batch.rows).filter(IS_READABLE)
        )
        # Keep rows without an accepted record: a file with no accepted records still marks all candidates as withdrawn.
        versions = records.select(
            *EXPORT_KEY,
            *FILE_ORDER,
            F.expr(f"IF({IS_ACCEPTED}, cas_id, NULL) AS cas_id"),
            F.when(F.expr(IS_ACCEPTED), F.to_json(csv_text.non_null_cell_map())).alias(
                "cells"
            ),
        )
        self.versions.add(batch.number, versions)
        affected_versions = self.versions.read(touching=batch.rows.select(*EXPORT_KEY))
        self.candidates.add(
            batch.number, _summarise_candidate_history(affected_versions)
        )


def _summarise_candidate_history(versions: DataFrame) -> DataFrame:
    sort_key = ", ".join(FILE_ORDER)
    latest_files = versions.groupBy(*EXPORT_KEY).agg(
        F.expr(f"max(struct({sort_key})).file_id AS newest_file_id")
    )
    accepted = versions.filter("cas_id IS NOT NULL")
    with_previous = with_window_columns(
        accepted,
        SERIES_CANDIDATE_KEY,
        FILE_ORDER,
        {"earlier_cells": NearestNonNull("cells")},
    )
    candidates = with_previous.groupBy(*SERIES_CANDIDATE_KEY).agg(
        F.expr(f"min(struct({sort_key})).file_id AS first_file_id"),
        F.expr(f"max(struct({sort_key}, cells)) AS last"),
        F.expr("count_if(cells != earlier_cells) AS updates"),
    )
    return null_safe_join(candidates, latest_files, EXPORT_KEY).selectExpr(
        *SERIES_CANDIDATE_KEY,
        "first_file_id",
        "last.file_id AS last_file_id",
        "updates",
        "last.file_id != newest_file_id AS withdrawn",
        "last.cells",
    )


def export_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Merge exports, in order of arrival, into one table of new, changed and withdrawn candidates.

    Maintains the tables of :class:`ExportMerge`. Later runs load only the files not yet listed in ``merged_files``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    merge = ExportMerge(spark, output_dir)
    files = read_table(spark, data_dir, "export_files")
    for batch in iter_pending_loads(
        files,
        "file_id",
        f"{output_dir}/merged_files",
        split_evenly(loads),
        merge.candidates.last_load,
    ):
        merge.load(batch)
    return merge.candidates.read().drop("cells")
