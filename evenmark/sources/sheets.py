"""Write results partitioned by cohort or year, so that each partition can be overwritten independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenmark.functions import ColumnOrName
from evenmark.operators.joins import anti_join, semi_join
from evenmark.operators.reshape import union_by_name
from evenmark.operators.skew import task_count
from evenmark.policy import COHORT_KEY
from evenmark.sources.csv_files import BINARY_FILE_SCHEMA, WRITE_OPTIONS, flatten_arrays
from evenmark.workspace import checkpoint_to_shared_dir, exists, tabled

# Longer sheets are split across files, each small enough to open in a spreadsheet program.
ROWS_PER_FILE = 1_000_000


def partition_overwrite_writer(
    rows: DataFrame, folders: Sequence[str]
) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions in ``rows``, on job commit."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
    )


def overwrite_year_partitions(
    rows: DataFrame, path: str, covering: DataFrame
) -> DataFrame:
    """Overwrite the year partitions of a Parquet table that appear in ``rows``, and return the full updated table.

    Other years are preserved, except that the cohorts in ``covering``, which have moved or are now empty, are deleted.
    Spark only overwrites partitions that it writes to, so an emptied year keeps one placeholder row of nulls.
    """

    def read_table() -> DataFrame:
        table_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        return table_df.filter("cohort_id IS NOT NULL").select(*rows.columns)

    if exists(rows.sparkSession, path):
        new_df = tabled(rows)
        cohorts = covering.select(*COHORT_KEY)
        stale_df = semi_join(
            anti_join(read_table(), new_df.select("cycle_year")), cohorts
        )
        stale_years = tabled(stale_df.select("cycle_year").distinct())
        retained_df = tabled(anti_join(semi_join(read_table(), stale_years), cohorts))
        rows = union_by_name(
            [
                new_df,
                retained_df,
                anti_join(stale_years, retained_df.select("cycle_year")),
            ]
        )
    partition_overwrite_writer(rows, ["cycle_year"]).parquet(path)
    return read_table()


def lay_out(sheet: DataFrame) -> DataFrame:
    """Range-partition a ranked sheet for writing, and checkpoint it so that it is computed only once.

    A typical cohort stays in one partition. A very large one is split into rank ranges, which are written
    by different tasks to files whose names sort in rank order.
    """
    rank_bucket = F.expr(f"(sheet_rank - 1) DIV {ROWS_PER_FILE}")
    return checkpoint_to_shared_dir(
        sheet.repartitionByRange(task_count(sheet), "cohort_id", rank_bucket)
    )


def write_per_cohort(
    rows: DataFrame,
    path: str,
    *,
    order: Sequence[ColumnOrName] = ("sheet_rank",),
    folders: Sequence[str] = COHORT_KEY,
    covering: DataFrame | None = None,
) -> None:
    """Write CSV files partitioned by cohort, overwriting earlier output for those cohorts.

    ``covering`` holds the cohorts processed in this run. Any of their partitions that gets no rows, including when
    the cohort has moved to another partition, is overwritten with a header-only file so that no stale sheet remains.
    """
    needs_cleanup = covering is not None and exists(rows.sparkSession, path)
    sorted_df = flatten_arrays(rows).sortWithinPartitions(*folders, *order)
    partition_overwrite_writer(sorted_df, folders).options(
        **WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    if needs_cleanup:
        _clear_stale_partitions(rows, path, folders, covering)


def _clear_stale_partitions(
    rows: DataFrame, path: str, folders: Sequence[str], covering: DataFrame
) -> None:
    current_partitions = rows.select(*folders)
    listing_schema = StructType(
        [*StructType.fromDDL(BINARY_FILE_SCHEMA), *current_partitions.schema]
    )
    existing_partitions = (
        rows.sparkSession.read.format("binaryFile")
        .schema(listing_schema)
        .load(path)
        .select(*folders)
        .distinct()
    )
    stale_partitions = anti_join(
        semi_join(existing_partitions, covering.select("cohort_id")), current_partitions
    )
    header = ",".join(name for name in rows.columns if name not in folders)
    partition_overwrite_writer(
        checkpoint_to_shared_dir(stale_partitions).withColumn("value", F.lit(header)),
        folders,
    ).text(path)


def write_sheet(
    sheet: DataFrame,
    path: str,
    *,
    folders: Sequence[str] = COHORT_KEY,
    covering: DataFrame | None = None,
) -> DataFrame:
    """Write a ranked sheet per cohort in rank order, and return the checkpointed sheet to avoid recomputation."""
    sheet = lay_out(sheet)
    write_per_cohort(sheet, path, folders=folders, covering=covering)
    return sheet
