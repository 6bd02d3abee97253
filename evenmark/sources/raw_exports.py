"""Read and write a directory of raw exports of any size, each with its own header.

Files are named ``<file_id>.csv`` and partitioned by ``cohort_id=<n>`` and ``kind=<kind>``, in either order.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.joins import anti_join
from evenmark.operators.reshape import union_by_name
from evenmark.operators.skew import get_small_input_bytes, repartition_if_small
from evenmark.sources import csv_text
from evenmark.sources.csv_chunks import read_lines, split_records
from evenmark.sources.csv_text import IS_READABLE
from evenmark.sources.positions import source_path
from evenmark.sources.task_files import get_task_filesystem
from evenmark.workspace import next_version_path, materialize_step, tabled

COHORT_FIRST_PARTITIONING = "cohort_id={cohort_id}/kind={kind}"
KIND_FIRST_PARTITIONING = "kind={kind}/cohort_id={cohort_id}"

_CSV_LOOKUP_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}


class RawExports:
    """Reader for a directory of raw exports that exposes its ``files``, with parsed headers, and their records.

    Small files are parsed within a single row, which needs no shuffle. Larger files are parsed in parallel chunks, with
    the same result. Spark skips zero-length files, so these are listed only if ``expected`` contains their paths.
    """

    def __init__(
        self, spark: SparkSession, folder: str, expected: DataFrame | None = None
    ):
        size_threshold = get_small_input_bytes(spark)
        with _tune_for_small_files(spark):
            scan_df = (
                spark.read.format("binaryFile")
                .options(**_CSV_LOOKUP_OPTIONS)
                .load(folder)
            )
            # File sizes come from the listing, so each small file is read only once, here.
            small_files, large_files = (
                scan_df.filter(
                    f"_metadata.file_size {operator} {size_threshold}"
                ).select("*", source_path(scan_df))
                for operator in ("<=", ">")
            )
            text_col = F.expr("make_valid_utf8(string(content)) AS csv_text")
            self._small = tabled(
                csv_text.with_headers(small_files.select(*_parse_path(), text_col))
            )
        file_dfs = [self._small.drop("csv_text")]

        self._large = self._large_records = None
        if not large_files.isEmpty():
            lines = read_lines(
                spark, folder, larger_than=size_threshold, **_CSV_LOOKUP_OPTIONS
            )
            records = materialize_step(split_records, lines).select(
                "file_path", "record_no", "record_text"
            )
            headers_df = large_files.select(_parse_path()).join(
                records.filter("record_no = 0"), "file_path", "left"
            )
            self._large = csv_text.with_headers(headers_df, F.col("record_text")).drop(
                "record_no", "record_text"
            )
            self._large_records = records.filter("record_no > 0")
            file_dfs.append(self._large)
        if expected is not None:
            empty_files = anti_join(
                expected.select(_parse_path()),
                union_by_name([df.select("file_id") for df in file_dfs]),
            )
            file_dfs.append(empty_files.withColumn("header_fault", F.lit("empty")))
        self.files = union_by_name(file_dfs)

    def records(
        self, prepare: Callable[[DataFrame], DataFrame] = lambda files: files
    ) -> DataFrame:
        """Apply ``prepare`` to the readable files, then parse them as in :func:`csv_text.parse_records`."""
        records = csv_text.parse_records(prepare(self._small.filter(IS_READABLE)))
        if self._large is None:
            return records
        large_files = tabled(prepare(self._large.filter(IS_READABLE)))
        return records.unionByName(
            csv_text.validate_records(large_files, self._large_records, "file_path")
        )


def unpack_exports(
    files: DataFrame, folder: str, partitioning: str = COHORT_FIRST_PARTITIONING
) -> RawExports:
    """Write a table of received exports as raw files in a new version under ``folder``, and read them back."""
    version_path = next_version_path(files.sparkSession, folder)
    return RawExports(
        files.sparkSession,
        version_path,
        expected=write_raw_files(files, version_path, partitioning),
    )


def write_raw_files(
    files: DataFrame, folder: str, partitioning: str = COHORT_FIRST_PARTITIONING
) -> DataFrame:
    """Write each ``csv_text`` unchanged to its own file, and return every ``file_path`` written.

    Spark's writers append a line separator, so the tasks write these files directly. Each file is written to a
    temporary path and moved into place once complete.
    """
    file_system = get_task_filesystem(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for row in batch.to_pylist():
                partition_dir = partitioning.format(
                    kind=quote(row["kind"], safe=""), cohort_id=row["cohort_id"]
                )
                paths.append(f"{partition_dir}/{row['file_id']}.csv")
                temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
                file_system.create_dir(partition_dir)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write((row["csv_text"] or "").encode())
                file_system.move(temp_path, paths[-1])
            yield pa.record_batch(
                {
                    "file_path": pa.array(
                        [f"{folder}/{path}" for path in paths], pa.string()
                    )
                }
            )

    contents_df = repartition_if_small(
        files.select("file_id", "cohort_id", "kind", "csv_text")
    )
    return tabled(contents_df.mapInArrow(write_partition, "file_path string"))


@contextmanager
def _tune_for_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task list many directories and read many files, without overriding session settings.

    By default Spark lists each directory in a separate task, and treats every file as at least 4 MB.
    """
    tuning_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "4k",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    unset_keys = [key for key in tuning_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, tuning_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _parse_path() -> list[Column]:
    patterns = (".*/kind=([^/]*)/", ".*/cohort_id=([^/]*)/", r"([^/]*)\.csv\z")
    kind, cohort_id, file_id = (
        F.regexp_extract("file_path", pattern, 1) for pattern in patterns
    )
    return [
        F.coalesce(file_id.try_cast("long"), F.xxhash64("file_path")).alias("file_id"),
        cohort_id.try_cast("long").alias("cohort_id"),
        F.coalesce(F.try_url_decode(kind), kind).alias("kind"),
        F.col("file_path"),
    ]
