"""Write a table of any size as a single CSV file, for consumers that cannot read a directory of part files."""

import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import quoted
from evenmark.sources.task_files import resolved
from evenmark.workspace import exists, locate

# Bytes written per task on a mounted file system. A multiple of any page size, so no two tasks share a page.
BLOCK_BYTES = 64 << 20

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def write_single_csv(df: DataFrame, path: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Write a header and the rows, in their current order, to a new UTF-8 file that appears only when complete.

    Text is unchanged, and null is written as an empty field. A field is quoted only if it contains a comma, a quote or
    a line break, and each record ends with a line feed. Part files are written in parallel and then merged: by parallel
    copy on a mounted file system, by zero-copy concat on HDFS, and through a single stream on other stores.
    """
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    staging_dir = f"{path.rpartition('/')[0] or '.'}/.parts-{uuid.uuid4().hex}"
    string_values = F.array(
        *(F.col(quoted(name)).cast("string") for name in df.columns)
    )
    parts = {}
    for section, section_df, fields in (
        ("header", spark.range(1), F.lit(df.columns)),
        ("records", df, string_values),
    ):
        section_df.select(_format_csv_record(fields)).write.text(
            f"{staging_dir}/{section}", compression="none", lineSep="\n"
        )
        parts |= {
            f"{section}/{part}": size
            for part, size in _get_part_sizes(spark, f"{staging_dir}/{section}").items()
        }

    staging_uri = urlparse(resolved(spark, staging_dir))
    if staging_uri.scheme == "file":
        _copy_blocks_in_parallel(spark, unquote(staging_uri.path), parts, block_bytes)
    else:
        _concatenate(spark, staging_dir, list(parts))
    file_system, merged_path = locate(spark, f"{staging_dir}/whole")
    if not file_system.rename(merged_path, locate(spark, path)[1]):
        raise OSError(f"the finished file could not be named {path}")
    file_system.delete(merged_path.getParent(), True)


def _format_csv_record(fields: Column) -> Column:
    def quote_if_needed(text: Column) -> Column:
        quoted_text = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[,"\r\n]'), quoted_text).otherwise(text)

    return F.array_join(F.transform(fields, quote_if_needed), ",", "")


def _get_part_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each non-empty part file in a directory, keyed by file name and in row order."""
    file_system, hadoop_path = locate(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }
    names = (name for name, size in sizes.items() if name.startswith("part-") and size)
    return {
        name: sizes[name]
        for name in sorted(
            names, key=lambda name: (int(name.split("-")[1]), len(name), name)
        )
    }


def _copy_blocks_in_parallel(
    spark: SparkSession, folder: str, parts: dict[str, int], block_bytes: int
) -> None:
    """Merge part files, one block per task. Retries are idempotent: they write the same bytes at the same offset."""
    names = list(parts)
    part_offsets = list(accumulate(parts.values(), initial=0))

    def copy_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(f"{folder}/whole", "r+b") as merged_file:
            for offset in (
                offset for batch in batches for offset in batch["id"].to_pylist()
            ):
                block_end = min(
                    merged_file.seek(offset) + block_bytes, part_offsets[-1]
                )
                while offset < block_end:
                    part_index = bisect_right(part_offsets, offset) - 1
                    bytes_to_copy = (
                        min(block_end, part_offsets[part_index + 1]) - offset
                    )
                    with open(f"{folder}/{names[part_index]}", "rb") as part_file:
                        part_file.seek(offset - part_offsets[part_index])
                        if (
                            merged_file.write(part_file.read(bytes_to_copy))
                            != bytes_to_copy
                        ):
                            raise OSError(f"{part_file.name} is shorter than it was")
                    offset += bytes_to_copy
            merged_file.flush()
            os.fsync(merged_file)
        yield from ()

    with open(f"{folder}/whole", "xb") as empty_file:
        empty_file.truncate(part_offsets[-1])
    spark.range(
        0, part_offsets[-1], block_bytes, -(-part_offsets[-1] // block_bytes)
    ).mapInArrow(copy_blocks, "id long").collect()


def _concatenate(spark: SparkSession, folder: str, names: Sequence[str]) -> None:
    file_system, merged_path = locate(spark, f"{folder}/whole")
    part_paths = [locate(spark, f"{folder}/{name}")[1] for name in names]
    hadoop = spark._jvm.org.apache.hadoop
    supports_concat = file_system.hasPathCapability(merged_path, _CONCAT_CAPABILITY)
    output_stream = file_system.create(merged_path)
    for part_path in () if supports_concat else part_paths:
        input_stream = file_system.open(part_path)
        hadoop.io.IOUtils.copyBytes(input_stream, output_stream, 1 << 20)
        input_stream.close()
    output_stream.close()
    if supports_concat:
        source_paths = spark.sparkContext._gateway.new_array(
            hadoop.fs.Path, len(part_paths)
        )
        source_paths[:] = part_paths
        file_system.concat(merged_path, source_paths)
