"""Store a tokenized corpus as seekable files, sorted by document ID.

A store is a directory with one subdirectory per version. Each version contains ``tokens``, the data files, whose names
sort in corpus order; ``contents``, a table of the document IDs in each file; and ``manifest``, a table of each file's
start offset. The manifest is written last, and a version is committed only once its manifest is complete. See
:mod:`evenmark.llm.token_files` for the file format.
"""

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenmark.llm.arrays import iter_text_slices
from evenmark.llm.tasks import (
    MEGABYTE,
    select_id_and_text,
    prepare_session,
    use_system_memory_pool,
)
from evenmark.llm.token_files import CorruptFileError, TokenFileReader, TokenFileWriter
from evenmark.llm.tokenizing import TextEncoder
from evenmark.operators.ordered import RunningTotal, with_window_columns
from evenmark.operators.skew import task_count
from evenmark.sources.stored import SUCCESS_MARKER_OPTIONS
from evenmark.sources.task_files import get_task_filesystem
from evenmark.workspace import find_latest_complete_version, next_version_path

# Roll over to a new file after the document that reaches either limit. The document limit bounds the seek table size.
FILE_TOKENS = 1 << 28
FILE_DOCUMENTS = 1 << 18

_FILE_CONTENTS_SCHEMA = pa.schema(
    {"file": pa.string(), "tokens": pa.int64(), "doc_ids": pa.list_(pa.int64())}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and write the result as a new version in ``folder``.

    Returns the manifest: one row per ``file`` with its ``file_no``, its ``documents`` and ``tokens`` counts, its
    ``first_id`` and ``last_id``, and ``start``, the total number of tokens in all preceding files.

    A null or empty text is stored as just the EOS token, and documents are never split. Every row is stored: null IDs
    sort last, and rows with duplicate IDs are ordered by text hash. Other columns are ignored. Empty input produces a
    store with no token files. Task retries are idempotent: they write the same files under the same names.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    version_path = next_version_path(spark, folder)
    max_token_id = max(
        eos_id, *Tokenizer.from_file(str(tokenizer_path)).get_vocab().values()
    )
    writer = _RangeWriter(
        get_task_filesystem(spark, f"{version_path}/tokens"),
        spark.sparkContext.broadcast(TextEncoder(tokenizer_path)),
        eos_id,
        2 if max_token_id < 1 << 16 else 4,
        file_tokens,
    )
    contents = _range_partition_by_id(docs).mapInArrow(
        writer.write, "file string, tokens long, doc_ids array<long>"
    )
    contents.write.parquet(f"{version_path}/contents")

    files = spark.read.parquet(f"{version_path}/contents").selectExpr(
        "file",
        "bigint(size(doc_ids)) AS documents",
        "tokens",
        "array_min(doc_ids) AS first_id",
        "array_max(doc_ids) AS last_id",
    )
    totals = with_window_columns(
        files,
        [],
        ["file"],
        {"file_no": RunningTotal("1"), "start": RunningTotal("tokens")},
    )
    totals.withColumn("start", F.expr("start - tokens")).write.options(
        **SUCCESS_MARKER_OPTIONS
    ).parquet(f"{version_path}/manifest")
    return spark.read.parquet(f"{version_path}/manifest")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read the store's latest complete version, optionally filtered to the ``doc_id`` values in ``doc_ids_df``.

    Each row has ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens``, and ``ids`` as little-endian
    uint32 values. Only the files and frames of the requested documents are read; null, duplicate and unknown IDs add
    no rows. A checksum mismatch in any frame fails the read.
    """
    prepare_session(spark)
    if not (
        version_path := find_latest_complete_version(spark, folder, "manifest/_SUCCESS")
    ):
        raise FileNotFoundError(f"{folder} holds no complete token store")
    files = spark.read.parquet(f"{version_path}/manifest").select(
        "file", "file_no", "start"
    )
    num_partitions = max(files.count(), 1)
    if doc_ids_df is not None:
        file_docs = spark.read.parquet(f"{version_path}/contents").selectExpr(
            "file", "explode(doc_ids) AS doc_id"
        )
        requested_docs = file_docs.join(
            doc_ids_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        files = files.join(
            requested_docs.groupBy("file").agg(F.collect_set("doc_id").alias("wanted")),
            "file",
        )
        num_partitions = min(num_partitions, task_count(doc_ids_df))
    read_partition = partial(
        _read_files, get_task_filesystem(spark, f"{version_path}/tokens")
    )
    partitioned_files = files.repartitionById(
        num_partitions, F.expr(f"int(file_no % {num_partitions})")
    )
    return partitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by ID. The source partition is the last tiebreaker, to avoid skew from duplicates."""
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    keyed_df = select_id_and_text(docs).selectExpr(
        "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
    )
    sorted_df = keyed_df.repartitionByRange(
        task_count(docs), *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.select("doc_id", F.make_valid_utf8("text").alias("text"))


@dataclass(frozen=True)
class _RangeWriter:
    """Writes one partition of sorted documents to token files. Each file becomes visible only once complete."""

    folder: FileSystem
    encoder: Broadcast[TextEncoder]
    end_id: int
    id_bytes: int
    file_tokens: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_system_memory_pool()
        documents = self._encode(batches)
        for file_index, first_doc in enumerate(documents):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
            writer = self._fill(file_name, chain([first_doc], documents))
            yield pa.record_batch(
                [[file_name], [writer.tokens], [writer.doc_ids]], _FILE_CONTENTS_SCHEMA
            )

    def _encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 3 * MEGABYTE):
                encoded = self.encoder.value.encode(batch["text"][row_slice])
                for index, doc_id in enumerate(batch["doc_id"][row_slice].to_pylist()):
                    yield doc_id, np.append(encoded.at(index), np.uint32(self.end_id))

    def _fill(
        self, file_name: str, documents: Iterator[tuple[int | None, np.ndarray]]
    ) -> TokenFileWriter:
        temp_name = f".{uuid.uuid4().hex}"
        with self.folder.open_output_stream(
            temp_name, compression=None, buffer_size=MEGABYTE
        ) as stream:
            writer = TokenFileWriter(stream, self.id_bytes)
            for doc_id, token_ids in documents:
                writer.add(doc_id, token_ids)
                if (
                    writer.tokens >= self.file_tokens
                    or len(writer.doc_ids) >= FILE_DOCUMENTS
                ):
                    break
            writer.finish()
        self.folder.move(temp_name, file_name)
        return writer


def _read_files(
    folder: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    use_system_memory_pool()
    rows, buffered_bytes = [], 0
    for request in (request for batch in batches for request in batch.to_pylist()):
        for row in _read_file(
            folder, request["file"], request["start"], request.get("wanted")
        ):
            rows.append(row)
            buffered_bytes += len(row["ids"])
            if buffered_bytes >= 2 * MEGABYTE:
                yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)


def _read_file(
    folder: FileSystem, file_name: str, start: int, doc_ids: list[int] | None
) -> Iterator[dict]:
    requested_ids = set(doc_ids or ())
    buffer_size = 4 * MEGABYTE if doc_ids is None else io.DEFAULT_BUFFER_SIZE
    try:
        with io.BufferedReader(
            folder.open_input_file(file_name), buffer_size
        ) as stream:
            reader = TokenFileReader(stream)
            for index, (doc_id, offset) in enumerate(
                zip(reader.doc_ids, reader.starts.tolist())
            ):
                if doc_ids is None or doc_id in requested_ids:
                    token_ids = reader[index].astype("<u4")
                    yield {
                        "doc_id": doc_id,
                        "start": start + offset,
                        "n_tokens": len(token_ids),
                        "ids": token_ids.tobytes(),
                    }
    except CorruptFileError as error:
        raise CorruptFileError(f"{file_name}: {error}") from error
