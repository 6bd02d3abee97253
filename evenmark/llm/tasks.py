"""Helpers for running this package's Python code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import evenmark
from evenmark.functions import ColumnOrName
from evenmark.llm.arrays import iter_text_slices
from evenmark.workspace import locate, get_shared_dir

MEGABYTE = 1 << 20

# Several copies of each batch live off-heap, so Spark's 64 MB default uses much of an executor's memory overhead.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * MEGABYTE

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. If it was submitted as an archive, they already have it."""
    root = Path(evenmark.__file__).parent
    if spark.sparkContext in _prepared_contexts or not root.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in root.rglob("*.py"):
            archive.write(source, source.relative_to(root.parent))
    path = f"{get_shared_dir(spark)}/evenmark-sources.zip"
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def use_system_memory_pool() -> None:
    """Switch Arrow to the system allocator in a task. Its default pool retains memory that NumPy cannot reuse."""
    pa.set_memory_pool(pa.system_memory_pool())


def apply_text_udf(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, passing it about ``slice_bytes`` of whole texts at a time."""
    prepare_session(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use_system_memory_pool()
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    return process_slices(F.make_valid_utf8(text))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to slices holding about ``slice_bytes`` of ``text``. Each call may return any number of rows."""
    prepare_session(df.sparkSession)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_system_memory_pool()
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]))

    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        process_slices, schema
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and ``text``."""
    return docs.select(F.col("doc_id").cast("long"), "text")
