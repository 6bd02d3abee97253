"""Base class for streaming jobs, with support for starting, resuming and backfilling."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from evenmark.operators.joins import anti_join
from evenmark.operators.skew import is_small, task_count
from evenmark.sources.tables import SCHEMAS, read_table
from evenmark.workspace import exists, resolve_output_dir

REPLAY_BATCHES = 3


class StreamingJob(ABC):
    """A streaming job that writes its micro-batches to stored tables under ``<out_dir>/<name>``.

    Spark retries an unfinished batch from its checkpoint with the same batch ID, and stored tables skip loads
    that are already committed. Together these provide exactly-once semantics.
    """

    name: str
    source = "score_entries"
    source_key = "entry_id"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, out_dir)}/{self.name}"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`update`."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the query on any stream with the schema of the job's source table.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. By default, the job processes all available data
        and stops.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.update)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def watch(self, input_dir: str, files_per_batch: int) -> DataFrame:
        """Read the Parquet files arriving in a directory as a stream for :meth:`start`."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)

    def replay(self, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Backfill from the source table, split into batches by arrival time, and return the result.

        Calling this again resumes an interrupted replay and processes any rows added to the source since.
        """
        source_df = read_table(self.spark, data_dir, self.source)
        files_per_batch = 1 if is_small(source_df) else task_count(source_df)
        staging_dir = f"{self.folder}/arrivals"
        is_resuming = exists(self.spark, staging_dir)
        if is_resuming:
            staged_df = self.spark.read.schema(source_df.schema).parquet(staging_dir)
            source_df = anti_join(source_df, staged_df.select(self.source_key))
        if not is_resuming or not source_df.isEmpty():
            partitioned_df = source_df.repartitionByRange(
                batches * files_per_batch, "received_at", self.source_key
            )
            partitioned_df.write.mode("append").parquet(staging_dir)
        self.start(self.watch(staging_dir, files_per_batch)).awaitTermination()
        return self.result()
