"""Parquet tables maintained by incremental and streaming jobs.

A table is a directory with one subdirectory per numbered load, which becomes visible only once Spark has marked it
complete. An interrupted write therefore leaves the last committed state readable, and loads are idempotent.
Each load writes only its own changes, which are merged on read. Nothing is overwritten, and a table supports one
writer at a time.

Loads are compacted in tiers, so a row is rewritten only a logarithmic number of times. A directory's name records
the last and first load that it contains. Directories superseded by a later one are no longer read: a long-running
job deletes those that it wrote itself, and the others may be deleted manually.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.dedupe import get_latest_records
from evenmark.operators.joins import semi_join
from evenmark.operators.reshape import union_by_name
from evenmark.operators.reviews import ENTRY_ORDER, SLOT_KEY
from evenmark.workspace import exists, list_names, locate

# Compaction fan-in: this many directories at the same compaction level are merged into one.
FOLDED_AT_ONCE = 8

# A table's bucket count is the shuffle partition count of the session that created it, capped at this value.
MAX_BUCKETS = 1024

# Complete loads are detected by Spark's _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Metadata and partition columns added by the storage layout.
RESERVED_COLUMNS = ("_load", "_bucket", "stored_loads")

_LOAD_FOLDER_PATTERN = re.compile(
    r"stored_loads=(?P<last>[0-9]+)_from_(?P<first>[0-9]+)_folds_(?P<folds>[0-9]+)_[0-9a-f]+"
)


class _Folder(NamedTuple):
    last: int
    first: int
    folds: int
    path: str


class StoredTable:
    """An append-only table. Subclasses merge the loads by ``keys`` and ``order``.

    If ``bucket_by`` names an integer key column, files are partitioned by its hash and sorted by its value, so that
    looking up a few keys avoids a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.order = order
        self.bucket_by = bucket_by
        self._schema = None
        self._complete: set[str] = set()
        self._written: set[str] = set()
        self._covered: list[str] = []

    @property
    def last_load(self) -> int | None:
        """The ID of the latest complete load, or ``None`` if there is none."""
        folders = self._folders()
        return folders[0].last if folders else None

    @property
    def next_load(self) -> int:
        """The ID to use for the next load."""
        last_load_id = self.last_load
        return 0 if last_load_id is None else last_load_id + 1

    @property
    def bucket_count(self) -> int:
        """The number of ``bucket_by`` hash buckets, fixed permanently by the first load."""
        if folders := self._folders():
            return (self._schema or self._scan(folders).schema)["_load"].metadata[
                "buckets"
            ]
        return min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
        )

    def add(self, load_id: int, rows: DataFrame) -> None:
        """Write one load, compacting if due. Do nothing if this load or a later one is already committed."""
        folders = self._folders()
        if folders and folders[0].last >= load_id:
            return
        level, max_per_level = 0, FOLDED_AT_ONCE - 1
        while sum(folder.folds == level for folder in folders) >= max_per_level:
            level += 1
        rows = rows.selectExpr("*", f"{load_id:d}L AS _load")
        if to_compact := folders[: level * max_per_level]:
            self._write(
                load_id,
                to_compact[-1].first,
                level,
                self._merge(self._scan(to_compact).unionByName(rows)),
            )
            self._retire(to_compact)
        else:
            self._write(load_id, load_id, 0, rows)

    def reset(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new load that supersedes all earlier ones."""
        load_id = self.next_load
        self._write(load_id, 0, 0, rows.selectExpr("*", f"{load_id:d}L AS _load"))

    def read(
        self, *, touching: DataFrame | None = None, after: int | None = None
    ) -> DataFrame:
        """Return the table's current rows.

        ``touching`` filters them with a semi join on all of its columns, which must be key columns and include
        ``bucket_by``. ``after`` keeps only rows written by loads later than the given load ID.
        """
        df = self._scan(self._folders(), touching)
        if after is not None:
            df = df.filter(f"_load > {after:d}")
        return self._merge(df).drop("_load")

    def _merge(self, rows: DataFrame) -> DataFrame:
        return rows

    def _folders(self) -> list[_Folder]:
        """List the complete load directories that have not been superseded, newest first."""
        matches = filter(
            None, map(_LOAD_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path))
        )
        all_folders = (
            _Folder(*map(int, match.groups()), f"{self.path}/{match.string}")
            for match in matches
        )
        folders = []
        for folder in sorted(all_folders, reverse=True):
            if folders and folder.last >= folders[-1].first:
                continue
            if folder.path in self._complete or exists(
                self.spark, f"{folder.path}/_SUCCESS"
            ):
                self._complete.add(folder.path)
                folders.append(folder)
        return folders

    def _scan(
        self, folders: Sequence[_Folder], touching: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"{self.path} has no complete load yet")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.option("basePath", self.path).parquet(
            *(folder.path for folder in folders)
        )
        self._schema = df.schema
        if self.bucket_by:
            df = df.filter("_bucket >= 0" if touching is None else self._near(touching))
        df = df.drop("stored_loads", "_bucket")
        return df if touching is None else semi_join(df, touching)

    def _near(self, keys: DataFrame) -> Column:
        """Build a predicate that prunes buckets with none of the keys, and row groups outside the keys' range."""
        key = F.col(self.bucket_by)
        buckets, min_key, max_key = keys.agg(
            F.collect_set(self._bucket()), F.min(key), F.max(key)
        ).first()
        return F.col("_bucket").isin(buckets) & (
            key.isNull() | key.between(min_key, max_key)
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.bucket_by).cast("long")), F.lit(self.bucket_count)
        ).cast("int")

    def _write(
        self, last_load_id: int, first_load_id: int, level: int, rows: DataFrame
    ) -> None:
        path = f"{self.path}/stored_loads={last_load_id}_from_{first_load_id}_folds_{level}_{uuid.uuid4().hex[:12]}"
        metadata = {
            "table": type(self).__name__,
            "keys": self.keys,
            "order": self.order,
        }
        if self.bucket_by:
            metadata |= {"bucket_by": self.bucket_by, "buckets": self.bucket_count}
            # A sentinel row outside all buckets makes even an empty load write a file, which preserves the schema.
            sentinel = rows.sparkSession.sql("SELECT -1 AS _bucket")
            rows = union_by_name(
                [rows.withColumn("_bucket", self._bucket()), sentinel]
            ).hint("rebalance", "_bucket")
            rows = rows.sortWithinPartitions("_bucket", self.bucket_by)
        rows = rows.withMetadata("_load", metadata)
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy="_bucket" if self.bucket_by else None
        )
        self._complete.add(path)
        self._written.add(path)
        self._schema = rows.schema

    def _retire(self, compacted: Sequence[_Folder]) -> None:
        """Delete superseded directories this instance wrote, one compaction late so that none is still being read."""
        for path in self._covered:
            file_system, hadoop_path = locate(self.spark, path)
            file_system.delete(hadoop_path, True)
        self._covered = [
            folder.path for folder in compacted if folder.path in self._written
        ]


class KeyedTable(StoredTable):
    """A table with one row per key, into which each load upserts.

    The latest row by ``order`` is kept. If ``order`` is empty or tied, the most recently loaded row is kept.
    """

    def _merge(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.keys, [*self.order, "_load"])


class SummedTable(StoredTable):
    """A table of counts per key, summed across loads."""

    def _merge(self, rows: DataFrame) -> DataFrame:
        sums = (
            F.expr(f"sum({name}) AS {name}")
            for name in rows.columns
            if name not in (*self.keys, "_load")
        )
        return rows.groupBy(*self.keys).agg(*sums, F.expr("max(_load) AS _load"))


class GroupedTable(StoredTable):
    """A table in which each load overwrites entire groups of rows, possibly leaving them empty."""

    def replace(self, load_id: int, groups: DataFrame, rows: DataFrame) -> None:
        """Overwrite the given groups with ``rows``. ``groups`` must have one row per group."""
        self.add(
            load_id,
            union_by_name([rows, groups.selectExpr(*self.keys, "struct(*) AS _head")]),
        )

    def groups(self, touching: DataFrame | None = None) -> DataFrame:
        """Return the latest ``groups`` row passed to :meth:`replace` per group, optionally filtered by ``touching``."""
        df = self._scan(self._folders(), touching)
        group_markers = df.filter("_head IS NOT NULL").select(
            *self.keys, "_load", "_head"
        )
        return get_latest_records(group_markers, self.keys, ["_load"]).select("_head.*")

    def read(
        self, *, touching: DataFrame | None = None, after: int | None = None
    ) -> DataFrame:
        return (
            super()
            .read(touching=touching, after=after)
            .filter("_head IS NULL")
            .drop("_head")
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        latest_loads = (
            rows.filter("_head IS NOT NULL")
            .groupBy(*self.keys)
            .agg(F.expr("max(_load) AS _load"))
        )
        return semi_join(rows, latest_loads)


def open_slot_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table of the latest entry per feed slot.

    Retractions are kept as tombstones, so a late-arriving entry cannot restore a retracted slot.
    """
    return KeyedTable(spark, path, SLOT_KEY, ENTRY_ORDER, bucket_by="cohort_id")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the new version of the table at ``path`` and read them back."""
    table = StoredTable(rows.sparkSession, path)
    table.reset(rows)
    return table.read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any stored table, using the merge strategy recorded in its schema metadata."""
    base_table = StoredTable(spark, path)
    metadata = base_table._scan(base_table._folders()).schema["_load"].metadata
    table_classes = {
        cls.__name__: cls
        for cls in (StoredTable, KeyedTable, SummedTable, GroupedTable)
    }
    table = table_classes[metadata["table"]](
        spark, path, metadata["keys"], metadata["order"], metadata.get("bucket_by")
    )
    return table.read()
