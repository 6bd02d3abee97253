"""Read and write tables bucketed by their join key, so that they can be joined without a shuffle.

A store is a directory with one subdirectory per version, in which each table uses Spark's native bucketed layout. Spark
tracks bucketing only in its catalog, so a ``manifest`` holds the metadata needed to register the tables; no persistent
metastore is required. The manifest is written last, which commits all tables of a version atomically.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenmark.functions import literal, quoted
from evenmark.operators.skew import task_count
from evenmark.session import run_concurrently
from evenmark.sources.stored import SUCCESS_MARKER_OPTIONS
from evenmark.workspace import (
    find_latest_complete_version,
    next_version_path,
    qualify_path,
)


def write_bucketed(
    tables: Mapping[str, DataFrame],
    store_dir: str,
    keys: Sequence[str],
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Write tables as a new store version, bucketed by ``keys`` with one sorted file per bucket, and read them back.

    The keys must have the same types in all tables. Defaults to one bucket per shuffle task.
    """
    spark = next(iter(tables.values())).sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = buckets or min(max(map(task_count, tables.values())), max_buckets)
    version_path = qualify_path(spark, next_version_path(spark, store_dir))

    def write_table(name: str, df: DataFrame) -> None:
        writer = (
            df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        )
        with _temporary_table_name(spark) as temp_table:
            writer.saveAsTable(temp_table, "parquet", path=f"{version_path}/{name}")

    run_concurrently(
        spark, *(partial(write_table, name, df) for name, df in tables.items())
    )
    manifest_entries = [
        {
            "name": name,
            "columns": df.schema.json(),
            "keys": list(keys),
            "buckets": buckets,
        }
        for name, df in tables.items()
    ]
    manifest = spark.createDataFrame(pa.Table.from_pylist(manifest_entries)).coalesce(1)
    manifest.write.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{version_path}/manifest")
    return read_bucketed(spark, store_dir)


def read_bucketed(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """Return the tables of a store's latest complete version, keyed by name. Works from any Spark session."""
    if not (
        version_path := find_latest_complete_version(
            spark, store_dir, "manifest/_SUCCESS"
        )
    ):
        raise FileNotFoundError(f"{store_dir} holds no complete set of bucketed tables")
    tables = {}
    for name, schema_json, keys, buckets in spark.read.parquet(
        f"{version_path}/manifest"
    ).collect():
        schema_ddl = StructType.fromJson(json.loads(schema_json)).toNullable().toDDL()
        key_list = ", ".join(map(quoted, keys))
        with _temporary_table_name(spark) as temp_table:
            spark.sql(
                f"CREATE TABLE {temp_table} ({schema_ddl}) USING parquet CLUSTERED BY ({key_list}) SORTED BY ({key_list}) "
                f"INTO {buckets} BUCKETS LOCATION {literal(qualify_path(spark, f'{version_path}/{name}'))}"
            )
            tables[name] = spark.table(temp_table)
    return tables


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its data files."""
    name = f"evenmark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
