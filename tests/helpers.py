"""Test helpers for building small input tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenmark.operators.skew import SMALL_INPUT_BYTES_CONF
from evenmark.plain_sql import get_sql
from evenmark.sources.stored import StoredTable
from evenmark.sources.tables import SCHEMAS, WIDE_EXPORTS

TABLES = (*WIDE_EXPORTS.values(), *SCHEMAS)
SEASON_START = datetime(2025, 1, 6, 9)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def write_table(
    data_dir: Path, name: str, rows: Sequence[Mapping], file_name: str | None = None
) -> str:
    """Write an input table as Parquet and return its data directory. Columns missing from a row are null."""
    if name in SCHEMAS:
        fields = [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    else:
        columns = dict.fromkeys(column for row in rows for column in row)
        fields = [
            (column, pa.int64() if column.endswith("_id") else pa.string())
            for column in columns
        ]
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(fields)),
        data_dir / f"{file_name or name}.parquet",
    )
    return str(data_dir)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python workers and is fast to query."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def make_entry(
    entry_id: int,
    entry_type: str = "submit",
    minute: float | None = None,
    **values: object,
) -> dict:
    """Build a feed entry that is entered and received ``minute`` minutes into the season (default: ``entry_id``)."""
    ts = SEASON_START + timedelta(minutes=entry_id if minute is None else minute)
    defaults = {
        "cohort_id": 1,
        "cas_id": 1,
        "stage": "application",
        "slot": 0,
        "reviewer_id": 1,
    }
    return {
        **defaults,
        "entry_id": entry_id,
        "entry_type": entry_type,
        "entered_at": ts,
        "received_at": ts,
        **values,
    }


def export_file(
    file_id: int, csv_text: str | None, day: int | None = None, **values: object
) -> dict:
    """Build the row for a file exported on ``day`` of the season (default: ``file_id``). Files arrive in ID order."""
    return {
        "file_id": file_id,
        "cohort_id": 1,
        "kind": "application",
        "file_path": f"raw/{file_id}.csv",
        "exported_at": SEASON_START + timedelta(days=file_id if day is None else day),
        "received_at": SEASON_START + timedelta(days=100 + file_id),
        "csv_text": csv_text,
        **values,
    }


@contextmanager
def stopped_before(table: str, write: int = 1) -> Iterator[None]:
    """Inject a failure just before the ``write``-th write to a stored table and assert that the block raises it."""
    original_write = StoredTable._write
    write_counter = count(1)

    def write_or_fail(self: StoredTable, *args: object) -> None:
        if self.path.endswith(f"/{table}") and next(write_counter) == write:
            raise InterruptedError("stopped by the test")
        original_write(self, *args)

    with patch.object(StoredTable, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def make_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a new session with the given config overrides."""
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, str(value))
    return session


def make_session_with_split_size(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Create a session that disables small-input handling and reads files in splits of the given size."""
    file_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 8,
    }
    return make_session(spark, {**file_conf, SMALL_INPUT_BYTES_CONF: 0})


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop shuffle outputs and cached RDDs, as happens when executors are lost."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)


def read_sheet(csv_dir: Path) -> list[dict[str, str]]:
    """Read the records from a directory of CSV part files, as a non-Spark consumer would."""
    records = []
    for path in sorted(csv_dir.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def collect_sorted(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns of it, as sorted tuples with nulls last."""
    return sort_rows(
        tuple(row) for row in (table.select(*columns) if columns else table).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows column by column, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_rows_equal(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding."""
    found = sort_rows(found)
    expected = sort_rows(expected)
    for found_row, expected_row in zip(found, expected):
        assert _approx_equal(
            found_row, expected_row
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def _approx_equal(found: object, expected: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(_approx_equal, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-10) or str(
            found
        ) == str(expected)
    return found == expected


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, as Spark-style dtypes, and its rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            if Path(f"{data_dir}/{table}.parquet").exists():
                conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(query)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def query_application_reviews(data_dir: str, columns: str) -> list[tuple]:
    """Return the given columns of the feed's current application reviews, using the reference SQL."""
    return run_sql(
        data_dir,
        f"SELECT {columns} FROM ({get_sql('feed_reviews')}) WHERE stage = 'application'",
    )[1]


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a job's schema and rows match its reference SQL."""
    expected_dtypes, expected = run_sql(data_dir, get_sql(query_name))
    assert (
        result_df.dtypes == expected_dtypes
    ), f"found {result_df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(map(tuple, result_df.collect()), expected)
