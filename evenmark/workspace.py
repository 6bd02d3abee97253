"""Manage intermediate results in a shared directory that survives executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder below ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or urlparse(current_dir).path.startswith(urlparse(configured_dir).path)
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="evenmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def next_version_path(spark: SparkSession, directory: str) -> str:
    """Return the next unused version path under ``directory``, numbered so that the latest sorts last."""
    return f"{directory}/v{max(_list_versions(spark, directory), default=0) + 1:06d}"


def find_latest_complete_version(
    spark: SparkSession, directory: str, marker: str = "_SUCCESS"
) -> str | None:
    """Return the latest path from :func:`next_version_path` that contains the success marker, or ``None``."""
    paths = (
        f"{directory}/v{version:06d}"
        for version in sorted(_list_versions(spark, directory), reverse=True)
    )
    return next((path for path in paths if exists(spark, f"{path}/{marker}")), None)


def _list_versions(spark: SparkSession, directory: str) -> list[int]:
    return [
        int(name[1:])
        for name in list_names(spark, directory)
        if re.fullmatch("v[0-9]+", name)
    ]


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that later steps can reuse them without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def tabled(
    rows: DataFrame, folders: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint_to_shared_dir`, but as Parquet, for accurate size statistics.

    A checkpoint only inherits its plan's size estimate, which joins inflate and explodes never increase. That
    leads to poor broadcast decisions, and in a loop the estimate grows until planning stalls. The upstream shuffle
    files are no longer needed, so shuffle cleanup is enabled for the write. ``folders`` lists the partition columns,
    on which filters benefit from partition pruning. ``compression`` overrides the session's Parquet codec.
    """
    path = f"{get_shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    table = _written(rows, path, folders, compression)
    _table_paths[table] = path
    _intermediate_tables.get([]).append(table)
    return table


def reopen_in_session(table: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a result of :func:`tabled` in another session, whose settings then apply to all derived DataFrames."""
    return spark.read.schema(table.schema).parquet(_table_paths[table])


def _written(
    rows: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, partitionBy=list(folders), compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup for a write. With concurrent threads, only one that found it disabled resets it."""
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def materialize_step(
    step: Callable[..., DataFrame], *args: object, path: str | None = None
) -> DataFrame:
    """Run ``step``, materialize its result with :func:`tabled`, and release the intermediate tables it created.

    If ``path`` is given, it must not exist yet. The result is then written there instead and is never released.
    """
    token = _intermediate_tables.set(intermediates := [])
    try:
        df = step(*args)
    finally:
        _intermediate_tables.reset(token)
    result = _written(df, path) if path else tabled(df)
    release_tables(*intermediates)
    return result


def release_tables(*tables: DataFrame) -> None:
    """Delete the files behind results of :func:`tabled`, which must not be read again. Ignore other DataFrames."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            file_system, hadoop_path = locate(table.sparkSession, path)
            file_system.delete(hadoop_path, True)


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the form Spark uses to report file paths."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Works with any file system that Spark can read."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's immediate children, or return an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
