"""Direct file system access from tasks, for byte-exact files that Spark's writers cannot produce."""

import re

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import SparkSession

from evenmark.workspace import locate


def resolved(spark: SparkSession, directory: str) -> str:
    """Create a directory if missing and return its URI, resolved against the default file system and mounts."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
    return file_system.resolvePath(hadoop_path).toUri().toASCIIString()


def get_task_filesystem(spark: SparkSession, directory: str) -> FileSystem:
    """Return a PyArrow file system that is rooted at a shared directory and can be serialized to tasks.

    Supports mounted disks, HDFS, S3 and Google Cloud Storage, including behind a ``viewfs:`` mount. Raises
    ``ValueError`` before any task starts if PyArrow cannot access the directory.
    """
    uri = resolved(spark, directory)
    try:
        file_system, base_path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        if file_system.get_file_info(base_path).type != FileType.Directory:
            raise FileNotFoundError(uri)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"only Spark can open {directory}; this job needs a folder that PyArrow can open too"
        ) from error
    return SubTreeFileSystem(base_path, file_system)
