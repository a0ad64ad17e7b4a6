"""Helpers for Hadoop-compatible file systems and the cluster's shared working directory."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import SparkSession

from tillwatch.session import is_local

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_SCOPED_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("passing_scratch")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillwatch/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory, to be deleted on application exit."""
    path = new_shared_path(spark, "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _SCOPED_SCRATCH_DIRS.get([]).append(path)
    return path


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created in this context and delete them on exit."""
    scratch_dirs: list[str] = []
    token = _SCOPED_SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIRS.reset(token)
        for path in scratch_dirs:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_data_files(spark: SparkSession, path: str) -> dict[str, dict[str, int]]:
    """Recursively list the files Spark would read, with their `length` and `modified` time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    files = {}
    for status in fs.listStatus(hadoop_path):
        child = status.getPath().toString()
        if child.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            files |= list_data_files(spark, child)
        else:
            files[child] = {
                "length": status.getLen(),
                "modified": status.getModificationTime(),
            }
    return files


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the data file paths, sizes and modification times under `path` to detect changes."""
    return hashlib.sha256(
        json.dumps(list_data_files(spark, path), sort_keys=True).encode()
    ).hexdigest()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def pinned(spark: SparkSession, path: str, value: Any) -> Any:
    """Persist `value` as JSON if `path` does not exist, and return the persisted value.

    Use this for values that must not change once stored data depends on them.
    """
    if not exists(spark, path):
        write_text(spark, path, json.dumps(value))
    return json.loads(read_text(spark, path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory to a new path."""
    copy_args = *_get_filesystem_and_path(spark, source), *_get_filesystem_and_path(
        spark, target
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


class OwnedDirectories:
    """Track the directories created by this run, which are the only ones the library deletes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, path: str) -> None:
        """Mark `path` as owned by this run unless it already exists. Call before writing."""
        if not exists(self._spark, path):
            self._created.add(path)

    def adopt(self, path: str) -> None:
        """Mark `path` as owned. Call after this run creates it under a randomly generated name."""
        self._created.add(path)

    def release(self, path: str) -> None:
        """Delete `path` only if this run created it."""
        if path in self._created:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
