"""Helpers for small metadata files on any Hadoop file system that Spark can resolve."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# URI schemes of object stores, where a rename is a non-atomic, file-by-file copy.
OBJECT_STORES = frozenset(
    {"cos", "gs", "obs", "oss", "s3", "s3a", "s3n", "swift", "wasb", "wasbs"}
)


class UnsafeLocationError(ValueError):
    """The location does not support atomic renames, so readers could see a partial write."""


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` matching a glob, or ``[]`` if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(path, _hadoop_class(spark, "GlobFilter")(pattern))
    return sorted(status.getPath().getName() for status in statuses)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    staging_path = new_staging_path(folder)
    with new_file(spark, staging_path) as write:
        write(text.encode())
    reveal(spark, staging_path, f"{folder}/{name}")


@contextmanager
def new_file(spark: SparkSession, location: str) -> Iterator[Callable[[bytes], None]]:
    """Create a file and yield a function that appends bytes to it. Fail if it already exists."""
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path, False)
    try:
        yield stream.write
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` qualified with its file system's scheme and authority."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def new_staging_path(folder: str) -> str:
    """Return a unique staging path in ``folder`` that is hidden from readers."""
    if urlsplit(folder).scheme in OBJECT_STORES:
        raise UnsafeLocationError(f"{folder} is in a store that has no atomic rename")
    return f"{folder}/_draft-{uuid.uuid4().hex}"


def reveal(spark: SparkSession, draft: str, location: str) -> None:
    """Atomically rename the staging path ``draft`` to ``location``, without overwriting."""
    file_system, source = _resolve(spark, draft)
    _, target = _resolve(spark, location)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(location)


def _resolve(spark: SparkSession, location: str):
    path = _hadoop_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
