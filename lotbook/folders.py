"""File and directory utilities for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def list_directory(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, location)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str) -> None:
    fs, path = resolve_path(spark, location)
    fs.create(path).close()


def write_new(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file atomically. Raise FileExistsError if it already exists."""
    fs, path = resolve_path(spark, location)
    _, temp_path = resolve_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(location)


def read(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, with the scheme and host that Spark resolves it to."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def require_empty(spark: SparkSession, location: str) -> None:
    if list_directory(spark, location):
        raise FileExistsError(f"{location} is not empty.")


def require_replaceable(
    spark: SparkSession, location: str, prefix: str = "part-"
) -> None:
    """Raise FileExistsError if the destination contains anything other than previous output.

    This prevents a mistyped path from overwriting unrelated data.
    """
    unexpected = [
        name
        for name in list_directory(spark, location)
        if not name.startswith((prefix, "_", "."))
    ]
    if unexpected:
        raise FileExistsError(
            f"{location} holds {unexpected[0]!r}, which is no earlier output; it is not replaced."
        )
