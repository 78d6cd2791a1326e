"""Direct file I/O from tasks on any filesystem that Arrow supports: a mounted directory, HDFS, S3 or GCS."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from lotbook import folders

_BUFFER_BYTES = 1 << 20


def create_empty_folder(spark: SparkSession, location: str) -> str:
    """Create a directory and return its fully qualified path for use in tasks. An existing directory must be empty."""
    folders.require_empty(spark, location)
    file_system, path = folders.resolve_path(spark, location)
    file_system.mkdirs(path)
    return folders.qualify_path(spark, location)


def _resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")
    )


def open_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve_path(location)
    return file_system.open_input_file(path)


@contextmanager
def whole_file(location: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``location`` once the write completes.

    A failed task leaves at most a hidden file, and a task that runs twice atomically replaces its own output.
    """
    file_system, path = _resolve_path(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
