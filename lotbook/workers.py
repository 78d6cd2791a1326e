"""Run the library's Python functions in Spark tasks, whether or not it is installed on the executors."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotbook import folders
from lotbook.session import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to all current and future executors, once per application.

    Also set a small Arrow batch size unless one is configured, since several copies of each batch are held in memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            zip_path = (
                f"{create_scratch_dir(spark, 'code')}/lotbook-{uuid.uuid4().hex}.zip"
            )
            folders.write_new(spark, zip_path, _build_library_zip())
            spark.sparkContext.addPyFile(zip_path)
            _shipped_contexts.add(spark.sparkContext)


def _build_library_zip() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if zipfile.is_zipfile(package_dir.parent):
        return package_dir.parent.read_bytes()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute the library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
