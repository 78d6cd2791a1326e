"""Spark session setup and the shared directory for intermediate results."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lotbook import folders

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Writes a DataFrame to the shared directory and reads it back.
StageFn = Callable[..., DataFrame]

# Readers and writers buffer a whole row group. By default Parquet waits 100 rows between size checks, even for large rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
}

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so Spark should split generated code above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs and streams reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own classes, and sharing one class loader speeds up compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the tuned defaults. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("lotbook").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def execute_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently to improve executor utilization.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Where that is unset, a session in a single process makes a folder in its warehouse, which goes when it ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work-{uuid.uuid4().hex}"
        _create_temp_dir(spark, folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _create_temp_dir(spark: SparkSession, new_folder: str) -> None:
    file_system, path = folders.resolve_path(spark, new_folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def get_unique_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/lotbook/{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the shared directory. It is deleted on application exit."""
    folder = get_unique_work_path(spark, purpose)
    _create_temp_dir(spark, folder)
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory so it is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize like ``checkpointed``, but as Parquet, for column pruning and accurate size statistics.

    The staging directory is deleted on application exit.
    """
    return _stage_to_parquet(
        create_scratch_dir(rows.sparkSession, "stage"), rows, compression
    )


def _stage_to_parquet(
    folder: str, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        path, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function like ``staged`` whose staging directory is deleted when the context exits."""
    folder = get_unique_work_path(spark, "stage")
    try:
        yield partial(_stage_to_parquet, folder)
    finally:
        file_system, path = folders.resolve_path(spark, folder)
        file_system.delete(path, True)
