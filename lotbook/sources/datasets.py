"""Read and write Parquet tables with explicit schemas. Input tables are stored as NAME.parquet in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from lotbook.folders import require_replaceable
from lotbook.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def read_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_sectors")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream that picks up new files as they arrive.

    Micro-batches are limited to ``files_per_batch`` files, or about 64 GB by default, to process backlogs incrementally.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": 64 << 30}
    )
    # A non-glob path must be a directory. A glob that matches only this path also works for a single file.
    glob_pattern = re.sub(r"(.)$", r"[\1]", table_path(data_dir, name))
    return (
        spark.readStream.schema(TABLES[name])
        .options(**rate_limit)
        .parquet(glob_pattern)
    )


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite any previous output at ``path`` with the DataFrame and read it back."""
    require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
