"""Read corpus tables from a data directory and filter documents by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from lotbook.llm.columns import unique_column_name
from lotbook.sources.datasets import table_path

MAX_BROADCAST_IDS = 4_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text and any metadata columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents: doc_id, quality (1 = good) and toxic (1 = yes)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items used for model evaluation: item_id and text."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: page_id, url and html."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def filter_by_id(
    docs: DataFrame,
    ids: DataFrame,
    listed: bool = True,
    broadcast_limit: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Keep documents whose doc_id is in ``ids``, or exclude them if ``listed`` is False. Null ids never match.

    ``ids`` is counted before the join, so it should be materialized. Up to ``broadcast_limit`` ids are broadcast to
    avoid shuffling the text; above that, both sides are shuffled.
    """
    join_key = unique_column_name(docs, "listed_id")
    lookup_ids = ids.select(col("doc_id").alias(join_key))
    if lookup_ids.count() <= broadcast_limit:
        lookup_ids = broadcast(lookup_ids)
    return docs.join(
        lookup_ids,
        col("doc_id") == col(join_key),
        "left_semi" if listed else "left_anti",
    )
