"""Skew-resistant joins that distribute hot keys across tasks."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from lotbook.session import checkpointed, get_shuffle_partitions
from lotbook.workers import ship_library

MAX_BROADCAST_BYTES = 32 << 20

# Upper bound on the size of a numeric, datetime or boolean value. Variable-width values add their length to it.
_BYTES_PER_VALUE = 16
_FIXED_WIDTH_TYPES = (NumericType, DatetimeType, BooleanType)

# Rows sampled per shuffle partition to detect hot keys. Affects only load balancing, never results.
_SAMPLES_PER_PARTITION = 200


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    limit: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join to a materialized dimension table, using a broadcast join up to ``limit`` bytes and a salted join above.

    The dimension should have one or a few rows per key. ``how`` is inner, left, left_semi or left_anti.
    """
    if _measured_bytes(dimension) > limit:
        return join_salted(rows, dimension, keys, how)
    return _restore_column_order(rows, rows.join(broadcast(dimension), list(keys), how))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Checkpoint a derived lookup so that it is computed only once, then join it with ``join_dimension``."""
    return join_dimension(rows, checkpointed(lookup), keys, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows once per salt value.

    The join keys of ``rows`` are read before the join, so it should be a scan or a checkpoint.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(rows, keys)
    num_salts = coalesce("_parts", lit(1))
    # Unlike a random salt, the partition id is stable across task retries.
    partition_id = spark_partition_id()
    has_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
    salt = when(has_key, partition_id % num_salts).otherwise(partition_id)
    salted = rows.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted.drop("_parts").join(
        replicated.drop("_parts"), [*keys, "_salt"], how
    )
    return _restore_column_order(rows, joined.drop("_salt"))


def cogroup_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_bucket: int,
) -> DataFrame:
    """Salt each key into buckets of about ``rows_per_bucket`` rows and apply ``func`` to each bucket.

    ``func`` also receives all lookup rows for the key, so the caller must bound their number. ``rows`` is counted
    first, so it should be materialized.
    """
    ship_library(rows.sparkSession)
    bucket_counts = checkpointed(
        rows.groupBy(key).agg(ceil(count("*") / rows_per_bucket).alias("_pieces"))
    )
    # Materialized rows are read in the same order on task retry, so the generated ids are deterministic.
    hashed = rows.withColumn("_part", xxhash64(monotonically_increasing_id()))
    salted = join_dimension(hashed, bucket_counts, [key], "inner").withColumn(
        "_part", pmod("_part", "_pieces")
    )
    lookup_with_counts = join_dimension(
        lookup, bucket_counts.toDF(key, "_copies"), [key], "inner"
    )
    replicated = lookup_with_counts.withColumn(
        "_part", expr("explode(sequence(0L, _copies - 1))")
    )
    return (
        salted.groupBy(key, "_part")
        .cogroup(replicated.groupBy(key, "_part"))
        .applyInArrow(func, schema)
    )


def _measured_bytes(rows: DataFrame) -> int:
    string_cols = (
        F.col(field.name).cast("string")
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    row_count, *byte_lengths = rows.agg(
        count("*"), *(F.sum(octet_length(col)) for col in string_cols)
    ).first()
    return row_count * len(rows.columns) * _BYTES_PER_VALUE + sum(
        filter(None, byte_lengths)
    )


def _restore_column_order(rows: DataFrame, joined: DataFrame) -> DataFrame:
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys estimated to exceed an average shuffle partition, with the number of partitions needed in _parts.

    The number of hot keys is roughly bounded by the partition count, so the result is small enough to broadcast.
    """
    rows_per_partition = max(
        rows.count() / get_shuffle_partitions(rows.sparkSession), 1
    )
    samples_per_partition = min(rows_per_partition, _SAMPLES_PER_PARTITION)
    sample = rows.select(*keys).sample(
        samples_per_partition / rows_per_partition, seed=0
    )
    salt_counts = sample.groupBy(*keys).agg(
        ceil(count("*") / samples_per_partition).cast("int").alias("_parts")
    )
    return broadcast(
        rows.sparkSession.createDataFrame(
            salt_counts.where(F.col("_parts") > 1).toArrow(), salt_counts.schema
        )
    )
