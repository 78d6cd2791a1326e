"""Process Arrow batches in chunks so that task memory usage does not depend on batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lotbook.workers import Batches, ship_library

TEXT_BYTES_PER_BATCH = 2 << 20


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size, excluding each range's last element, is below the limit."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def _split_text_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    return split_ranges_by_size(
        pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH
    )


def split_batches(batches: Batches, column_name: str = "text") -> Batches:
    """Split batches so that each holds a few megabytes of the given column, which must not contain nulls."""
    for batch in batches:
        for start, end in _split_text_ranges(batch[column_name]):
            yield batch.slice(start, end - start)


def make_text_udf(
    spark: SparkSession, func: Callable[..., object], result_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` with each row's text and any extra columns. The text must not be null."""
    ship_library(spark)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start, end in _split_text_ranges(columns[0]):
            values = (column[start:end].to_pylist() for column in columns)
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, result_type)
