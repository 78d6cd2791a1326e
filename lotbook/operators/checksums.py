"""Compare a table with its copy using checksums, scanning each once and shuffling only aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    count,
    inline,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)

# Sum only the high bits of each hash, so that trillions of rows do not overflow 64 bits.
_SUMMED_BITS = 20

WHOLE_ROW = "*"


def _checksum(columns: Sequence[str], count_col: str) -> Column:
    """Build a checksum aggregate. The XOR detects a single changed value; the sum detects pairs that cancel in XOR."""
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hashed = xxhash64(*columns, *map(isnull, columns))
    return array(
        count(count_col),
        count("*"),
        bit_xor(hashed),
        F.sum(shiftright(hashed, 64 - _SUMMED_BITS)),
    )


def compare_columns(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Compare two DataFrames with the same schema column by column, ignoring row order.

    Returns column_name, source_values, copied_values and ``matches``. Each value is hashed with its row's key
    to detect values that moved to another key. An extra row named '*' compares whole rows, which detects moves
    between rows with duplicate or null keys.
    """

    def compute_checksums(df: DataFrame, side: str) -> DataFrame:
        checksums = {name: _checksum([key, name], name) for name in source.columns}
        checksums[WHOLE_ROW] = _checksum(source.columns, "*")
        structs = (
            struct(lit(name).alias("column_name"), expr.alias(side))
            for name, expr in checksums.items()
        )
        return df.agg(array(*structs).alias("totals")).select(inline("totals"))

    source_agg = F.max("source")
    target_agg = F.max("copy")
    return (
        compute_checksums(source, "source")
        .unionByName(compute_checksums(target, "copy"), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            source_agg[0].alias("source_values"),
            target_agg[0].alias("copied_values"),
            (source_agg == target_agg).alias("matches"),
        )
    )
