"""Column helpers for operators that compute a result struct for each document."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def long_id(name: str = "doc_id") -> Column:
    return col(name).cast("long").alias(name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is passed through ``explode`` so that it is evaluated once per row. With a plain column, the optimizer
    would inline the expression into every filter that references it.
    """
    temp_name = unique_column_name(df, "record")
    exploded = df.select("*", explode(array(struct_col)).alias(temp_name))
    return (
        exploded.drop(*exploded.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or in a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def indices(start: Column, end: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return when(end > start, sequence(start, end - 1)).otherwise(array())


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum ``func(x)`` over the elements of an array, as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the running sums, or maxima, of an array of non-negative ints.

    Runs in log(n) steps, doubling the stride each time. Appending one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(bound_values: Column) -> Column:
        return aggregate(
            indices(lit(0), length(F.bin(size(bound_values)))), bound_values, scan_step
        )

    return let(values, scan)
