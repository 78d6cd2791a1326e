"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotbook.sql_checks import load_sql

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "an bel cor dé en fal gri ho in ju ka lo mi ne or pa qua ri so tü".split()

# Names that collide with the operators' output or intermediate columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "record",
        "_record",
        "found",
        "finds",
        "evidence",
        "listed_id",
        "matched_id",
        "row",
        "rows",
        "variant",
        "rank",
    ),
    *(
        "KEPT",
        "score",
        "n_words",
        "secrets",
        "digest",
        "start",
        "ids",
        "label",
        "lines",
        "payload",
        "toxic",
        "first",
    ),
    *("a.b", "with space"),
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random sentences on one line. Texts from different seeds share words but not passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.12) for word in words).rstrip(".") + "."
    )


LONG_TEXT = "\n".join(generate_prose(-seed, 1000) for seed in range(9001, 9041))

# Nulls, blanks, unusual characters, a very long text, a duplicate row, and null, duplicate or boundary-value IDs.
EDGE_CASE_ROWS: Rows = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r "),
    (9003, "word"),
    (
        9004,
        "İSTANBUL ΟΔΟΣ straße é ﻿📈📈 上昇。a\xa0b c\x00d\x1ce\x85f\r\n\r\n<|endoftext|>",
    ),
    (9005, LONG_TEXT),
    (9006, "x" * 20_000),
    (9007, generate_prose(9007, 60)),
    (9007, generate_prose(9007, 60)),
    (9008, generate_prose(9108, 60)),
    (9008, generate_prose(9109, 60)),
    (None, generate_prose(9110, 60)),
    (None, None),
    (-(2**63), generate_prose(9111, 60)),
    (2**63 - 1, generate_prose(9112, 60)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of doc_id, text and ``CONFLICTING_COLUMNS`` (some null), coalesced to three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    values = lit("own"), lit(None).cast("string")
    return df.select(
        "*", *(values[i % 2].alias(name) for i, name in enumerate(CONFLICTING_COLUMNS))
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir) / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(load_sql(name)).to_arrow_table()
