"""Reader for raw sheet rows landed as files of string cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lotbook.schema import DATA_CELLS, SHEET_ROWS
from lotbook.sources.csv_files import read_csv


def read_cell_files(
    spark: SparkSession, path: str, file_format: str, line_sep: str | None = None
) -> DataFrame:
    """Read a directory of 'csv' or 'json' (JSON Lines) files using the fixed schema of string cells.

    Helper cells are dropped. CSV cannot distinguish '' from null, so both formats return null for it. Without
    ``line_sep``, Spark detects each CSV file's line separator, but reads CRLF within the cells of a CRLF file as LF.
    """
    if file_format == "csv":
        df = read_csv(
            spark,
            path,
            SHEET_ROWS,
            sep=",",
            lineSep=line_sep,
            mode="PERMISSIVE",
            enforceSchema=True,
        )
    elif file_format == "json":
        df = spark.read.schema(SHEET_ROWS).json(path, mode="FAILFAST")
    else:
        raise ValueError(f"Cell files are 'csv' or 'json', not {file_format!r}.")
    cells = (when(col(name) != "", col(name)).alias(name) for name in DATA_CELLS)
    return df.select(
        lit(file_format).alias("file_format"),
        "sheet_id",
        "row_no",
        "account_id",
        *cells,
    )
