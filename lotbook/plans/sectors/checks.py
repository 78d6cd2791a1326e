"""Data quality checks for the sector table: invalid submissions and missing tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    left,
    length,
    lit,
    min_by,
    sequence,
    struct,
    substr,
    when,
)

from lotbook.functions.trades import has_symbol, symbol
from lotbook.operators.joins import join_dimension, join_lookup
from lotbook.operators.ranking import first_per_key
from lotbook.plans.sectors.lookup import SUBMISSION_ORDER
from lotbook.session import checkpointed
from lotbook.sources.datasets import read_sectors, read_table, read_trades

REQUIRED_TEXT_COLUMNS = ("ticker", "sector", "industry")


def sector_constraint_violations(
    submissions: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return the sector table constraints that each submission would violate. Strings are compared exactly."""
    first_submissions = first_per_key(
        submissions.dropna(subset="ticker"), ["ticker"], SUBMISSION_ORDER
    )
    enriched = join_dimension(
        join_lookup(
            submissions,
            first_submissions.select("ticker", col("submission_id").alias("first_id")),
            ["ticker"],
        ),
        sectors.select("ticker", lit(True).alias("is_listed")),
        ["ticker"],
    )
    violation_conditions = {
        f"{name}_null": isnull(name) for name in REQUIRED_TEXT_COLUMNS
    } | {
        "ticker_in_table": col("is_listed"),
        "ticker_repeated": col("first_id") != col("submission_id"),
    }
    violations = array(
        *(when(condition, name) for name, condition in violation_conditions.items())
    )
    return (
        enriched.withColumn("violation", explode(violations))
        .dropna(subset="violation")
        .select(
            "submission_id",
            "violation",
            "ticker",
            when(col("violation") == "ticker_repeated", col("first_id")).alias(
                "first_submission_id"
            ),
        )
        .distinct()
    )


def _one_edit_patterns(df: DataFrame, col_name: str) -> DataFrame:
    """Generate each string's (head, tail) patterns by inserting a wildcard or substituting it for one character.

    Two distinct strings share a pattern if and only if their Levenshtein distance is 1.
    """
    position = col("at")
    skip_count = col("skipped")
    return (
        df.withColumn("at", explode(sequence(lit(0), length(col_name))))
        .withColumn("skipped", explode(lit([0, 1])))
        .where(position + skip_count <= length(col_name))
        .select(
            col_name,
            left(col_name, position).alias("head"),
            substr(col_name, position + skip_count + 1).alias("tail"),
        )
    )


def unknown_ticker_suggestions(trades: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return traded symbols missing from the sector table, with the most traded known ticker at edit distance 1."""
    symbol_counts = checkpointed(
        trades.where(has_symbol())
        .groupBy(symbol().alias("symbol"))
        .agg(count("*").alias("trades"), count_distinct("account_id").alias("accounts"))
    )
    known_tickers = sectors.select("ticker")
    unknown_symbols = symbol_counts.join(
        known_tickers, col("symbol") == col("ticker"), "left_anti"
    )
    # Skip pattern generation for free-text values too long to be within one edit of any known ticker.
    matchable_symbols = unknown_symbols.where(
        length("symbol") <= known_tickers.agg(F.max(length("ticker"))).scalar() + 1
    )
    candidates = (
        _one_edit_patterns(matchable_symbols, "symbol")
        .join(_one_edit_patterns(known_tickers, "ticker"), ["head", "tail"])
        .select("symbol", "ticker")
        .distinct()
    )
    ticker_counts = symbol_counts.select(
        col("symbol").alias("ticker"), col("trades").alias("ticker_trades")
    )
    most_traded_first = struct(-coalesce("ticker_trades", lit(0)), "ticker")
    suggestions = (
        candidates.join(ticker_counts, "ticker", "left")
        .groupBy("symbol")
        .agg(
            count("*").alias("candidates"),
            min_by("ticker", most_traded_first).alias("suggestion"),
        )
    )
    return unknown_symbols.join(suggestions, "symbol", "left").fillna(
        0, subset="candidates"
    )


def run_sector_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sector table constraints that each submission would violate."""
    submissions = read_table(spark, data_dir, "sector_submissions")
    return sector_constraint_violations(submissions, read_sectors(spark, data_dir))


def run_unknown_ticker_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known ticker for each traded symbol missing from the sector table."""
    return unknown_ticker_suggestions(
        read_trades(spark, data_dir), read_sectors(spark, data_dir)
    )
