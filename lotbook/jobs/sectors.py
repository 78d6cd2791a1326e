"""The sector table and its constraints: a unique surrogate key, unique tickers and non-null text columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from lotbook.functions.text import trimmed_or_null
from lotbook.functions.trades import symbol
from lotbook.operators.ordered import OrderedGroups
from lotbook.operators.ranking import first_per_key, last_per_key, filter_newer_records
from lotbook.plans.sectors.checks import REQUIRED_TEXT_COLUMNS
from lotbook.plans.sectors.lookup import SUBMISSION_ORDER
from lotbook.schema import ID, SECTOR_SUBMISSIONS, STOCK_SECTORS, TEXT, TIME, extend
from lotbook.session import checkpointed, get_unique_work_path
from lotbook.sources.datasets import read_sectors, read_table
from lotbook.sources.store import Store
from lotbook.sources.versioned import VersionedTable


class ConstraintViolation(ValueError):
    """Raised when a write is rejected because it would violate a table constraint."""


class SectorTable:
    """Stock classifications, each linked to its source submission. Surrogate keys are never changed or reused."""

    def __init__(self, store: Store):
        stocks_schema = extend(STOCK_SECTORS, submission_id=ID, submitted_at=TIME)
        self.stocks = VersionedTable(store, "stocks", stocks_schema)
        rejected_schema = extend(SECTOR_SUBMISSIONS, reason=TEXT)
        self.rejected = VersionedTable(
            store, "rejected", rejected_schema, keys=["submission_id"]
        )

    def create_if_missing(self, sectors: DataFrame) -> None:
        if not self.stocks.exists():
            self._store(sectors.withColumns(dict.fromkeys(SUBMISSION_ORDER, lit(None))))

    def insert(self, submissions: DataFrame) -> DataFrame:
        """Insert each new ticker's first complete submission as is, reject the rest, and return the table."""
        existing = self.stocks.read()
        first_submissions = first_per_key(
            submissions.dropna(subset=list(REQUIRED_TEXT_COLUMNS)),
            ["ticker"],
            SUBMISSION_ORDER,
        )
        self._store(
            existing.unionByName(
                _assign_surrogate_keys(
                    first_submissions.join(existing, "ticker", "left_anti"), existing
                )
            )
        )

        stocks = self.stocks.read()
        reason = coalesce(
            *(when(isnull(name), f"{name}_null") for name in REQUIRED_TEXT_COLUMNS),
            lit("ticker_taken"),
        )
        rejected_rows = submissions.distinct().join(
            stocks.dropna(subset="submission_id"), "submission_id", "left_anti"
        )
        self.rejected.upsert(rejected_rows.withColumn("reason", reason))
        return stocks.drop("submitted_at")

    def upsert(self, submissions: DataFrame) -> DataFrame:
        """Upsert each symbol from its latest valid submission, after normalizing case and whitespace.

        Returns the table with an outcome for each stock: inserted, updated or unchanged.
        """
        normalized_columns = {
            "ticker": symbol(),
            "sector": trimmed_or_null("sector"),
            "industry": trimmed_or_null("industry"),
        }
        reason = coalesce(
            *(
                when(column.isNull(), f"{name}_missing")
                for name, column in normalized_columns.items()
            )
        )
        self.rejected.upsert(
            submissions.withColumn("reason", reason).dropna(subset="reason").distinct()
        )

        existing = self.stocks.read()
        latest_submissions = last_per_key(
            submissions.withColumns(normalized_columns).dropna(),
            ["ticker"],
            SUBMISSION_ORDER,
        )
        changes = checkpointed(
            filter_newer_records(
                latest_submissions, existing, "ticker", SUBMISSION_ORDER
            )
        )
        unchanged = existing.join(changes, "ticker", "left_anti")
        updates = changes.join(existing.select("ticker", "stock_id"), "ticker")
        inserts = _assign_surrogate_keys(
            changes.join(existing, "ticker", "left_anti"), existing
        )
        self._store(unchanged.unionByName(updates).unionByName(inserts))

        before = existing.select("ticker", _classification().alias("before"))
        outcome = when(isnull("before"), "inserted").when(
            col("before") != _classification(), "updated"
        )
        joined = self.stocks.read().join(before, "ticker", "left")
        return joined.select(
            *STOCK_SECTORS.names, outcome.otherwise("unchanged").alias("outcome")
        )

    def _store(self, stocks: DataFrame) -> None:
        stocks = checkpointed(stocks)
        row_count = count("*")
        check_results = stocks.agg(
            *(
                (count(name) == row_count).alias(f"{name} is not null")
                for name in STOCK_SECTORS.names
            ),
            *(
                (count_distinct(name) == count(name)).alias(f"{name} is unique")
                for name in ("stock_id", "ticker")
            ),
        ).first()
        violations = [
            constraint
            for constraint, is_met in check_results.asDict().items()
            if not is_met
        ]
        if violations:
            raise ConstraintViolation(
                f"The sector table requires that {' and '.join(violations)}."
            )
        self.stocks.replace(stocks)


def _classification() -> Column:
    return struct("sector", "industry")


def _assign_surrogate_keys(submissions: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign sequential stock ids in submission order, starting after the highest existing id."""
    max_id = coalesce(existing.agg(F.max("stock_id")).scalar(), lit(0))
    numbered = (
        OrderedGroups.sort(submissions, [], SUBMISSION_ORDER)
        .running_sums(stock_id=lit(1))
        .to_frame()
    )
    return numbered.withColumn("stock_id", col("stock_id") + max_id)


def _init_sector_table(
    spark: SparkSession, data_dir: str, store: str | None
) -> SectorTable:
    table = SectorTable(
        Store(spark, store or get_unique_work_path(spark, "sector-table"))
    )
    table.create_if_missing(read_sectors(spark, data_dir))
    return table


def run_sector_table_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Insert submitted stocks into the sector table, enforcing its constraints."""
    return _init_sector_table(spark, data_dir, store).insert(
        read_table(spark, data_dir, "sector_submissions")
    )


def run_sector_table_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert submitted stocks into the sector table, preserving existing surrogate keys."""
    return _init_sector_table(spark, data_dir, store).upsert(
        read_table(spark, data_dir, "sector_submissions")
    )
