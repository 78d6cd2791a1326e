"""Monitor the edit feed for stop-loss breaches, overdue reviews and feed health."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, lit, timestamp_add, when
from pyspark.sql.types import StructType

from lotbook.functions.dates import hour_start
from lotbook.functions.edits import has_trade_id, is_delete
from lotbook.functions.trades import (
    REVIEW_COLUMN,
    REVIEWED_VALUE,
    is_closed,
    legs,
    symbol,
)
from lotbook.operators.joins import join_dimension
from lotbook.plans.sectors.lookup import build_sector_lookup
from lotbook.session import staging, get_unique_work_path
from lotbook.sources.datasets import read_sectors, stream_table
from lotbook.sources.versioned import VersionedTable
from lotbook.streaming.base import StreamJob

_BREACH_COLUMNS = (
    "trade_id",
    "account_id",
    "symbol",
    "leg",
    "sell_price",
    "initial_stop_loss",
)
_ALERTS_SCHEMA = """
    trade_id bigint, account_id bigint, symbol string, leg int, sell_price decimal(8,4),
    initial_stop_loss decimal(8,4), sector string
"""
_REVIEWS_SCHEMA = (
    "trade_id bigint, closed_at timestamp_ntz, reviewed_at timestamp_ntz, status string"
)
_EARLY_REVIEWS_SCHEMA = "trade_id bigint, edited_at timestamp_ntz"
_HOURLY_METRICS_SCHEMA = """
    hour_start timestamp_ntz, deliveries bigint, edits bigint, deletes bigint, late_edits bigint,
    max_delay_seconds bigint
"""

LATE_AFTER_SECONDS = 3600


class StopBreachAlerts(StreamJob):
    """Emit one alert, enriched with the stock's sector, per sale below the initial stop loss. Alerts are append-only."""

    def __init__(self, spark: SparkSession, path: str, sectors: DataFrame):
        super().__init__(spark, path)
        self.sectors = sectors
        self.alerts = VersionedTable(
            self.store, "alerts", StructType.fromDDL(_ALERTS_SCHEMA), _BREACH_COLUMNS
        )

    def apply(self, batch_df: DataFrame) -> None:
        sales = legs(batch_df.where(has_trade_id() & ~is_delete()))
        breaches = sales.where(
            "sell_amount > 0 AND sell_price < initial_stop_loss AND initial_stop_loss < entry_price"
        )
        with staging(self.spark) as stage:
            distinct_breaches = stage(
                breaches.withColumn("symbol", symbol())
                .select(*_BREACH_COLUMNS)
                .distinct()
            )
            new_breaches = distinct_breaches.subtract(
                self.alerts.read_keys(distinct_breaches).select(*_BREACH_COLUMNS)
            )
            self.alerts.append(
                join_dimension(
                    new_breaches, build_sector_lookup(self.sectors), ["symbol"]
                )
            )

    def read(self) -> DataFrame:
        return self.alerts.read()


class ReviewDeadlines(StreamJob):
    """Track each closed trade's review status (in_time, late, pending or overdue) as of the latest edit's event time."""

    def __init__(self, spark: SparkSession, path: str, days_allowed: int = 7):
        super().__init__(spark, path)
        self.days_allowed = days_allowed
        self.reviews = VersionedTable(
            self.store, "reviews", StructType.fromDDL(_REVIEWS_SCHEMA), ["trade_id"]
        )
        # A review of an open trade counts only if an earlier close event arrives late, which may happen at any time.
        self.early_marks = VersionedTable(
            self.store,
            "early_marks",
            StructType.fromDDL(_EARLY_REVIEWS_SCHEMA),
            ["trade_id"],
        )
        self.clock = VersionedTable(
            self.store, "clock", StructType.fromDDL("edited_at timestamp_ntz")
        )
        # Reviews that can become overdue as event time advances. This state is always bounded to the last few days.
        self.pending = VersionedTable(self.store, "pending", self.reviews.schema)

    def apply(self, batch_df: DataFrame) -> None:
        edits = batch_df.where(has_trade_id() & ~is_delete())
        is_reviewed = col(REVIEW_COLUMN) == REVIEWED_VALUE
        edited_at = col("edited_at")
        with staging(self.spark) as stage:
            new_early_reviews = stage(
                edits.where(is_reviewed & ~is_closed())
                .select("trade_id", edited_at)
                .distinct()
            )
            affected_trades = stage(
                edits.groupBy("trade_id").agg(
                    F.min(when(is_closed(), edited_at)).alias("closed_at"),
                    F.min(when(is_closed() & is_reviewed, edited_at)).alias(
                        "reviewed_at"
                    ),
                    F.max(edited_at).alias("edited_at"),
                )
            )
            max_event_time_df = (
                affected_trades.select(edited_at)
                .union(self.clock.read())
                .agg(F.max(edited_at).alias("edited_at"))
            )
            max_event_time = max_event_time_df.scalar()

            closed_trades = stage(
                _merge_earliest_timestamps(
                    affected_trades, self.reviews.read_keys(affected_trades)
                ).dropna(subset="closed_at")
            )
            early_reviews = join_dimension(
                self.early_marks.read_keys(closed_trades).union(new_early_reviews),
                closed_trades,
                ["trade_id"],
                "inner",
            )
            valid_reviews = early_reviews.where(
                edited_at >= col("closed_at")
            ).withColumn("reviewed_at", edited_at)
            pending = self.pending.read()
            past_deadline = pending.where(self._deadline() < max_event_time)
            updates = stage(
                _merge_earliest_timestamps(
                    closed_trades, valid_reviews, past_deadline
                ).withColumn("status", self._status(max_event_time))
            )

            self.early_marks.append(new_early_reviews)
            self.clock.replace(max_event_time_df)
            unchanged = pending.join(updates, "trade_id", "left_anti")
            self.pending.replace(unchanged.union(updates.where("status = 'pending'")))
            self.reviews.upsert(updates)

    def read(self) -> DataFrame:
        return self.reviews.read()

    def _deadline(self) -> Column:
        return timestamp_add("DAY", lit(self.days_allowed), "closed_at")

    def _status(self, max_event_time: Column) -> Column:
        return (
            when(col("reviewed_at") <= self._deadline(), "in_time")
            .when(isnotnull("reviewed_at"), "late")
            .when(max_event_time > self._deadline(), "overdue")
            .otherwise("pending")
        )


def _merge_earliest_timestamps(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return each trade's earliest close and review timestamps across all input DataFrames."""
    timestamp_columns = ("closed_at", "reviewed_at")
    combined_df = first_df.select("trade_id", *timestamp_columns)
    for other_df in other_dfs:
        combined_df = combined_df.union(other_df.select("trade_id", *timestamp_columns))
    return combined_df.groupBy("trade_id").agg(
        *(F.min(name).alias(name) for name in timestamp_columns)
    )


class EditLateness(StreamJob):
    """Track the feed's volume, duplicate deliveries and lateness per hour of event time."""

    is_idempotent = False

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.hours = VersionedTable(
            self.store,
            "hours",
            StructType.fromDDL(_HOURLY_METRICS_SCHEMA),
            ["hour_start"],
        )
        self.seen = VersionedTable(
            self.store, "seen_edits", StructType.fromDDL("edit_id bigint"), ["edit_id"]
        )

    def apply(self, batch_df: DataFrame) -> None:
        delay = (col("received_at") - col("edited_at")).cast("decimal(20,6)")
        derived_columns = (
            hour_start("edited_at").alias("hour_start"),
            is_delete().alias("is_delete"),
            delay.alias("delay"),
        )
        with staging(self.spark) as stage:
            delivery_counts = stage(
                batch_df.groupBy("edit_id", *derived_columns).agg(
                    count("*").alias("deliveries")
                )
            )
            new_edits = stage(
                delivery_counts.join(
                    self.seen.read_keys(delivery_counts), "edit_id", "left_anti"
                )
            )
            edit_metrics = new_edits.select(
                "hour_start",
                lit(1).alias("edits"),
                col("is_delete").cast("int").alias("deletes"),
                (col("delay") > LATE_AFTER_SECONDS).cast("int").alias("late_edits"),
                floor("delay").cast("bigint").alias("max_delay_seconds"),
            )
            metrics = delivery_counts.select("hour_start", "deliveries").unionByName(
                edit_metrics, allowMissingColumns=True
            )
            hourly_metrics = stage(_aggregate_by_hour(metrics))
            self.seen.append(new_edits)
            self.hours.upsert(
                _aggregate_by_hour(
                    hourly_metrics.unionByName(self.hours.read_keys(hourly_metrics))
                )
            )

    def read(self) -> DataFrame:
        return self.hours.read()


def _aggregate_by_hour(metrics: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("deliveries", "edits", "deletes", "late_edits")
    )
    return metrics.groupBy("hour_start").agg(
        *sums, F.max("max_delay_seconds").alias("max_delay_seconds")
    )


def run_stream_stop_breach_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit one alert for each sale below the initial stop loss."""
    job = StopBreachAlerts(
        spark,
        store or get_unique_work_path(spark, "stop-breaches"),
        read_sectors(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "trade_edits"))


def run_stream_review_deadlines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track the review status of closed trades and flag overdue reviews."""
    job = ReviewDeadlines(
        spark, store or get_unique_work_path(spark, "review-deadlines")
    )
    return job.catch_up(stream_table(spark, data_dir, "trade_edits"))


def run_stream_edit_lateness(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute hourly volume, duplicate and lateness metrics for the edit feed."""
    job = EditLateness(spark, store or get_unique_work_path(spark, "edit-lateness"))
    return job.catch_up(stream_table(spark, data_dir, "trade_edits"))
