"""Win rates across all accounts, computed from the enriched trades.

A trade is a win if its profit is positive. Rows with a null trade ID are not counted. Trades are aggregated
by day before window functions run, so window size is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    asc_nulls_last,
    avg,
    bitwise_not,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc_nulls_first,
    element_at,
    flatten,
    isnull,
    least,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from lotbook.functions.dates import weekday_name, weekday_number
from lotbook.functions.rates import MOVING_AVERAGE_ROWS, percent, round_mean, win_rate
from lotbook.functions.trades import EXIT_DATE_COLUMN
from lotbook.operators.ordered import OrderedGroups
from lotbook.plans.views.enriched import run_enriched_trades


def _filter_closed(enriched: DataFrame) -> DataFrame:
    return enriched.where(~col("position_open"))


def _trade_count_aggregates() -> list[Column]:
    return [
        count(when(col("profit_total") > 0, col("trade_id"))).alias("trades_won"),
        count("trade_id").alias("trades_total"),
    ]


def _exit_date_window():
    return Window.orderBy(asc_nulls_last(EXIT_DATE_COLUMN))


def _aggregate_cumulative_by_day(
    closed_trades: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute cumulative trade counts and the unrounded win rate per exit date. Null dates sort last."""
    cumulative_window = _exit_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        closed_trades.groupBy(EXIT_DATE_COLUMN)
        .agg(*_trade_count_aggregates(), *aggregates)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("trades_won", "trades_total")
            }
        )
        .withColumn("rate", percent("trades_won", "trades_total"))
    )


def _select_cumulative_view(
    df: DataFrame, moving_average: Column, row_number: Column
) -> DataFrame:
    return df.select(
        "trade_id",
        EXIT_DATE_COLUMN,
        "sell_datetime",
        "trades_won",
        "trades_total",
        round_mean(moving_average, 1).alias("win_rate_10_sma"),
        F.round("rate", 1).alias("win_rate_cumulative"),
        row_number.cast("bigint").alias("row_num_in_window"),
    )


def win_rate_cumulative(enriched: DataFrame) -> DataFrame:
    """Compute the cumulative win rate per exit date and its moving average over ten exit dates.

    Each row shows that date's last closed trade. Null close times sort last, and ties go to the lowest trade ID.
    """
    last_close = F.max(
        struct(
            isnull("sell_datetime").alias("time_unknown"),
            "sell_datetime",
            bitwise_not("trade_id").alias("id_descending"),
            "trade_id",
        )
    )
    daily_df = _aggregate_cumulative_by_day(
        _filter_closed(enriched), last_close.alias("last")
    ).select("*", "last.*")
    moving_average = avg("rate").over(
        _exit_date_window().rowsBetween(1 - MOVING_AVERAGE_ROWS, Window.currentRow)
    )
    return _select_cumulative_view(daily_df, moving_average, lit(1))


def win_rate_per_trade(enriched: DataFrame) -> DataFrame:
    """Return each closed trade with the cumulative win rate and its ten-trade moving average.

    Trades with the same exit date share a rate. Each moving average can therefore be derived from the trade's row
    number within that date and the rates of the nine trades before that date, avoiding a window over all trades.
    """
    closed_trades = _filter_closed(enriched).select(
        "trade_id", EXIT_DATE_COLUMN, "sell_datetime", "profit_total"
    )
    ordered_groups = OrderedGroups.sort(
        closed_trades,
        [EXIT_DATE_COLUMN],
        [desc_nulls_first("sell_datetime"), asc_nulls_last("trade_id")],
    )
    numbered_df = ordered_groups.running_sums(number=lit(1)).to_frame()

    lookback = MOVING_AVERAGE_ROWS - 1
    trailing_rates = array_repeat("rate", least(col("rows"), lit(lookback)).cast("int"))
    earlier_rates = reverse(
        flatten(
            collect_list(trailing_rates).over(
                _exit_date_window().rowsBetween(-lookback, -1)
            )
        )
    )

    def moving_average(row_number: Column) -> Column:
        lookback_rates = F.slice("earlier_rates", 1, MOVING_AVERAGE_ROWS - row_number)
        rates = array_compact(concat(array_repeat("rate", row_number), lookback_rates))
        return try_divide(
            aggregate(rates, lit(0.0), lambda total, rate: total + rate), size(rates)
        )

    daily_df = (
        _aggregate_cumulative_by_day(
            ordered_groups.to_frame(), count("*").alias("rows")
        )
        .withColumn("earlier_rates", earlier_rates)
        .withColumn(
            "averages",
            transform(sequence(lit(1), lit(MOVING_AVERAGE_ROWS)), moving_average),
        )
        .select(
            col(EXIT_DATE_COLUMN).alias("day"),
            "trades_won",
            "trades_total",
            "rate",
            "averages",
        )
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of trades.
    joined_df = numbered_df.join(
        broadcast(daily_df), col(EXIT_DATE_COLUMN).eqNullSafe(col("day"))
    )
    average_index = least(col("number"), lit(MOVING_AVERAGE_ROWS)).cast("int")
    return _select_cumulative_view(
        joined_df, element_at("averages", average_index), col("number")
    )


def _aggregate_by_weekday(enriched: DataFrame, *aggregates: Column) -> DataFrame:
    return enriched.groupBy(weekday_number("entry_date").alias("day_of_week_num")).agg(
        *_trade_count_aggregates(), *aggregates
    )


def _select_weekday_view(weekday_counts: DataFrame) -> DataFrame:
    return weekday_counts.select(
        "trades_won",
        "trades_total",
        win_rate("trades_won", "trades_total").alias("win_rate_by_entry_day"),
        "day_of_week_num",
        weekday_name(col("day_of_week_num")).alias("day_of_week"),
    )


def win_rate_by_entry_weekday(enriched: DataFrame) -> DataFrame:
    """Compute the win rate by entry weekday, preserving the legacy dashboard behavior.

    Open trades are included, and a weekday is omitted if the trade with its lowest ID is still open. See
    ``win_rate_by_entry_weekday_closed`` for the standard definition.
    """
    is_closed = ~col("position_open")
    first_is_closed = bool_or(is_closed) & F.min(
        when(is_closed, col("trade_id"))
    ).eqNullSafe(F.min("trade_id"))
    return _select_weekday_view(
        _aggregate_by_weekday(enriched, first_is_closed.alias("shown")).where("shown")
    )


def win_rate_by_entry_weekday_closed(enriched: DataFrame) -> DataFrame:
    """Compute the win rate of closed trades by entry weekday."""
    return _select_weekday_view(_aggregate_by_weekday(_filter_closed(enriched)))


def run_win_rate_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative win rate and its moving average by exit date."""
    return win_rate_cumulative(run_enriched_trades(spark, data_dir))


def run_win_rate_per_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative win rate for each closed trade."""
    return win_rate_per_trade(run_enriched_trades(spark, data_dir))


def run_win_rate_by_entry_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate by entry weekday as shown on dashboards, including open trades."""
    return win_rate_by_entry_weekday(run_enriched_trades(spark, data_dir))


def run_win_rate_by_entry_weekday_closed(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the win rate by entry weekday for closed trades only."""
    return win_rate_by_entry_weekday_closed(run_enriched_trades(spark, data_dir))
