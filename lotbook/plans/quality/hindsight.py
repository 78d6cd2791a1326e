"""Detect edits that change a trade's entry fields after the trade has closed.

Most are legitimate corrections. However, retroactively changing a stop loss or rating inflates the
risk-reward ratio and causes target leakage in any model trained on the trade log.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from lotbook.functions.edits import EDIT_ORDER, changed_columns, has_trade_id, is_delete
from lotbook.functions.trades import is_closed, money_at_risk, profit
from lotbook.operators.joins import join_lookup
from lotbook.operators.ordered import OrderedGroups
from lotbook.sources.datasets import read_table, read_trades

# Columns whose values are set at trade entry, in sheet order.
ENTRY_COLUMNS = (
    "ticker",
    "share_amount",
    "entry_date",
    "entry_price",
    "initial_stop_loss",
    "portfolio_risk",
    "setup_rating",
)


def _trade_state_struct() -> Column:
    return struct(
        *ENTRY_COLUMNS,
        is_closed().alias("closed"),
        profit().alias("profit"),
        money_at_risk().alias("risk")
    )


def hindsight_edits(trades: DataFrame, edits: DataFrame) -> DataFrame:
    """Return edits to the entry fields of already closed trades, with the resulting change in profit and risk.

    A trade's first edit is compared with the stored trade log, unless the log has conflicting rows for its id.
    """
    edits = edits.where(has_trade_id())
    stored_states = (
        join_lookup(
            trades, edits.select("trade_id").distinct(), ["trade_id"], "left_semi"
        )
        .select("trade_id", _trade_state_struct().alias("state"))
        .groupBy("trade_id")
        .agg(F.min("state").alias("state"), F.max("state").alias("other_state"))
        .where(col("state") == col("other_state"))
        .drop("other_state")
    )
    edit_states = edits.select(
        "trade_id",
        "account_id",
        *EDIT_ORDER,
        when(~is_delete(), _trade_state_struct()).alias("state")
    )
    # Stored states have a null timestamp, so they sort before the edits of the same trade.
    states = edit_states.distinct().unionByName(stored_states, allowMissingColumns=True)
    return (
        OrderedGroups.sort(states, ["trade_id"], EDIT_ORDER)
        .previous(earlier=col("state"))
        .to_frame()
        .where(col("earlier.closed") & isnotnull("state"))
        .select(
            "edit_id",
            "trade_id",
            "account_id",
            "edited_at",
            changed_columns("earlier", "state", ENTRY_COLUMNS).alias("changed_columns"),
            expr("state.profit - earlier.profit").alias("profit_change"),
            expr("state.risk - earlier.risk").alias("risk_change"),
        )
        .where(col("changed_columns") != "")
    )


def run_hindsight_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List edits that changed a trade's entry, stop loss or rating after it closed."""
    return hindsight_edits(
        read_trades(spark, data_dir), read_table(spark, data_dir, "trade_edits")
    )
