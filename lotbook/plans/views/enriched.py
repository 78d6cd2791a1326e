"""The enriched trades view, which is the base for the other standard views."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.functions.trades import METRIC_SQL
from lotbook.schema import DECIMAL, LEGS
from lotbook.sources.datasets import read_trades

_PROFIT_SQL = " + ".join(f"partial_profit_{leg}" for leg in LEGS)

# The view uses two projections: per-trade metrics first, then the output columns, some of which depend on them.
DERIVED_COLUMN_EXPRS = tuple(f"{sql} AS {name}" for name, sql in METRIC_SQL.items())
COLUMNS = (
    "trade_id",
    "account_id",
    "ticker",
    "position_open",
    "share_amount",
    "purchase_price_total",
    "entry_date",
    "entry_price",
    "initial_stop_loss",
    "stop_loss_distance",
    "adr_percent",
    "sl_dist_adr_ratio",
    "market_cap",
    "cap_group",
    "portfolio_risk",
    *(
        column
        for leg in LEGS
        for column in (
            f"coalesce(sell_shares_price_{leg}, CAST(0 AS {DECIMAL.simpleString()})) AS sell_shares_price_{leg}",
            f"coalesce(sell_shares_amount_{leg}, 0) AS sell_shares_amount_{leg}",
            f"sell_shares_date_{leg}",
            f"partial_profit_{leg}",
        )
    ),
    "money_at_risk",
    f"try_divide({_PROFIT_SQL}, money_at_risk) AS risk_reward_ratio",
    f"{_PROFIT_SQL} AS profit_total",
    "trello_trade_review",
    "setup_rating",
    "setup_chart",
    "sell_datetime",
)


def enriched_trades(trades: DataFrame) -> DataFrame:
    """Enrich each trade with its status, cost, stop distance, market cap group, profits and risk-reward ratio.

    Null sell prices and amounts are output as 0 and contribute no profit. This is a projection and needs no shuffle.
    """
    return trades.selectExpr("*", *DERIVED_COLUMN_EXPRS).selectExpr(*COLUMNS)


def run_enriched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with its cost, risk, market cap group and profit."""
    return enriched_trades(read_trades(spark, data_dir))
