"""Check that duplicate tickers in the sector table do not cause join fan-out."""

import pytest

from lotbook import schema
from lotbook.plans.sectors.concentration import tickers_traded_together
from lotbook.plans.sectors.lookup import trades_with_sector
from tests.support import make_dataframe, collect_tuples


@pytest.fixture
def sectors(spark):
    stocks = [(2, "A", "Shops"), (1, "A", "Mines"), (3, "B", "Shops")]
    return make_dataframe(
        spark,
        [dict(zip(schema.STOCK_SECTORS.names, stock)) for stock in stocks],
        schema.STOCK_SECTORS,
    )


@pytest.fixture
def trades(spark):
    return make_dataframe(
        spark,
        [
            {"account_id": 1, "ticker": ticker, "entry_date": "2021-11-08"}
            for ticker in "aB"
        ],
    )


def test_sector_lookup_deduplicates_by_lowest_stock_id(trades, sectors):
    actual_df = trades_with_sector(trades, sectors).select("symbol", "sector")
    assert sorted(collect_tuples(actual_df)) == [("A", "Mines"), ("B", "Shops")]


def test_stock_is_not_paired_with_itself(trades, sectors):
    assert collect_tuples(tickers_traded_together(trades, sectors, min_baskets=1)) == [
        ("A", "B", 1, 1, 1, 1)
    ]
