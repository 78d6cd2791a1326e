"""The sheet layout and the schemas of the input tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A trade is one purchase and up to three sales. Legs 1 and 2 are partial sales; leg 3 is the exit.
LEGS = (1, 2, 3)

ID = LongType()
SHARES = IntegerType()
DECIMAL = DecimalType(8, 4)
DAY = DateType()
TIME = TimestampNTZType()
TEXT = StringType()

# The 35 cells of a sheet row in column order. Cells named _n are the sheet owner's helper cells.
SHEET_CELLS = tuple("""
    trade_id _2 ticker share_amount _5 entry_date entry_price initial_stop_loss _9 adr_percent _11
    market_cap _13 portfolio_risk
    sell_shares_price_1 sell_shares_amount_1 _17 sell_shares_date_1
    sell_shares_price_2 sell_shares_amount_2 _21 sell_shares_date_2
    sell_shares_price_3 sell_shares_amount_3 _25 sell_shares_date_3
    _27 _28 _29 _30 trello_trade_review setup_rating setup_chart _34 sell_datetime
    """.split())
HELPER_CELLS = tuple(name for name in SHEET_CELLS if name.startswith("_"))
DATA_CELLS = tuple(name for name in SHEET_CELLS if name not in HELPER_CELLS)

# Maximum number of records in the fetched sheet range.
MAX_RECORDS_PER_PULL = 9998


def _build_schema(**column_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRADES = _build_schema(
    trade_id=ID,
    account_id=ID,
    ticker=TEXT,
    share_amount=SHARES,
    entry_date=DAY,
    entry_price=DECIMAL,
    initial_stop_loss=DECIMAL,
    adr_percent=DECIMAL,
    market_cap=DECIMAL,
    portfolio_risk=DECIMAL,
    **{
        f"sell_shares_{field}_{leg}": data_type
        for leg in LEGS
        for field, data_type in (("price", DECIMAL), ("amount", SHARES), ("date", DAY))
    },
    trello_trade_review=TEXT,
    setup_rating=TEXT,
    setup_chart=TEXT,
    sell_datetime=TIME,
)
TRADE_COLUMNS = tuple(TRADES.names)
NUMERIC_CELLS = tuple(name for name in DATA_CELLS if TRADES[name].dataType != TEXT)

SHEET_ROWS = _build_schema(
    sheet_id=ID, row_no=IntegerType(), account_id=ID, **dict.fromkeys(SHEET_CELLS, TEXT)
)
SHEET_PULLS = _build_schema(
    pull_id=ID, sheet_id=ID, account_id=ID, fetched_at=TIME, body=TEXT
)
TRADE_EDITS = StructType(
    _build_schema(edit_id=ID, edited_at=TIME, received_at=TIME, edit_kind=TEXT).fields
    + TRADES.fields
)
STOCK_SECTORS = _build_schema(stock_id=ID, ticker=TEXT, sector=TEXT, industry=TEXT)
SECTOR_SUBMISSIONS = _build_schema(
    submission_id=ID, submitted_at=TIME, ticker=TEXT, sector=TEXT, industry=TEXT
)
STOCK_QUOTES = _build_schema(
    quote_id=ID,
    ticker=TEXT,
    quote_date=DAY,
    low_price=DECIMAL,
    high_price=DECIMAL,
    close_price=DECIMAL,
)

TABLES = {
    "trades": TRADES,
    "sheet_rows": SHEET_ROWS,
    "sheet_pulls": SHEET_PULLS,
    "trade_edits": TRADE_EDITS,
    "stock_sectors": STOCK_SECTORS,
    "sector_submissions": SECTOR_SUBMISSIONS,
    "stock_quotes": STOCK_QUOTES,
}


def extend(schema: StructType, **column_types) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType(schema.fields + _build_schema(**column_types).fields)
