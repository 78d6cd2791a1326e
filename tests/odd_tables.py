"""Generate small synthetic test tables with ties, nulls, extreme values, duplicates and hot keys."""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

from lotbook import schema
from tests.support import OPEN_TRADE_SENTINEL, make_arrow_table, write_part

FILES_PER_TABLE = 3

LISTED_TICKERS = ["AAA", "AAB", "ABB", "BBB", "CCC", "DDDD", "ÉÉ", "ee", "Z📈"]
TICKERS = [
    *LISTED_TICKERS,
    "aaa",
    " Aab ",
    "$AAA",
    "AAA\xa0",
    "AA",
    "CCD",
    "éÉ",
    "ÉX",
    "ß",
    "Z",
    "",
    " ",
    None,
    "free text " * 9,
]
NOTES = [
    "",
    None,
    "a;b",
    'say "hi"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "#1",
    "📈 上昇",
    "x" * 40_000,
]
NUMBER_CELLS = [
    *(
        "",
        " ",
        None,
        "0",
        "0.0",
        "-1",
        "1.0E2",
        "12.34565",
        "-12.34565",
        "9999.99995",
        "10000",
        ".5",
        "5.",
        "+7",
    ),
    *(
        "\t8\n",
        "12,50",
        "$12.50",
        "#N/A",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "١٢",
        "1e",
        "--1",
        "2147483648",
    ),
    *(
        "9223372036854775808",
        "20211108",
        "-693594",
        "2958465.5",
        "44269.104166666664",
        "2021-11-08",
    ),
]


def _choose_value_or_edge_case(
    rng: random.Random, typical_value, edge_cases: list, edge_case_rate: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else typical_value


def _generate_price(rng: random.Random, base_price: Decimal):
    typical_price = (
        base_price
        + Decimal(rng.choice([-100, -50, -25, -5, 0, 0, 5, 25, 50, 125, 300])) / 100
    )
    return _choose_value_or_edge_case(
        rng, typical_price, [None, 0, -1, "9999.9999", "0.0001", base_price * 10], 0.1
    )


def generate_edge_case_trade(rng: random.Random) -> dict:
    entry_date = dt.date(2021, 9, 20) + dt.timedelta(
        rng.choice([rng.randrange(140), rng.randrange(45, 52)])
    )
    exit_date = entry_date + dt.timedelta(rng.choice([0, 0, 1, 1, 2, 3, 7, 30, 45, -2]))
    closed_at = dt.datetime.combine(
        exit_date, dt.time(rng.choice([9, 16]), 30, 0, rng.choice([0, 0, 120_000, 1]))
    )
    price = Decimal(rng.choice(["10", "10.05", "10.1002", "10.16", "9.9999", "20"]))
    blank_dates = [None, dt.date(1899, 12, 30)]
    # 02:30 on 2021-03-14 does not exist in the tests' time zone (DST gap).
    edge_case_close_times = [
        OPEN_TRADE_SENTINEL,
        OPEN_TRADE_SENTINEL,
        OPEN_TRADE_SENTINEL,
        None,
        dt.datetime(1899, 12, 30, 9),
        dt.datetime(2021, 3, 14, 2, 30),
        dt.datetime(1970, 1, 2),
    ]
    trade = {
        "trade_id": _choose_value_or_edge_case(
            rng, rng.randrange(1, 900), [None, 7, 7, -(2**63), 2**63 - 1]
        ),
        "account_id": rng.choice([1, 1, 1, 2, 3, 4, rng.randrange(5, 30)]),
        "ticker": rng.choice(["AAA", rng.choice(LISTED_TICKERS), rng.choice(TICKERS)]),
        "share_amount": _choose_value_or_edge_case(
            rng, rng.choice([10, 10, 30]), [None, 0, -10, 2**31 - 1]
        ),
        "entry_date": _choose_value_or_edge_case(rng, entry_date, blank_dates, 0.08),
        "entry_price": _choose_value_or_edge_case(
            rng, price, [None, 0, -1, "100.5", "1.005"], 0.08
        ),
        "initial_stop_loss": _choose_value_or_edge_case(
            rng, price - Decimal(rng.choice(["0.25", "0.5", "2"])), [None, 0, price, 21]
        ),
        "adr_percent": _choose_value_or_edge_case(
            rng, rng.choice(["0.05", "0.0333", "0.08"]), [None, 0, 5, "-0.01"]
        ),
        "market_cap": _choose_value_or_edge_case(
            rng,
            rng.randrange(1, 3_000_000) / 10_000,
            [None, 0, "0.2999", "0.3", 2, 10, 200],
            0.3,
        ),
        "portfolio_risk": rng.choice([None, "0.005", "0.01", "0.0025"]),
        "trello_trade_review": rng.choice(
            ["yes", "yes", "no", "", None, "Yes", " yes ", "yes\t"]
        ),
        "setup_rating": rng.choice([*"1234555", " 3", "4+", "", None, "33", "6"]),
        "setup_chart": _choose_value_or_edge_case(rng, "chart", NOTES),
        "sell_datetime": _choose_value_or_edge_case(
            rng, closed_at, edge_case_close_times, 0.3
        ),
    }
    for leg in schema.LEGS:
        if leg == 3 or rng.random() < 0.4:
            trade[f"sell_shares_price_{leg}"] = _generate_price(rng, price)
            trade[f"sell_shares_amount_{leg}"] = _choose_value_or_edge_case(
                rng, rng.choice([10, 5, 2]), [None, 0, -3, 2**31 - 1], 0.1
            )
            trade[f"sell_shares_date_{leg}"] = _choose_value_or_edge_case(
                rng, exit_date - dt.timedelta(3 - leg), blank_dates, 0.1
            )
    return trade


def _generate_cells(rng: random.Random) -> list:
    typical_values = {
        "trade_id": rng.randrange(12),
        "ticker": rng.choice(TICKERS),
        "setup_chart": rng.choice(NOTES),
    }
    edge_case_rate = rng.choice([0, 0, 0.03, 0.6])
    return [
        _choose_value_or_edge_case(
            rng,
            typical_values.get(name, 44508.75 if "date" in name else 12.5),
            NUMBER_CELLS,
            edge_case_rate,
        )
        for name in schema.SHEET_CELLS
    ]


def _generate_header(rng: random.Random) -> list:
    labels = [
        _choose_value_or_edge_case(
            rng, f"Label {i // 2}", [f" LABEL {i // 2} ", "", None, "É"], 0.1
        )
        for i in range(35)
    ]
    return _choose_value_or_edge_case(rng, labels, [["inserted", *labels[:-1]]], 0.3)


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    rows = []
    for sheet_id in range(1, 8):
        for row_no in range(sheet_id == 3, 80 if sheet_id == 2 else 15):
            cells = (
                _choose_value_or_edge_case(rng, _generate_cells(rng), [[""] * 5], 0.05)
                if row_no
                else _generate_header(rng)
            )
            cell_strings = (cell if cell is None else str(cell) for cell in cells)
            metadata = {
                "sheet_id": sheet_id,
                "row_no": row_no,
                "account_id": sheet_id % 3,
            }
            rows.append(metadata | dict(zip(schema.SHEET_CELLS, cell_strings)))
    return rows


def _generate_sheet_pulls(rng: random.Random) -> list[dict]:
    records = [
        (_generate_cells(rng) + [True, 1])[: rng.choice([35, 35, 37, 20, 0])]
        for _ in range(25)
    ]
    bad_responses = [
        None,
        "",
        "<html>",
        "[]",
        "{}",
        '{"error": {"code": 429}}',
        '{"error": null}',
        '{"values": []}',
    ]
    bad_responses += [
        '{"values": [["No."], 5]}',
        '{"values": [["No."]]}',
        '{"Values": [["No."], [1]]}',
        '{"values": [["No."], [1',
    ]
    return [
        {
            "pull_id": pull_id,
            "sheet_id": rng.choice([1, 1, 2, 3, 4, rng.randrange(5, 15)]),
            "account_id": rng.randrange(3),
            "fetched_at": dt.datetime(rng.choice([2021, 2022]), rng.randrange(1, 5), 1),
            "body": _choose_value_or_edge_case(
                rng,
                json.dumps({"values": [["No."], *rng.choices(records, k=12)]}),
                bad_responses,
                0.4,
            ),
        }
        for pull_id in range(70)
    ]


def _generate_trade_edits(rng: random.Random, trades: list[dict]) -> list[dict]:
    edits, states = [], {}
    for edit_id in range(400):
        trade_id = rng.choice([7, rng.randrange(20), rng.choice(trades)["trade_id"]])
        states[trade_id] = _choose_value_or_edge_case(
            rng, generate_edge_case_trade(rng), [states.get(trade_id, trades[0])], 0.4
        )
        kind = rng.choice(["insert", "update", "update", "update", "delete", "DELETE"])
        edited_at = dt.datetime(2023, 3, 5, 2, 30) + dt.timedelta(
            days=rng.randrange(15), minutes=rng.choice([0, 0, 45])
        )
        delay = dt.timedelta(
            seconds=rng.choice([-1.5, 0, 2.9, 3600, 3600.000001, 900_000])
        )
        row = {"account_id": 1} if kind == "delete" else states[trade_id]
        metadata = {
            "edit_id": edit_id,
            "edited_at": edited_at,
            "received_at": edited_at + delay,
            "edit_kind": kind,
        }
        edits.append({**row, **metadata, "trade_id": trade_id})
    return edits


def _generate_sector_submissions(rng: random.Random) -> list[dict]:
    return [
        {
            "submission_id": submission_id,
            "submitted_at": dt.datetime(2021, 10, 1, rng.choice([0, 23]))
            + dt.timedelta(7 * rng.randrange(10)),
            "ticker": rng.choice(["AAA", rng.choice(TICKERS), rng.choice(TICKERS)]),
            "sector": rng.choice(["Mines", "Mines ", "mines", "Shops", "", " ", None]),
            "industry": rng.choice(["Tools", "Toys ", "Toys", "", None]),
        }
        for submission_id in range(150)
    ]


def _generate_stock_quotes(rng: random.Random) -> list[dict]:
    """Generate quotes with duplicate dates and long gaps, around the trade dates and the log's as-of date."""

    def generate_quote(quote_id: int) -> dict:
        start_date, n_days = rng.choice(
            [(dt.date(2021, 9, 25), 170)] * 9 + [(dt.date(2022, 12, 10), 30)]
        )
        close = Decimal(
            rng.choice(["8", "9", "9.5", "9.75", "10", "10", "10.5", "11", "20"])
        )
        return {
            "quote_id": quote_id,
            "ticker": rng.choice(
                ["AAA", rng.choice(LISTED_TICKERS[:-2]), rng.choice(TICKERS)]
            ),
            "quote_date": _choose_value_or_edge_case(
                rng,
                start_date + dt.timedelta(rng.randrange(n_days)),
                [None, dt.date(1899, 12, 30)],
                0.04,
            ),
            "low_price": _choose_value_or_edge_case(
                rng,
                close - Decimal(rng.choice(["0", "0.25"])),
                [None, 0, close + 1],
                0.08,
            ),
            "high_price": _choose_value_or_edge_case(
                rng, close + Decimal(rng.choice(["0", "0.5"])), [None, close - 1], 0.05
            ),
            "close_price": _choose_value_or_edge_case(
                rng, close, [None, 0, close * 10], 0.05
            ),
        }

    return list(map(generate_quote, rng.sample(range(800), 800)))


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate each table's rows in random order. Tables without a unique ID get duplicates, heavily skewed to one row."""
    rng = random.Random(seed)
    trades = [generate_edge_case_trade(rng) for _ in range(600)]
    tables = {
        "trades": trades,
        "sheet_rows": _generate_sheet_rows(rng),
        "sheet_pulls": _generate_sheet_pulls(rng),
        "trade_edits": _generate_trade_edits(rng, trades),
        "sector_submissions": _generate_sector_submissions(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
            len(rows) // 3
        )
        rng.shuffle(rows)
    sectors = ["Mines", "Shops", "Énergie", "unknown"]
    tables["stock_sectors"] = [
        {
            "stock_id": 3 * i,
            "ticker": ticker,
            "sector": sectors[i % 4],
            "industry": ["Tools", "Toys", "Tea"][i % 3],
        }
        for i, ticker in enumerate(LISTED_TICKERS)
    ]
    tables["stock_quotes"] = _generate_stock_quotes(rng)
    return tables


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    for name, rows in generate_edge_case_rows(seed).items():
        for part in range(FILES_PER_TABLE):
            write_part(
                data_dir,
                name,
                make_arrow_table(rows[part::FILES_PER_TABLE], schema.TABLES[name]),
            )


def write_empty_tables(data_dir: Path) -> None:
    for name, table_schema in schema.TABLES.items():
        write_part(data_dir, name, make_arrow_table([], table_schema))
