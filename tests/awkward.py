"""A small, deliberately corrupted synthetic dataset for the tests.

It is far dirtier than real data: infinities, zero and negative prices, hedged lots, ties of every kind, negative
IDs, non-BMP Unicode text, and a history that crosses a year boundary and extends past the report week.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import QUANTITY, TICKER, day, make_timestamp, write_tables

LISTED_TICKERS = [
    "AAAA3",
    "BBBB4",
    "CCCC11",
    "DDDD34",
    "ITSA4",
    "EEEE3",
    "FFFF3",
    "GGGG3",
    "",
    "X.SA",
    "\uff21",
    "\U0001d400",
]
TICKERS = [
    *LISTED_TICKERS,
    "TWIN3",
    "FLAT3",
    "ONCE3",
    "GONE3",
    " aaaa3",
    "BBBB\u00a04",
    "OLD1",
    "^BVSP",
    "straße",
    None,
]
ASSET_TYPES = ["Acoes", "Acoes", "FII", "BDR", "ETF", "A&B <c>", "Ações"]
ADDRESSES = [
    "an@example.com",
    " AN@example.com ",
    "b@example.com\n",
    "É@example.com",
    "é@example.com",
    "",
    " ",
    None,
]
QUANTITY_TEXTS = [
    "10",
    "10",
    "10",
    " 25 ",
    "0.1",
    "-10",
    "0",
    "12,00",
    "NaN",
    "-",
    "1e3",
    "7\n",
    "\t7",
    None,
]
PANEL_BODIES = [
    "F,Open,Close,Dividends\r\nS,AAAA3.SA,AAAA3.SA,AAAA3.SA\r\n\r\n2023-11-06,10,11,0.5\r\n2023-11-13,0,9,0\r\n",
    "F,Close,Open,Close,Volume\nS,BBBB4.SA,BBBB4.SA,ITSA4.SA,X.SA.SA\n2023-11-06,1e1,8,3,4\n2023-11-13,NaN,8,,inf",
    "F,Open,Close\nS,.SA,.SA\n2023-11-07,-2.5,1d",
    "F,Open,Open\nS,AAAA3.SA,AAAA3.SA\n2023-11-06,1,2",
    "F,Open\nS,AAAA3.SA\n2023-11-06,1\n2023-11-06,2",
    "F,Open\nS,AAAA3.SA\n2023-02-30,1",
    "F,Open\nS,AAAA3.SA\n2023-11-6,1",
    "F,Open,Close\nS,AAAA3.SA,AAAA3.SA\n2023-11-06,1",
    "F,Open\nS,AAAA3.SA\n",
    "F\nS\n2023-11-06",
    "Too many requests",
    "",
    None,
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write every input table except the workbooks and return the data directory."""
    rng = random.Random(seed)
    portfolio_ids = range(-3, 45)
    return write_tables(
        data_dir,
        positions=_random_positions(rng, portfolio_ids),
        daily_quotes=_with_duplicates(rng, _random_quotes(rng)),
        quote_feed=_with_duplicates(rng, _random_messages(rng)),
        sheet_rows=_with_duplicates(rng, _random_sheet_rows(rng, range(35, 50))),
        price_panels=[
            (panel_id, rng.choice(portfolio_ids), make_timestamp(-200), body)
            for panel_id, body in enumerate(PANEL_BODIES * 3)
        ],
        recipients=[
            (
                portfolio_id,
                rng.choice([*ADDRESSES, *[f"p{portfolio_id}@example.com"] * 8]),
                rng.choice([None, day(-7)]),
            )
            for portfolio_id in range(0, 48)
        ],
        report_runs=_with_duplicates(
            rng, [_random_run(rng, run_id) for run_id in range(150)]
        ),
        ticker_changes=[_random_notice(rng) for _ in range(60)],
    )


def _random_run(rng: random.Random, run_id: int) -> tuple:
    portfolio_id = rng.randrange(-4, 8)
    return (
        run_id,
        portfolio_id,
        make_timestamp(rng.randrange(-4, 12), rng.choice([0, 12])),
        rng.choice(ADDRESSES),
    )


def _random_notice(rng: random.Random) -> tuple:
    successors = [None, *(f"OLD{i}" for i in range(33))]
    return f"OLD{rng.randrange(30)}", rng.choice(successors), day(-rng.randrange(3))


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return (
        rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -value])
        if rng.random() < 0.08
        else value
    )


def _random_quote(
    rng: random.Random, symbol: str | None, trade_date, price: float
) -> dict:
    values = {
        "open": round(price * rng.uniform(0.98, 1.02), 2),
        "high": round(price * 1.015, 2),
        "low": round(price * 0.985, 2),
        "close": price,
        "adj_close": price * rng.choice([1.0] * 30 + [0.9995, 10.0]),
        "dividends": rng.choice([0.0] * 12 + [0.25, 0.00005, 500.0]),
    }
    corrupted_values = {
        name: _maybe_corrupt(rng, value) for name, value in values.items()
    }
    return {
        "symbol": symbol,
        "trade_date": trade_date,
        "volume": rng.choice([None, 0, 900]),
        **corrupted_values,
    }


def _random_quotes(rng: random.Random) -> list[dict]:
    rows = []
    for symbol in [
        "^BVSP",
        "^DJI",
        "aaaa3.sa",
        *(ticker + ".SA" for ticker in LISTED_TICKERS),
        "GONE3.SA",
    ]:
        price = rng.uniform(5, 90)
        for trade_date in map(
            day, range(-190 + rng.randrange(20), -60 if symbol == "GONE3.SA" else 10)
        ):
            price = round(price * rng.uniform(0.97, 1.03), 2)
            if rng.random() < (0.85 if trade_date.weekday() < 5 else 0.1):
                rows.append(_random_quote(rng, symbol, trade_date, price))
    rows += [
        {**row, "symbol": "TWIN3.SA"} for row in rows if row["symbol"] == "AAAA3.SA"
    ]
    flat_prices = {"open": 8.0, "close": 8.0, "adj_close": 7.3}
    rows += [
        {"symbol": "FLAT3.SA", "trade_date": day(offset), **flat_prices}
        for offset in range(-120, 5)
    ]
    return [*rows, {"symbol": "ONCE3.SA", "trade_date": day(2), **flat_prices}]


def _random_messages(rng: random.Random) -> list[dict]:
    symbols = [None, "^DJI", "NEW3.SA", *(ticker + ".SA" for ticker in LISTED_TICKERS)]
    rows = []
    for message_id in rng.sample(range(-500, 500), 500):
        received_at = make_timestamp(rng.randrange(-7, 16), rng.choice([0, 12, 23.99]))
        trade_date = received_at.date() - timedelta(
            rng.choice([-1, 0, 0, 0, 1, 1, 2, 4, 8, 30])
        )
        symbol = rng.choice(symbols)
        trade_date = rng.choice([trade_date] * 20 + [None])
        payload = _random_quote(rng, symbol, trade_date, rng.randrange(9, 12))
        rows.append({"message_id": message_id, "received_at": received_at, **payload})
    return rows


def _random_positions(rng: random.Random, portfolio_ids: range) -> list[tuple]:
    quantities = [
        1.0,
        8.0,
        100.0,
        100.0,
        250.0,
        0.0625,
        -4.0,
        0.0,
        -0.0,
        None,
        math.nan,
        math.inf,
    ]
    rows = [
        (
            portfolio_id,
            rng.choice(LISTED_TICKERS * 2 + TICKERS),
            rng.choice(ASSET_TYPES),
            rng.choice(quantities),
            rng.choice(["North", "South", "", None]),
            rng.choice(
                [
                    None,
                    f"own-{portfolio_id}",
                    f"own-{portfolio_id}",
                    f"joint-{rng.randrange(150)}",
                ]
            ),
        )
        for portfolio_id in portfolio_ids
        for _ in range(rng.choice([1, 2, 6, 25, 40, 40]))
    ]
    copied_rows = [
        (100 * copy_no + row[0], *row[1:])
        for copy_no in (1, 2)
        for row in rows
        if 0 <= row[0] < 4
    ]
    hedged_rows = [
        (46, "AAAA3", "Acoes", 64.0),
        (46, "AAAA3", "FII", -64.0),
        (47, None, "Outros", 1.0),
    ]
    signed_zero_rows = [(50, "ONCE3", "FII", 0.0), (51, "ONCE3", "FII", -0.0)]
    null_vs_nan_rows = [(52, "FLAT3", "FII", None), (53, "FLAT3", "FII", math.nan)]
    return rows + copied_rows + hedged_rows + signed_zero_rows + null_vs_nan_rows


def _random_sheet_rows(rng: random.Random, portfolio_ids: range) -> list[tuple]:
    rows = []
    for portfolio_id in portfolio_ids:
        for offset in rng.sample(
            [-200, -91, -70, -69, -35, -7, 0, 4, 6], rng.randrange(1, 8)
        ):
            for sheet in rng.sample(sorted(set(ASSET_TYPES)), 2):
                for row_no in rng.sample(range(2, 9), rng.randrange(1, 4)):
                    cells = {
                        TICKER: rng.choice(
                            ["AAAA3", "AAAA3", "BBBB4", "GONE3", "", "nope", None]
                        ),
                        QUANTITY: rng.choice(QUANTITY_TEXTS),
                        "Conta": "1-9",
                        "Tipo": "\U0001d400N",
                        "quantidade": None,
                    }
                    sampled_cells = {
                        header: text
                        for header, text in cells.items()
                        if rng.random() < 0.85
                    }
                    rows.append(
                        (
                            "made-up.xlsx",
                            sheet,
                            row_no,
                            sampled_cells,
                            portfolio_id,
                            day(offset),
                        )
                    )
    return [*rows, ("made-up.xlsx", "Empty", 2, {}, portfolio_ids[0], day(-50))]
