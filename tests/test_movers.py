"""Tests for top gainer and loser rankings and their backtest."""

import random

import pytest

from lotwise.operators.holdings import merge_lots
from lotwise.operators.ranking import get_top_movers
from lotwise.operators.reports import movers_report, build_priced_holdings
from lotwise.operators.skew import find_hot_keys
from lotwise.plans.reports import movers_backtest
from tests.builders import day, make_week_quotes, write_tables
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("split", [False, True], ids=["one sort", "cut per side"])
@pytest.mark.parametrize("n", [1, 3, 20])
def test_top_movers_match_full_sort_with_ties_nulls_and_small_groups(spark, n, split):
    rng = random.Random(n)
    rows = [
        (size, f"T{i}", rng.choice([None, -1.0, 0.0, 2.5]))
        for size in range(15)
        for i in range(size)
    ]
    expected = []
    for size in range(15):
        by_return_desc = sorted(
            (row for row in rows if row[0] == size and row[2] is not None),
            key=lambda r: (-r[2], r[1]),
        )
        for side, ranked in (
            ("gainer", by_return_desc),
            ("loser", by_return_desc[::-1]),
        ):
            expected += [(*row, rank, side) for rank, row in enumerate(ranked[:n], 1)]
    holdings = spark.createDataFrame(
        rows, "owner INT, ticker STRING, return_pct DOUBLE"
    )
    assert collect_sorted_rows(
        get_top_movers(holdings, ["owner"], ["ticker"], n, split)
    ) == sorted(expected)


@pytest.fixture
def uneven_lots(spark):
    """Skewed lots: portfolio 0 holds 40,000 tickers, 1 holds 50 in 40,000 lots, 2 holds 10,000, others hold ten."""
    portfolio_expr = "CASE WHEN id < 80000 THEN id DIV 40000 WHEN id < 90000 THEN 2 ELSE id DIV 10 END AS portfolio_id"
    ticker_expr = "'T' || id % if(id DIV 40000 = 1, 50, 40000) AS ticker"
    return spark.range(120_000).selectExpr(
        portfolio_expr, ticker_expr, "'FII' AS asset_type", "1d AS quantity"
    )


def test_finds_hot_portfolios_without_shuffling_all_holdings(
    uneven_lots, monkeypatch, capsys
):
    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    original_collect = type(uneven_lots).collect
    holdings = merge_lots(uneven_lots, "asset_type")
    assert find_hot_keys(holdings, "portfolio_id") == [0]
    monkeypatch.setattr(type(uneven_lots), "collect", explain_and_collect)
    assert find_hot_keys(holdings, "portfolio_id", sample_by=["ticker"]) == [0]
    assert "xxhash64" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_movers_use_all_holdings_of_hot_and_normal_portfolios(spark, uneven_lots):
    bar_exprs = (
        "DATE '2024-06-24' AS week_start",
        "1d AS close",
        "0d AS dividends",
        "double(id * 7919 % 9973) AS return_pct",
    )
    holdings = build_priced_holdings(
        uneven_lots,
        spark.range(40_000).selectExpr("'T' || id || '.SA' AS symbol", *bar_exprs),
    )
    assert collect_sorted_rows(holdings.huge.select("portfolio_id").distinct()) == [
        (0,)
    ]

    expected = []
    for portfolio_id, tickers in (
        uneven_lots.toArrow().to_pandas().groupby("portfolio_id").ticker
    ):
        by_return_desc = sorted(
            set(tickers), key=lambda ticker: (-(int(ticker[1:]) * 7919 % 9973), ticker)
        )
        for side, ranked in (
            ("gainer", by_return_desc),
            ("loser", by_return_desc[::-1]),
        ):
            expected += [
                (portfolio_id, side, rank, ticker)
                for rank, ticker in enumerate(ranked[:3], 1)
            ]
    actual = (
        movers_report(holdings)
        .select("portfolio_id", "side", "rank", "ticker")
        .collect()
    )
    assert sorted(actual) == sorted(expected)


def run_backtest(spark, data_dir, lots, closes_by_week, **options):
    """Run the movers backtest on weekly bars that open at 100, omitting bars whose close is None."""
    quotes = [
        row
        for symbol, closes in closes_by_week.items()
        for week, close in enumerate(closes)
        if close is not None
        for row in make_week_quotes(symbol, 100, close, monday=day(7 * week))
    ]
    result = movers_backtest(
        spark, write_tables(data_dir, positions=lots, daily_quotes=quotes), **options
    )
    return collect_sorted_rows(result.drop("portfolio_id"))


def test_ticker_with_two_asset_types_is_ranked_twice_but_picked_once(spark, tmp_path):
    lots = [
        (1, "A", "FII", 1),
        (1, "A", "ETF", None),
        (1, "B", "FII", 1000),
        (1, "C", "FII", 1),
        (1, "C", "FII", -5),
    ]
    closes = {"A.SA": [130, 110], "B.SA": [120, 80], "C.SA": [90, None]}
    assert run_backtest(spark, tmp_path, lots, closes, top=2) == [
        ("all", day(7), 3, 1, round(-10 / 3, 9), round(1 - 0.1 / 3, 9)),
        ("gainer", day(7), 1, 0, 10.0, 1.1),
        ("loser", day(7), 2, 1, -10.0, 0.9),
    ]


def test_growth_skips_weeks_without_bars_and_can_change_sign(spark, tmp_path):
    closes = {"A.SA": [100, -50, None, 300, -200], "^BVSP": [None] * 5 + [100]}
    assert [
        row[1:]
        for row in run_backtest(spark, tmp_path, [(1, "A", "FII", 1)], closes)
        if row[0] == "all"
    ] == [
        (day(7), 1, 0, -150.0, -0.5),
        (day(28), 1, 0, -300.0, 1.0),
        (day(35), 1, 1, 0.0, 1.0),
    ]
