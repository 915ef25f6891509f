"""Tests for weekly bars, return calculations and portfolio valuation invariants."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit

from lotwise.operators import reports, valuation
from lotwise.operators.bars import scan_quotes, weekly_bars
from lotwise.operators.exports import extract_typed_lots
from lotwise.operators.statements import compute_money_weighted_returns
from lotwise.plans.inputs import load_positions_and_bars
from tests.builders import (
    MONDAY,
    day,
    make_export_rows,
    make_df,
    make_quote,
    make_week_quotes,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_weekly_bars(spark, quotes):
    return weekly_bars(make_df(spark, "daily_quotes", quotes))


def test_weekly_bar_spans_first_to_last_weekday(spark):
    friday_quote = make_quote("A.SA", day(4), 12, adj_close=6, dividends=0.5)
    quotes = [
        make_quote("A.SA", day(1), 10, dividends=0.5),
        friday_quote,
        friday_quote,
        make_quote("A.SA", day(5), 99, dividends=9),
    ]
    assert collect_sorted_rows(make_weekly_bars(spark, quotes)) == [
        ("A.SA", MONDAY, 5.0, 6.0, 1.0, 2, 20.0)
    ]


def test_missing_open_or_close_is_not_filled_from_another_day(spark):
    quotes = [
        *make_week_quotes("NO_OPEN", None, 10),
        *make_week_quotes("NO_CLOSE", 10, math.nan),
        *make_week_quotes("ZERO_OPEN", 0, 10),
        make_quote("FLAT", MONDAY, 0.7, adj_close=0.3),
    ]
    bars = make_weekly_bars(spark, quotes).select("symbol", "return_pct").collect()
    assert dict(bars) == {"ZERO_OPEN": None, "FLAT": 0.0}


def test_scan_quotes_date_range_is_inclusive(spark):
    quotes = make_df(
        spark,
        "daily_quotes",
        [make_quote(symbol, day(n), 1) for symbol in "AB" for n in range(5)],
    )
    symbols = spark.createDataFrame([("A",), ("A",)], "symbol string")
    result = scan_quotes(quotes, symbols, day(1), day(2))
    assert collect_sorted_rows(result, "symbol", "trade_date") == [
        ("A", day(1)),
        ("A", day(2)),
    ]


def test_closing_weights_overstate_buy_and_hold_return(spark):
    bars = make_weekly_bars(
        spark,
        make_week_quotes("UP.SA", 100, 150, dividends=2)
        + make_week_quotes("DOWN.SA", 100, 50),
    )
    positions = make_df(
        spark, "positions", [(1, "UP", "Acoes", 1), (1, "DOWN", "Acoes", 1)]
    )
    assert collect_sorted_rows(
        valuation.compute_buy_and_hold_returns(positions, bars)
    ) == [(1, MONDAY, 25.0, 0.0, 1.0)]


def test_gainers_and_losers_are_not_filtered_by_sign_and_may_overlap(spark):
    quotes = (
        make_week_quotes("A.SA", 10, 9)
        + make_week_quotes("B.SA", 10, 8)
        + make_week_quotes("C.SA", 0, 8)
    )
    bars = make_weekly_bars(spark, quotes)
    positions = make_df(
        spark, "positions", [(1, ticker, "Acoes", None) for ticker in "ABBC"]
    )
    movers = reports.movers_report(reports.build_priced_holdings(positions, bars))
    expected = [
        ("gainer", 1, "A"),
        ("gainer", 2, "B"),
        ("loser", 1, "B"),
        ("loser", 2, "A"),
    ]
    assert collect_sorted_rows(movers, "side", "rank", "ticker") == expected


def test_valuation_is_invariant_to_lot_splitting_and_repartitioning(spark, sample_dir):
    positions, bars = load_positions_and_bars(spark, sample_dir)
    split_quantities = explode(array(col("quantity") * 0.25, col("quantity") * 0.75))
    split_positions = positions.withColumn("quantity", split_quantities).repartition(5)
    expected, actual = (
        valuation.compute_portfolio_returns(lots, bars).drop("lots", "gain")
        for lots in (positions, split_positions)
    )
    assert_same_rows(actual, expected)


def test_weights_sum_to_one_and_contributions_sum_to_portfolio_return(
    spark, sample_dir
):
    positions, bars = load_positions_and_bars(spark, sample_dir)
    sums = (
        valuation.compute_position_weights(positions, bars)
        .groupBy(valuation.REPORT_KEY)
        .sum("weight", "contribution_pct")
    )
    returns = valuation.compute_portfolio_returns(positions, bars).filter(
        "total_value <> 0"
    )
    expected = returns.select(*valuation.REPORT_KEY, lit(1.0), "return_pct").toDF(
        *sums.columns
    )
    assert_same_rows(sums.dropna(subset="sum(weight)").fillna(0), expected)


def test_money_weighted_return_equals_constant_weekly_growth_rate(spark):
    prices = [
        make_quote("A.SA", day(4 - 7 * weeks_ago), 100 / 1.1**weeks_ago)
        for weeks_ago in range(4)
    ]
    sheet_rows = [
        *make_export_rows(1, day(-17), [("A", 10)]),
        *make_export_rows(1, day(-10), [("A", 30)]),
        *make_export_rows(1, day(-3), [("A", 5)]),
        *make_export_rows(1, day(5), [("A", 999)]),
        *make_export_rows(2, day(-3), [("UNQUOTED", 1)]),
    ]
    lots = extract_typed_lots(make_df(spark, "sheet_rows", sheet_rows))
    quotes = make_df(spark, "daily_quotes", prices)
    result = compute_money_weighted_returns(lots, quotes, end=day(4))
    assert collect_sorted_rows(
        result, "portfolio_id", "final_value", "weekly_rate"
    ) == [(1, 500.0, 0.1), (2, 0.0, None)]
