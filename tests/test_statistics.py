"""Tests for the accuracy of approximate aggregates and for statistical edge cases."""

import numpy as np
import pytest

from lotwise.operators import book, symbol_stats
from lotwise.plans import book as book_queries
from lotwise.plans.steps_sql import PORTFOLIO_RETURN_SQL
from tests.builders import day, make_df, quotes_from_returns
from tests.comparing import collect_sorted_rows, run_sql


def test_approx_distinct_holders_within_tolerance_on_sample(spark, sample_dir):
    exact_sql = """
        SELECT dimension, member, count(DISTINCT portfolio_id) AS holders
        FROM (
            UNPIVOT (SELECT *, 'all' AS "all" FROM positions WHERE ticker IS NOT NULL)
            ON ticker, asset_type, broker, "all" INTO NAME dimension VALUE member
        )
        GROUP BY ALL ORDER BY ALL"""
    expected = [
        tuple(row.values()) for row in run_sql(exact_sql, sample_dir).to_pylist()
    ]
    estimates = collect_sorted_rows(
        book_queries.approx_distinct_holders(spark, sample_dir)
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in expected], rel=0.03, abs=1
    )


def test_approx_distinct_holders_within_tolerance_at_high_cardinality(spark):
    columns = [
        "id div 3 AS portfolio_id",
        "'A' AS ticker",
        "'FII' AS asset_type",
        "string(NULL) AS broker",
    ]
    estimates = book.approx_distinct_holders(
        spark.range(600_000).selectExpr(*columns)
    ).collect()
    assert [row.holders for row in estimates] == pytest.approx([200_000] * 3, rel=0.03)


def test_approx_distinct_holders_returns_total_row_when_all_tickers_are_null(spark):
    lots = make_df(spark, "positions", [(1, None, "Outros", 1)])
    assert collect_sorted_rows(book.approx_distinct_holders(lots)) == [
        ("all", "all", 0)
    ]


def test_ewma_volatility_matches_pandas_over_long_history(spark):
    quotes = quotes_from_returns("A", np.random.default_rng(1).normal(0, 0.01, 13_000))
    result = (
        symbol_stats.compute_rolling_volatility(make_df(spark, "daily_quotes", quotes))
        .sort("trade_date")
        .toPandas()
    )
    expected = (result.daily_return**2).ewm(alpha=0.06, adjust=False).mean() ** 0.5
    np.testing.assert_allclose(result.fading_volatility, expected, rtol=1e-9)


@pytest.mark.parametrize(
    "foreign_index", ["independent", "collinear", "still", "steady"]
)
def test_index_sensitivity_is_exact_or_null_when_singular(spark, foreign_index):
    local_returns, independent_returns = np.random.default_rng(2).normal(
        0, 0.01, (2, 40)
    )
    foreign_returns = {
        "independent": independent_returns,
        "collinear": 2 * local_returns + 0.001,
        "still": 0 * local_returns,
        "steady": 0 * local_returns + 0.01,
    }
    returns_by_symbol = {
        "^BVSP": local_returns,
        "^DJI": foreign_returns[foreign_index],
        "A.SA": 0.002 + 1.5 * local_returns - 0.5 * independent_returns,
    }
    quotes = [
        row
        for symbol, returns in returns_by_symbol.items()
        for row in quotes_from_returns(symbol, returns)
    ]
    (fit,) = symbol_stats.compute_index_sensitivity(
        make_df(spark, "daily_quotes", quotes)
    ).collect()
    expected = (0.002, 1.5, -0.5, 0) if foreign_index == "independent" else (None,) * 4
    assert fit[2:] == pytest.approx(expected, abs=1e-8)
