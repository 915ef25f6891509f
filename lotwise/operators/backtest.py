"""Backtest the weekly report's top movers as strategies held over the following week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count_if,
    date_add,
    inline,
    isnull,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from lotwise.functions.numbers import TOLERANCE, or_zero
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.calendar import broadcast_calendar
from lotwise.operators.holdings import filter_lots_with_ticker
from lotwise.operators.market import Market
from lotwise.operators.performance import compound_returns
from lotwise.operators.ranking import TOP_N_MOVERS, rank_from_both_ends
from lotwise.operators.reports import HOLDING_KEY, PricedHoldings
from lotwise.operators.valuation import REPORT_KEY
from lotwise.workspace import materialize


def backtest_movers(
    positions: DataFrame, bars: DataFrame, n: int = TOP_N_MOVERS
) -> DataFrame:
    """Compute `picks`, `unpriced`, `return_pct` and cumulative `growth` per portfolio, strategy and holding week.

    The `gainer` and `loser` strategies pick the previous week's top and bottom `n` movers; `all` picks every ticker
    that had a return. Picks are equally weighted regardless of quantity, and unpriced picks contribute a zero return.
    Weeks with no bars for any symbol are excluded. Trading costs and dividends are ignored.

    Each bar includes the next week's return, so all three strategies share one join and one sort of the holdings.
    """
    asset_types = sort_array(collect_set("asset_type")).alias("types")
    holdings = (
        filter_lots_with_ticker(positions)
        .groupBy("portfolio_id", "ticker")
        .agg(asset_types)
        .select(
            "portfolio_id",
            "ticker",
            posexplode("types").alias("line", "asset_type"),
            array_size("types"),
        )
        .toDF("portfolio_id", "ticker", "line", "asset_type", "lines")
        .withColumn("quantity", lit(1.0))
    )
    weekly_totals = PricedHoldings.of(holdings, _build_next_week_market(bars)).apply(
        lambda df, split: _select_strategy_picks(df, n, split)
    )
    mean_return = col("earned") / col("picks")
    return (
        weekly_totals.filter(col("picks") > 0)
        .withColumn(
            "return_pct",
            when(F.abs(mean_return) <= TOLERANCE, 0.0).otherwise(mean_return),
        )
        .withColumn("growth", compound_returns("return_pct", "strategy"))
        .select(
            "portfolio_id",
            "strategy",
            "week_start",
            "picks",
            "unpriced",
            "return_pct",
            "growth",
        )
    )


def _build_next_week_market(bars: DataFrame) -> Market:
    """Shift each non-null return forward one week and add the ticker's return for that week as `earned`."""
    bars = materialize(bars.select("symbol", "week_start", "close", "return_pct"))
    ticker_window = Window.partitionBy("ticker").orderBy("week_start")
    next_week = date_add("week_start", 7)
    forward_return = when(
        lead("week_start").over(ticker_window) == next_week,
        lead("return_pct").over(ticker_window),
    )
    return Market(
        map_symbols_to_tickers(bars)
        .withColumns({"earned": forward_return, "week_start": next_week})
        .filter(col("return_pct").isNotNull())
        .join(
            broadcast_calendar(bars.select("week_start").distinct()),
            "week_start",
            "left_semi",
        )
    )


def _select_strategy_picks(holdings: DataFrame, n: int, split: bool) -> DataFrame:
    """Select each strategy's picks and aggregate them per portfolio and week.

    A ticker held under several asset types occupies adjacent ranks; only its best-ranked row in each list counts.
    """

    def aggregate_picks(strategy: str, is_picked: Column) -> Column:
        return struct(
            lit(strategy).alias("strategy"),
            count_if(is_picked).alias("picks"),
            count_if(is_picked & isnull("earned")).alias("unpriced"),
            or_zero(F.sum(when(is_picked, col("earned")))).alias("earned"),
        )

    is_first = col("line") == 0
    is_last = col("line") == col("lines") - 1
    strategies = array(
        aggregate_picks("gainer", is_first & (col("rank") <= n)),
        aggregate_picks("loser", is_last & (col("rank_from_end") <= n)),
        aggregate_picks("all", is_first),
    )
    return (
        rank_from_both_ends(holdings, REPORT_KEY, HOLDING_KEY, split)
        .groupBy(REPORT_KEY)
        .agg(strategies.alias("strategies"))
        .select(*REPORT_KEY, inline("strategies"))
    )
