"""Weekly valuation and returns for lots and portfolios.

Portfolio returns weight each lot by its market value at the week's close. This overstates the return of a long
portfolio whenever its holdings have different returns; `compute_buy_and_hold_returns` quantifies the bias.
Holdings are an undated snapshot and apply to every week.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from lotwise.functions.numbers import TOLERANCE, finite, or_zero, percent_of, ratio
from lotwise.operators.bars import (
    map_symbols_to_tickers,
    drop_incomplete_bars,
    add_weekly_return,
)
from lotwise.operators.holdings import clean_lots, filter_lots_with_ticker, merge_lots
from lotwise.operators.market import TICKER_WEEK, Market
from lotwise.operators.skew import join_with_hot_key_broadcast, join_lookup

REPORT_KEY = ["portfolio_id", "week_start"]
LOT_COLUMNS = [*REPORT_KEY, "ticker", "asset_type", "quantity"]


def build_weekly_market(
    bars: DataFrame, *measures: str, unread: Sequence[str] = ()
) -> Market:
    """Build a `Market` with each bar's return, close and any extra `measures`, for joining to holdings."""
    return Market(
        map_symbols_to_tickers(bars).select(
            "ticker", "week_start", "return_pct", "close", *measures
        ),
        unread=unread,
    )


def join_returns(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Join lots to bars on ticker, returning one row per lot and week with the bar's `return_pct`."""
    return Market(
        map_symbols_to_tickers(bars).select("ticker", "week_start", "return_pct")
    ).join(clean_lots(positions))


def join_close(lot_weeks: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the weekly `close` by joining on ticker and week."""
    return _join_measure(lot_weeks, bars, "close")


def join_dividends(lot_weeks: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the weekly `dividends` by joining on ticker and week. The value is 0 if none were paid."""
    return _join_measure(lot_weeks, bars, "dividends")


def enrich_positions(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per lot and week, adding return, close and dividends in a single join."""
    enriched = build_weekly_market(bars, "dividends").join(clean_lots(positions))
    return enriched.select(*LOT_COLUMNS, "return_pct", "close", "dividends")


def position_value(df: DataFrame) -> DataFrame:
    """Add `market_value`: quantity times close."""
    return df.withColumn("market_value", finite(col("quantity") * col("close")))


def weighted_contribution(df: DataFrame) -> DataFrame:
    """Add `contribution_pct`: the row's contribution to the portfolio return, in percentage points."""
    return df.withColumn("contribution_pct", finite(col("return_pct") * col("weight")))


def value_holdings(holdings: DataFrame, market: Market) -> DataFrame:
    """Return one row per holding and weekly bar, with the bar's measures and `market_value`."""
    return position_value(market.join_by_portfolio(holdings))


def valuation_aggs() -> list[Column]:
    """Return aggregate expressions for `total_value` and `gain`, the sum of return times market value.

    Both are additive, so they can be rolled up across portfolios before `pooled_return` takes their ratio.
    """
    gain = F.sum(finite(col("return_pct") * col("market_value")))
    return [
        or_zero(finite(F.sum("market_value"))).alias("total_value"),
        or_zero(finite(gain)).alias("gain"),
    ]


def pooled_valuation_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the output of `valuation_aggs`."""
    return [
        or_zero(finite(F.sum(name))).alias(name) for name in ("total_value", "gain")
    ]


def pooled_return() -> Column:
    """Compute the value-weighted return from the `valuation_aggs` columns, or 0 if the total value is zero."""
    return or_zero(ratio("gain", "total_value"))


def aggregate_returns(
    valued_holdings: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `lots`, `total_value`, `gain`, `return_pct` and any `extra_aggs` per group of valued holdings."""
    totals = valued_holdings.groupBy(*group_cols).agg(
        F.sum("lots").alias("lots"), *valuation_aggs(), *extra_aggs
    )
    return totals.withColumn("return_pct", pooled_return())


def compute_portfolio_returns(
    positions: DataFrame,
    bars: DataFrame,
    post_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run `aggregate_returns` for each portfolio and week with a priced lot, then apply `post_transform` if given.

    `post_transform` must process each portfolio independently. It runs in the same task as the weekly
    aggregation, even if another portfolio is oversized.
    """

    def aggregate_weekly_returns(holdings: DataFrame) -> DataFrame:
        returns = aggregate_returns(position_value(holdings), REPORT_KEY)
        return post_transform(returns) if post_transform else returns

    return build_weekly_market(bars).per_portfolio(positions, aggregate_weekly_returns)


def portfolio_values(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each portfolio's weekly value and return, with counts of priced and unpriced lots."""
    lot_counts = (
        filter_lots_with_ticker(positions)
        .groupBy("portfolio_id")
        .agg(count("*").alias("held_lots"))
    )
    return (
        compute_portfolio_returns(positions, bars)
        .join(lot_counts, "portfolio_id")
        .select(
            *REPORT_KEY,
            "total_value",
            "return_pct",
            col("lots").alias("priced_lots"),
            (col("held_lots") - col("lots")).alias("unpriced_lots"),
        )
    )


def compute_position_weights(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each lot's weekly market value, portfolio weight and contribution to return.

    A packed market is expensive to join, so in that case lots of regular-sized portfolios are joined only once.
    """
    market = build_weekly_market(bars)
    lots = clean_lots(positions).filter(col("portfolio_id").isNotNull())
    if market.is_packed:
        regular_lots, skewed_lots = market.split_lots(lots)
        valued_lots = _add_totals_within_partition(regular_lots, market)
        if skewed_lots is not None:
            valued_lots = valued_lots.unionByName(
                _add_totals_via_join(skewed_lots, market)
            )
    else:
        valued_lots = _add_totals_via_join(lots, market)
    weighted_lots = valued_lots.withColumn(
        "weight", ratio("market_value", "total_value")
    )
    return weighted_contribution(weighted_lots).select(
        *LOT_COLUMNS, "market_value", "weight", "contribution_pct"
    )


def compute_complete_basket_returns(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute portfolio returns only for weeks in which every held ticker has a bar."""
    holdings = merge_lots(positions)
    ticker_count = count("*").alias("tickers")
    returns = aggregate_returns(
        value_holdings(holdings, build_weekly_market(bars)), REPORT_KEY, ticker_count
    )
    basket_sizes = holdings.groupBy("portfolio_id").agg(count("*").alias("basket"))
    return (
        returns.join(basket_sizes, "portfolio_id")
        .filter(col("tickers") >= col("basket"))
        .select(*REPORT_KEY, "tickers", "return_pct")
    )


def compute_panel_portfolio_returns(
    positions: DataFrame, panel_bars: DataFrame
) -> DataFrame:
    """Compute value and return per download and week, using only the bars downloaded for that portfolio."""
    complete_bars = map_symbols_to_tickers(drop_incomplete_bars(panel_bars))
    valued_holdings = position_value(
        join_lookup(complete_bars, merge_lots(positions), ["portfolio_id", "ticker"])
    )
    return aggregate_returns(
        valued_holdings, ["download_id", "week_start", "portfolio_id"]
    ).drop("gain")


def compute_buy_and_hold_returns(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the reported return to the return on the week's opening value, with and without dividends.

    Bar returns are derived from open and close after the join, so the price history need not include them.
    """
    quantity = col("quantity")
    price_change = col("close") - col("open")

    def aggregate_gains(holdings: DataFrame) -> DataFrame:
        return aggregate_returns(
            position_value(add_weekly_return(holdings)),
            REPORT_KEY,
            F.sum(finite(quantity * col("open"))).alias("invested"),
            F.sum(finite(quantity * price_change)).alias("earned"),
            F.sum(finite(quantity * (price_change + col("dividends")))).alias(
                "earned_with_dividends"
            ),
        )

    market = Market(
        map_symbols_to_tickers(bars).select(*TICKER_WEEK, "open", "close", "dividends")
    )
    totals = market.per_portfolio(positions, aggregate_gains)
    return_exprs = {
        "reported_pct": col("return_pct"),
        "held_pct": percent_of("earned", "invested"),
        "with_dividends_pct": percent_of("earned_with_dividends", "invested"),
    }
    return totals.select(
        *REPORT_KEY,
        *(
            when(F.abs(expr) <= TOLERANCE, 0.0).otherwise(expr).alias(name)
            for name, expr in return_exprs.items()
        ),
    )


def compute_asset_type_attribution(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each asset type's portfolio weight, return and contribution to the portfolio return."""
    return build_weekly_market(bars).per_portfolio(
        positions, _attribute_to_asset_types, "asset_type"
    )


def _attribute_to_asset_types(holdings: DataFrame) -> DataFrame:
    asset_type_totals = (
        position_value(holdings)
        .groupBy(*REPORT_KEY, "asset_type")
        .agg(*valuation_aggs())
    )
    return asset_type_totals.withColumn(
        "whole", F.sum("total_value").over(Window.partitionBy(REPORT_KEY))
    ).select(
        *REPORT_KEY,
        "asset_type",
        col("total_value").alias("market_value"),
        ratio("total_value", "whole").alias("weight"),
        ratio("gain", "total_value").alias("return_pct"),
        ratio("gain", "whole").alias("contribution_pct"),
    )


def _add_totals_via_join(lots: DataFrame, market: Market) -> DataFrame:
    """Return one row per lot and week, with its `market_value` and its portfolio's `total_value`.

    Each portfolio's weekly totals are joined to its lots as a single map before the lots fan out by week. Unlike
    a window, this needs no task to hold all of a portfolio's lots. Neither the maps nor the expanded rows are
    shuffled.
    """
    totals = (
        aggregate_returns(value_holdings(merge_lots(lots), market), REPORT_KEY)
        .groupBy("portfolio_id")
        .agg(
            map_from_entries(collect_list(struct("week_start", "total_value"))).alias(
                "totals"
            )
        )
    )

    def join_totals(df: DataFrame, num_partitions: int) -> DataFrame:
        return join_with_hot_key_broadcast(df, totals, "portfolio_id", num_partitions)

    valued_lots = position_value(market.join_after(lots, join_totals))
    return valued_lots.withColumn(
        "total_value", try_element_at("totals", "week_start")
    ).drop("totals")


def _add_totals_within_partition(lots: DataFrame, market: Market) -> DataFrame:
    """Return the same rows as `_add_totals_via_join` using a single join, for portfolios that fit in one task.

    Each holding's net quantity is assigned to its first lot, so offsetting lots add exactly zero to the total.
    """
    holding_window = Window.partitionBy("portfolio_id", "ticker").orderBy("quantity")
    unbounded_window = holding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net_quantity = when(
        row_number().over(holding_window) == 1, F.sum("quantity").over(unbounded_window)
    )

    def repartition_with_net_quantity(df: DataFrame, num_partitions: int) -> DataFrame:
        return df.repartition(num_partitions, "portfolio_id").withColumn(
            "_held", net_quantity
        )

    total_value = F.sum(finite(col("_held") * col("close"))).over(
        Window.partitionBy(REPORT_KEY)
    )
    valued_lots = position_value(
        market.join_after(lots, repartition_with_net_quantity)
    ).withColumn("total_value", total_value)
    return valued_lots.withColumn("total_value", or_zero(finite("total_value"))).drop(
        "_held"
    )


def _join_measure(lot_weeks: DataFrame, bars: DataFrame, measure: str) -> DataFrame:
    return Market(
        map_symbols_to_tickers(bars).select(*TICKER_WEEK, measure)
    ).join_by_week(lot_weeks)
