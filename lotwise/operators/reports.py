"""Weekly report tables, computed for all portfolios and weeks at once.

Reports operate on holdings, not lots. A regular portfolio is shuffled into one partition before its holdings fan out
by week, and is ranked there. A skewed portfolio that would overload a task is ranked across partitions instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from lotwise.functions.numbers import (
    classify_return,
    finite,
    or_zero,
    percent_of,
    ratio,
)
from lotwise.operators import skew
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.calendar import broadcast_calendar
from lotwise.operators.holdings import merge_lots
from lotwise.operators.market import Market
from lotwise.operators.ranking import (
    TOP_N_MOVERS,
    return_desc_window,
    add_running_counts_by_return,
    get_top_movers,
    rank_by_return,
)
from lotwise.operators.valuation import REPORT_KEY, position_value, build_weekly_market
from lotwise.session import get_shuffle_partitions
from lotwise.workspace import materialize

# Label for the portfolio's row in the index comparison.
PORTFOLIO_LABEL = "CARTEIRA"

HOLDING_KEY = ["ticker", "asset_type"]


class Section(IntEnum):
    """Report sections, in display order."""

    DIVIDENDS = 1
    SUMMARY = 2
    GAINERS = 3
    LOSERS = 4
    HOLDINGS = 5


@dataclass(frozen=True)
class PricedHoldings:
    """One valued row per portfolio, week, ticker and asset type, with skewed portfolios isolated in `huge`."""

    ordinary: DataFrame
    huge: DataFrame | None = None

    @classmethod
    def of(
        cls,
        holdings: DataFrame,
        market: Market,
        join_keys: Sequence[str] = ("ticker",),
        tasks: int | None = None,
    ) -> "PricedHoldings":
        """Join merged lots to market data, as in `Market.join_by_portfolio`."""
        skewed_ids = market.huge_portfolios(holdings, join_keys)
        if not skewed_ids:
            return cls(
                position_value(
                    market.join_by_portfolio(
                        holdings, join_keys, whole=True, tasks=tasks
                    )
                )
            )
        is_skewed = col("portfolio_id").isin(skewed_ids).eqNullSafe(True)
        regular_priced = market.join_by_portfolio(
            holdings.filter(~is_skewed), join_keys, whole=True, tasks=tasks
        )
        skewed_holdings = holdings.filter(is_skewed).repartition(
            get_shuffle_partitions(holdings.sparkSession), *HOLDING_KEY
        )
        return cls(
            position_value(regular_priced),
            position_value(market.join(skewed_holdings, join_keys)),
        )

    def apply(self, transform: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
        """Apply `transform(df, is_skewed)` to the regular and skewed portfolios and union the results."""
        result = transform(self.ordinary, False)
        return (
            result
            if self.huge is None
            else result.unionByName(transform(self.huge, True))
        )

    def ranked(self) -> DataFrame:
        """Return all holdings with their `rank` by return within each portfolio and week."""
        return self.apply(
            lambda df, is_skewed: rank_by_return(df, REPORT_KEY, HOLDING_KEY, is_skewed)
        )


def build_priced_holdings(
    positions: DataFrame,
    bars: DataFrame,
    by_portfolio: bool = True,
    unread: Sequence[str] = (),
) -> PricedHoldings:
    """Merge repeated lots into one holding and price it for every week that has a bar.

    Set `by_portfolio` to False if the result will not be ranked or aggregated, to avoid shuffling large market data.
    `unread` lists the measures the caller will not use, as in `Market`. It affects the query plan, never the rows.
    """
    market = build_weekly_market(bars, "dividends", unread=unread)
    if by_portfolio and market.is_packed:
        regular_df, skewed_df = market.join_lots(positions, "asset_type")
        return PricedHoldings(
            position_value(regular_df),
            None if skewed_df is None else position_value(skewed_df),
        )
    holdings = merge_lots(positions, "asset_type")
    if by_portfolio or market.is_small:
        return PricedHoldings.of(holdings, market)
    return PricedHoldings(position_value(market.join(holdings)))


def filter_dividend_payers(df: DataFrame) -> DataFrame:
    """Keep the rows that paid a dividend during the week."""
    return df.filter(col("dividends") > 0)


def add_dividend_yield(df: DataFrame) -> DataFrame:
    """Add `dividend_yield_pct`: weekly dividends per unit as a percentage of the close, not annualised."""
    return df.withColumn("dividend_yield_pct", percent_of("dividends", "close"))


def append_portfolio_row(index_bars: DataFrame, returns: DataFrame) -> DataFrame:
    """Return the portfolio and index returns as rows with a `rank`, per portfolio and week."""
    comparison = _add_index_entries(returns, index_bars).select(
        *REPORT_KEY,
        posexplode(_build_index_comparison(col("return_pct"))).alias("place", "entry"),
    )
    return comparison.select(
        *REPORT_KEY, (col("place") + 1).alias("rank"), "entry.asset", "entry.return_pct"
    )


def benchmark_summary(returns: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Rank each portfolio's return against the indices, without currency conversion."""
    return append_portfolio_row(index_bars, returns).withColumn(
        "trend", classify_return("return_pct")
    )


def holdings_report(holdings: PricedHoldings) -> DataFrame:
    """List every priced holding with its close and return, ranked by descending return."""
    return holdings.ranked().select(
        *REPORT_KEY,
        "rank",
        *HOLDING_KEY,
        "close",
        "return_pct",
        classify_return("return_pct").alias("trend"),
    )


def build_dividends_report(holdings: PricedHoldings) -> DataFrame:
    """List the dividend-paying holdings with their yield, ranked by return."""
    ranked = holdings.apply(
        lambda df, is_skewed: rank_by_return(
            filter_dividend_payers(df), REPORT_KEY, HOLDING_KEY, is_skewed
        )
    )
    return add_dividend_yield(ranked).select(
        *REPORT_KEY, "rank", *HOLDING_KEY, "dividends", "dividend_yield_pct"
    )


def movers_report(holdings: PricedHoldings, n: int = TOP_N_MOVERS) -> DataFrame:
    """List the top and bottom `n` holdings by return, regardless of sign. The two overlap in small portfolios."""
    movers = holdings.apply(
        lambda df, is_skewed: get_top_movers(df, REPORT_KEY, HOLDING_KEY, n, is_skewed)
    )
    trend = classify_return("return_pct").alias("trend")
    return movers.select(*REPORT_KEY, "side", "rank", *HOLDING_KEY, "return_pct", trend)


def collapse_holdings_by_return(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Collapse each report to one row per asset type and return, keeping the minimum ticker and a ticker count.

    Most returns are unique across the market in a given week, so only holdings with tied returns need grouping.
    """
    # Wrap the join key in a struct so that null returns match each other.
    weekly_returns = materialize(
        map_symbols_to_tickers(bars).select(
            "ticker", "close", struct("week_start", "return_pct").alias("move")
        )
    )
    tied_returns = weekly_returns.groupBy("move").count().filter(col("count") > 1)
    holdings = merge_lots(positions, "asset_type")
    untied_holdings, tied_holdings = (
        Market(subset.select("ticker", "close", "move.*")).join_by_portfolio(holdings)
        for subset in (
            skew.join_lookup(weekly_returns, tied_returns, "move", how)
            for how in ("left_anti", "left_semi")
        )
    )
    group_cols = [*REPORT_KEY, "asset_type", "return_pct"]
    min_ticker = F.min("ticker").alias("ticker")
    return (
        tied_holdings.groupBy(*group_cols, "close")
        .agg(min_ticker, count("*").alias("tickers"))
        .groupBy(*group_cols)
        .agg(min_ticker, F.sum("tickers").alias("tickers"), count("*").alias("prices"))
        .union(untied_holdings.select(*group_cols, "ticker", lit(1), lit(1)))
        .select(*REPORT_KEY, "asset_type", "ticker", "return_pct", "tickers", "prices")
    )


def build_report_lines(
    holdings: PricedHoldings,
    index_bars: DataFrame,
    passthrough_cols: Sequence[str] = (),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Build all five sections as `section, rank, label, asset_type, money, percent` rows per portfolio and week.

    Produces the rows of the four reports above with a single sort of the priced holdings: each holding is exploded
    into the sections it appears in, and the top-ranked one also emits the summary. `passthrough_cols`, such as the
    recipient, are copied to every line. `extra_keys` are date columns, present in both inputs, that distinguish
    multiple reports for the same portfolio and week, such as those from different runs.
    """
    rank = col("rank")
    reverse_rank = col("known_returns") - rank + 1
    ranked = holdings.apply(
        lambda df, is_skewed: _add_ranks_and_totals(
            df, [*REPORT_KEY, *extra_keys], is_skewed
        )
    ).withColumns(
        {
            "payer_rank": when(col("dividends") > 0, col("payers")),
            "gainer_rank": when((rank <= TOP_N_MOVERS) & (reverse_rank >= 1), rank),
            "loser_rank": when(reverse_rank.between(1, TOP_N_MOVERS), reverse_rank),
        }
    )

    null_amount = lit(None).cast("double")
    holding_lines = array(
        _report_line_struct(
            Section.DIVIDENDS,
            "payer_rank",
            "ticker",
            "asset_type",
            "dividends",
            "dividend_yield_pct",
        ),
        _report_line_struct(
            Section.GAINERS,
            "gainer_rank",
            "ticker",
            "asset_type",
            null_amount,
            "return_pct",
        ),
        _report_line_struct(
            Section.LOSERS,
            "loser_rank",
            "ticker",
            "asset_type",
            null_amount,
            "return_pct",
        ),
        _report_line_struct(
            Section.HOLDINGS, "rank", "ticker", "asset_type", "close", "return_pct"
        ),
    )
    summary_lines = F.transform(
        _build_index_comparison(or_zero(ratio("gain", "total_value"))),
        lambda entry, pos: _report_line_struct(
            Section.SUMMARY,
            pos + 1,
            entry.asset,
            lit(None).cast("string"),
            null_amount,
            entry.return_pct,
        ),
    )
    lines = when(col("rank") == 1, concat(holding_lines, summary_lines)).otherwise(
        holding_lines
    )
    return (
        _add_index_entries(add_dividend_yield(ranked), index_bars, extra_keys)
        .select(*REPORT_KEY, *extra_keys, *passthrough_cols, inline(lines))
        .filter(col("rank").isNotNull())
    )


def _add_ranks_and_totals(
    holdings: DataFrame, report_keys: list[str], is_skewed: bool
) -> DataFrame:
    """Add `rank`, a running `payers` count, and the per-report totals `known_returns`, `gain` and `total_value`."""
    has_dividend = col("dividends") > 0
    total_aggs = {
        "known_returns": count("return_pct"),
        "gain": F.sum(finite(col("return_pct") * col("market_value"))),
        "total_value": F.sum("market_value"),
    }
    if is_skewed:
        ranked = add_running_counts_by_return(
            holdings,
            report_keys,
            HOLDING_KEY,
            {"rank": lit(True), "payers": has_dividend},
        )
        report_totals = ranked.groupBy(report_keys).agg(
            *(agg.alias(name) for name, agg in total_aggs.items())
        )
        return skew.join_lookup(ranked, report_totals, report_keys)
    rank_window = return_desc_window(report_keys, HOLDING_KEY)
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_counts = {
        "rank": row_number().over(rank_window),
        "payers": count_if(has_dividend).over(running_window),
    }
    return holdings.withColumns(
        running_counts
        | {name: agg.over(full_window) for name, agg in total_aggs.items()}
    )


def _add_index_entries(
    df: DataFrame, index_bars: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `indices`, an array of the week's index returns as sortable structs."""
    entries = collect_list(
        _sortable_return_struct(col("symbol"), col("return_pct"))
    ).alias("indices")
    join_keys = ["week_start", *extra_keys]
    return df.join(
        broadcast_calendar(index_bars.groupBy(join_keys).agg(entries)),
        join_keys,
        "left",
    )


def _build_index_comparison(portfolio_return: Column) -> Column:
    """Combine the portfolio's entry with `indices`, sorted by descending return."""
    portfolio_entry = array(
        _sortable_return_struct(lit(PORTFOLIO_LABEL), portfolio_return)
    )
    return sort_array(concat(portfolio_entry, coalesce("indices", array())))


def _sortable_return_struct(asset: Column, return_pct: Column) -> Column:
    """Build a struct that sorts by descending return, nulls last, then by asset name."""
    return struct(
        return_pct.isNull().alias("missing"),
        (-return_pct).alias("falling"),
        asset.alias("asset"),
        return_pct.alias("return_pct"),
    )


def _report_line_struct(section: Section, *cols: Column | str) -> Column:
    fields = "section INT, rank INT, label STRING, asset_type STRING, money DOUBLE, percent DOUBLE"
    return struct(lit(section.value), *cols).cast(f"STRUCT<{fields}>")
