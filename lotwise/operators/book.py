"""Aggregations across all portfolios by ticker, broker, asset type and recipient address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    next_day,
    sequence,
    struct,
    trunc,
)

from lotwise.functions.numbers import or_zero
from lotwise.functions.text import is_non_empty, tidy_address
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.exports import AMOUNT_DECIMALS
from lotwise.operators.holdings import clean_lots, filter_lots_with_ticker, merge_lots
from lotwise.operators.prices import latest_prices
from lotwise.operators.ranking import TOP_N_MOVERS, top_gainers, top_losers
from lotwise.operators.skew import join_lookup
from lotwise.operators.valuation import (
    pooled_return,
    pooled_valuation_aggs,
    position_value,
    aggregate_returns,
    build_weekly_market,
)

MAX_WEEKS_IN_YEAR = 53

# 2 ** 14 registers give a standard error of 0.8%; small groups are counted exactly.
HLL_BITS = 14

# Minimum share of all lots for a ticker to count as popular. At most 666 tickers can meet this threshold.
MIN_POPULAR_SHARE = 0.0015


def compute_ticker_exposure(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each ticker's total quantity across portfolios, market value at the latest close and largest holder."""
    holdings = merge_lots(positions).withColumn("quantity", or_zero("quantity"))
    holder_sort_key = struct(
        -F.round("quantity", AMOUNT_DECIMALS), "portfolio_id", "quantity"
    )
    totals = holdings.groupBy("ticker").agg(
        F.sum("lots").alias("lots"),
        count("*").alias("holders"),
        F.sum("quantity").alias("quantity"),
        F.min(holder_sort_key).alias("top"),
    )
    return totals.join(latest_prices(quotes), "ticker", "left").select(
        "ticker",
        "lots",
        "holders",
        "quantity",
        (col("quantity") * col("price")).alias("market_value"),
        col("top.portfolio_id").alias("top_portfolio_id"),
        col("top.quantity").alias("top_quantity"),
    )


def rank_market_movers(
    positions: DataFrame, bars: DataFrame, n: int = TOP_N_MOVERS
) -> DataFrame:
    """Return the top `n` gainers and losers among held tickers per week and asset type, with holder counts."""
    holder_counts = (
        merge_lots(positions, "asset_type")
        .groupBy("ticker", "asset_type")
        .agg(count("*").alias("holders"))
    )
    returns = holder_counts.join(map_symbols_to_tickers(bars), "ticker")
    group_cols = ["week_start", "asset_type"]
    gainers = top_gainers(returns, group_cols, ["ticker"], n).withColumn(
        "side", lit("gainer")
    )
    losers = top_losers(returns, group_cols, ["ticker"], n).withColumn(
        "side", lit("loser")
    )
    return gainers.unionByName(losers).select(
        *group_cols, "side", "rank", "ticker", "return_pct", "holders"
    )


def compute_broker_asset_totals(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute weekly lot and portfolio counts, value and return by broker and asset type, with all subtotals.

    Avoids expanding portfolios to one row per week. Values use each group's total quantity per ticker. Portfolio counts
    use a bitmask of the weeks in which each ticker has a bar; a portfolio's mask is the bitwise OR over its tickers.
    """
    market = build_weekly_market(bars)
    group_cols = ["level", "broker", "asset_type"]
    quantities = (
        clean_lots(positions)
        .groupBy("broker", "asset_type", "ticker")
        .agg(F.sum("quantity").alias("quantity"), count("*").alias("lots"))
    )
    valuations = _expand_subtotal_levels(
        aggregate_returns(
            position_value(market.join(quantities)), ["week_start", *group_cols[1:]]
        )
    )

    week_bitmasks = market.rows.groupBy(
        "ticker", trunc("week_start", "year").alias("year")
    ).agg(
        expr("bit_or(shiftleft(1L, int((dayofyear(week_start) - 1) div 7)))").alias(
            "weeks"
        )
    )
    first_monday = next_day(date_sub("year", 1), "Monday")
    portfolio_counts = (
        _expand_subtotal_levels(join_lookup(positions, week_bitmasks, "ticker"))
        .groupBy("portfolio_id", *group_cols, "year")
        .agg(bit_or("weeks").alias("weeks"))
        .groupBy(*group_cols, "year", "weeks")
        .agg(count("*").alias("portfolios"))
        .withColumn("bit", explode(sequence(lit(0), lit(MAX_WEEKS_IN_YEAR - 1))))
        .filter(bit_get("weeks", "bit") == 1)
        .select(
            date_add(first_monday, 7 * col("bit")).alias("week_start"),
            *group_cols,
            "portfolios",
        )
    )
    return (
        valuations.unionByName(portfolio_counts, allowMissingColumns=True)
        .groupBy("week_start", *group_cols)
        .agg(
            F.sum("lots").alias("lots"),
            F.sum("portfolios").alias("portfolios"),
            *pooled_valuation_aggs(),
        )
        .withColumn("return_pct", pooled_return())
        .drop("gain")
    )


def normalize_addresses(recipients: DataFrame) -> DataFrame:
    """Return `portfolio_id, address` with addresses normalized for comparison, dropping missing or empty ones."""
    return recipients.select(
        "portfolio_id", tidy_address("recipient").alias("address")
    ).filter(is_non_empty("address"))


def build_recipient_digest(returns: DataFrame, recipients: DataFrame) -> DataFrame:
    """Aggregate portfolio returns into one row per recipient address and week."""
    return (
        returns.join(normalize_addresses(recipients), "portfolio_id")
        .groupBy("address", "week_start")
        .agg(
            count("*").alias("portfolios"),
            *pooled_valuation_aggs(),
            F.max("return_pct").alias("best_pct"),
            F.min("return_pct").alias("worst_pct"),
        )
        .withColumn("return_pct", pooled_return())
        .select(
            "address",
            "week_start",
            "portfolios",
            "total_value",
            "return_pct",
            "best_pct",
            "worst_pct",
        )
    )


def approx_distinct_holders(positions: DataFrame) -> DataFrame:
    """Estimate the number of distinct portfolios per ticker, asset type and broker, and overall.

    Shuffles only HyperLogLog sketches of a few kilobytes, never portfolio ids. Tickers are aggregated separately
    because their high cardinality triggers sort-based aggregation, which the low-cardinality dimensions can avoid.
    """
    lots = filter_lots_with_ticker(positions)
    holder_estimate = hll_sketch_estimate(
        hll_sketch_agg("portfolio_id", HLL_BITS)
    ).alias("holders")

    def estimate_holders(stack_expr: str) -> DataFrame:
        return (
            lots.selectExpr("portfolio_id", f"{stack_expr} AS (dimension, member)")
            .filter(col("member").isNotNull())
            .groupBy("member", "dimension")
            .agg(holder_estimate)
            .select("dimension", "member", "holders")
        )

    type_broker_expr = "stack(2, 'asset_type', asset_type, 'broker', broker)"
    grand_total = lots.select(lit("all"), lit("all"), holder_estimate)
    return (
        estimate_holders("stack(1, 'ticker', ticker)")
        .union(estimate_holders(type_broker_expr))
        .union(grand_total)
    )


def find_popular_tickers(
    positions: DataFrame, min_share: float = MIN_POPULAR_SHARE
) -> DataFrame:
    """Return tickers that account for at least `min_share` of all lots.

    Map-side aggregation makes exact counts no more expensive than a frequent-items sketch.
    """
    lot_counts = (
        filter_lots_with_ticker(positions)
        .groupBy("ticker")
        .agg(count("*").alias("lots"))
    )
    with_total = lot_counts.withColumn(
        "total_lots", lot_counts.agg(F.sum("lots")).scalar()
    )
    return with_total.filter(col("lots") >= min_share * col("total_lots"))


def _expand_subtotal_levels(df: DataFrame) -> DataFrame:
    """Replicate each row per subtotal `level`, setting the dimensions that the level does not group by to null."""
    levels = expr(
        "stack(4, 'broker_type', broker, asset_type, 'broker', broker, NULL, "
        "'type', NULL, asset_type, 'all', NULL, NULL)"
    )
    return df.select(
        *df.drop("broker", "asset_type").columns,
        levels.alias("level", "broker", "asset_type"),
    )
