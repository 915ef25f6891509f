"""Exact co-occurrence counts for ticker pairs. A basket is the set of tickers in a portfolio.

Four optimizations limit the cost. Tickers below minimum support are pruned first. Identical baskets are deduplicated
and weighted. Large baskets are split into tiles. Finally, a ticker with minimum support k skips pair generation in up
to k - 1 of its largest baskets: any qualifying pair also occurs elsewhere, and a lookup adds the skipped occurrences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
)

from lotwise.functions.numbers import or_zero
from lotwise.operators.holdings import count_holders, count_tickers, distinct_tickers
from lotwise.operators.market import Market
from lotwise.operators.tiles import (
    TILE_SIZE,
    split_into_tiles,
    explode_tile_pairs,
    generate_pairs_between_tiles,
    generate_pairs_within_tiles,
)
from lotwise.workspace import materialize

MIN_TOGETHER = 5

# Number of largest baskets to count by lookup. The rest are counted by enumerating their pairs.
LOOKED_UP_BASKETS = 32


def find_co_held_tickers(
    positions: DataFrame, min_together: int = MIN_TOGETHER, needed: Column | None = None
) -> DataFrame:
    """Return ticker pairs held by at least `min_together` portfolios, with their lift.

    `needed` is an extra support threshold based on a ticker's `holders`. A pair must meet it for at least one ticker.
    """
    holdings = materialize(distinct_tickers(positions))
    basket_sizes = materialize(count_tickers(holdings))
    holder_counts = count_holders(holdings).filter(col("holders") >= min_together)
    holder_counts = holder_counts.withColumn(
        "needed", greatest(lit(min_together), lit(needed)).cast("int")
    )
    oversized_baskets = (
        basket_sizes.filter(col("size") > TILE_SIZE)
        .dropna()
        .orderBy(desc("size"), "portfolio_id")
    )
    largest_ids = [
        row.portfolio_id
        for row in oversized_baskets.take(max(LOOKED_UP_BASKETS, min_together - 1))
    ]
    is_largest = col("portfolio_id").isin(largest_ids)

    largest_ids_array = lit(largest_ids).cast(
        f"array<{dict(holdings.dtypes)['portfolio_id']}>"
    )
    largest_baskets = array_intersect(
        largest_ids_array, collect_list("portfolio_id")
    ).alias("largest")
    ticker_lookup = Market(
        holder_counts.join(
            holdings.filter(is_largest).groupBy("ticker").agg(largest_baskets),
            "ticker",
            "left",
        )
    )
    tiles = materialize(_tile_baskets(ticker_lookup.join(holdings), basket_sizes))
    pairs = _generate_basket_pairs(tiles.filter(~is_largest))
    if largest_ids:
        pairs = pairs.unionByName(
            _generate_candidate_pairs(ticker_lookup.rows, tiles.filter(is_largest))
        )
    pairs = pairs.groupBy("first", "second").agg(F.sum("weight").alias("together"))
    pairs = pairs.filter(col("together") + len(largest_ids) >= min_together)
    for ticker_col, suffix in (("first", "a"), ("second", "b")):
        rename_map = {
            column: f"{column}_{suffix}" for column in ticker_lookup.rows.columns
        }
        pairs = ticker_lookup.join(
            pairs.withColumnRenamed(ticker_col, "ticker")
        ).withColumnsRenamed(rename_map)

    support = col("together")
    portfolio_count = basket_sizes.agg(count("*").cast("double")).scalar()
    return (
        pairs.withColumn(
            "together",
            support + or_zero(array_size(array_intersect("largest_a", "largest_b"))),
        )
        .filter(support >= least("needed_a", "needed_b"))
        .select("ticker_a", "ticker_b", support, "holders_a", "holders_b")
        .withColumn(
            "lift",
            support
            * portfolio_count
            / (col("holders_a").cast("double") * col("holders_b")),
        )
    )


def _tile_baskets(holdings: DataFrame, basket_sizes: DataFrame) -> DataFrame:
    return split_into_tiles(
        holdings.join(basket_sizes, "portfolio_id"), ["portfolio_id"], "ticker", "size"
    )


def _generate_basket_pairs(tiles: DataFrame) -> DataFrame:
    """Generate all `first, second` pairs in the tiled baskets. `weight` is the number of baskets a row represents."""
    intra_tile_pairs = generate_pairs_within_tiles(
        tiles.groupBy("members").agg(count("*").alias("weight"))
    )
    cross_tile_pairs = generate_pairs_between_tiles(tiles, ["portfolio_id"]).select(
        lit(1).alias("weight"), "first", "second"
    )
    return intra_tile_pairs.unionByName(cross_tile_pairs)


def _generate_candidate_pairs(tickers: DataFrame, tiles: DataFrame) -> DataFrame:
    """Generate pairs that could meet a ticker's minimum support in the largest baskets alone.

    Their weight is 0 because the subsequent lookup supplies their counts.
    """
    remaining_baskets = explode(
        F.slice("largest", col("needed"), array_size("largest"))
    )
    holdings = tickers.select("ticker", remaining_baskets.alias("portfolio_id"))
    candidate_tiles = _tile_baskets(holdings, count_tickers(holdings)).select(
        "portfolio_id", col("members").alias("others")
    )
    pairs = explode_tile_pairs(tiles.join(candidate_tiles, "portfolio_id")).filter(
        col("first") != col("second")
    )
    return pairs.select(lit(0).alias("weight"), "first", "second")
