"""Lots and holdings. A lot is a row of the positions table; a holding aggregates a portfolio's lots of one ticker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit

from lotwise.functions.numbers import finite, is_finite, is_positive
from lotwise.operators.skew import split_hot_keys


def filter_lots_with_ticker(positions: DataFrame) -> DataFrame:
    """Return the lots that have a ticker, including duplicates. Rows without one are totals, bonds and the like."""
    return positions.filter(col("ticker").isNotNull())


def clean_lots(positions: DataFrame) -> DataFrame:
    """Return the lots that have a ticker, replacing NaN and infinite quantities with null."""
    return filter_lots_with_ticker(positions).withColumn("quantity", finite("quantity"))


def distinct_tickers(positions: DataFrame) -> DataFrame:
    """Return the distinct `portfolio_id, ticker` pairs."""
    return (
        filter_lots_with_ticker(positions).select("portfolio_id", "ticker").distinct()
    )


def count_holders(portfolio_tickers: DataFrame) -> DataFrame:
    """Count the portfolios per ticker as `holders`, given distinct `portfolio_id, ticker` pairs."""
    return portfolio_tickers.groupBy("ticker").agg(count("*").alias("holders"))


def count_tickers(portfolio_tickers: DataFrame) -> DataFrame:
    """Count the tickers per portfolio as `size`, given distinct `portfolio_id, ticker` pairs."""
    return portfolio_tickers.groupBy("portfolio_id").agg(count("*").alias("size"))


def merge_lots(
    positions: DataFrame, *by: str, carry: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Aggregate lots into one holding per portfolio, ticker and `by`, counting `lots` and summing finite quantities.

    Lots are partially aggregated before the shuffle, so a very large portfolio or a heavily duplicated lot does not
    skew later stages. `quantity` is null if no lot has a finite one. Columns in `carry` are passed through and must
    be equal for all lots of a holding.

    If `tasks` is set, lots are repartitioned by portfolio into that many partitions and aggregated there, so the caller
    can bound the holdings each task keeps in memory. Only hot portfolios are then aggregated before the shuffle.
    """
    group_keys = ["portfolio_id", "ticker", *by]
    lots = filter_lots_with_ticker(positions)
    lot_count = count("*")
    if tasks:
        regular_lots, hot_lots = split_hot_keys(lots, "portfolio_id", tasks)
        counted_lots = regular_lots.select(
            *group_keys, "quantity", lit(1).alias("lots"), *carry
        )
        if hot_lots is not None:
            counted_lots = counted_lots.union(merge_lots(hot_lots, *by, carry=carry))
        lots = counted_lots.repartition(tasks, "portfolio_id")
        lot_count = F.sum("lots")
    carry_aggs = (first(column).alias(column) for column in carry)
    return lots.groupBy(group_keys).agg(
        F.sum(finite("quantity")).alias("quantity"),
        lot_count.alias("lots"),
        *carry_aggs
    )


def aggregate_known_holdings(positions: DataFrame) -> DataFrame:
    """Aggregate lots with a finite quantity into holdings, including short positions."""
    return merge_lots(positions.filter(is_finite("quantity")))


def long_holdings(positions: DataFrame, *by: str) -> DataFrame:
    """Aggregate lots with a positive quantity into holdings."""
    return merge_lots(positions.filter(is_positive("quantity")), *by)
