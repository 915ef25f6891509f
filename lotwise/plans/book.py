"""Book-level queries: totals across all portfolios, and relationships between portfolios and between tickers."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import book, co_holding, copies, frequent_sets, links, similarity
from lotwise.operators.bars import weekly_bars
from lotwise.plans.inputs import (
    load_positions_and_bars,
    load_positions_and_quotes,
    load_weekly_returns,
)
from lotwise.sources.tables import DAILY_QUOTES, POSITIONS, RECIPIENTS


def ticker_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's total exposure across all portfolios, and its largest holder."""
    return book.compute_ticker_exposure(*load_positions_and_quotes(spark, data_dir))


def market_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best- and worst-performing held tickers per week and asset type."""
    return book.rank_market_movers(*load_positions_and_bars(spark, data_dir))


def broker_asset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly value, return and portfolio count by broker and asset type, with all subtotals."""
    bars = weekly_bars(DAILY_QUOTES.read(spark, data_dir))
    return book.compute_broker_asset_totals(
        POSITIONS.read(spark, data_dir, "broker"), bars
    )


def recipient_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate portfolios into one row per recipient address and week."""
    return book.build_recipient_digest(
        load_weekly_returns(spark, data_dir), RECIPIENTS.read(spark, data_dir)
    )


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct holders for each ticker, asset type and broker."""
    return book.approx_distinct_holders(POSITIONS.read(spark, data_dir, "broker"))


def approx_popular_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers with the most lots, whose quotes should be fetched and validated first."""
    return book.find_popular_tickers(POSITIONS.read(spark, data_dir))


def co_held_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs that co-occur in portfolios, with the lift of each pair."""
    return co_holding.find_co_held_tickers(POSITIONS.read(spark, data_dir))


def frequent_ticker_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of tickers, of any size, across portfolios."""
    return frequent_sets.mine_frequent_ticker_sets(POSITIONS.read(spark, data_dir))


def duplicate_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portfolios that hold exactly the same lots as another portfolio."""
    return copies.find_duplicate_portfolios(POSITIONS.read(spark, data_dir))


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portfolio pairs whose ticker sets have high Jaccard similarity."""
    return similarity.find_similar_portfolios(POSITIONS.read(spark, data_dir))


def linked_portfolio_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group portfolios into connected components linked by shared accounts or recipient addresses."""
    positions = POSITIONS.read(spark, data_dir, "broker", "account_no")
    return links.group_linked_portfolios(positions, RECIPIENTS.read(spark, data_dir))
