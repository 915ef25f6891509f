"""Queries that run each streaming job over all available input and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.streaming.closed_weeks import ClosedWeekBars
from lotwise.streaming.feed_health import FeedHealth
from lotwise.streaming.quotes import (
    DividendNotices,
    LatestPrices,
    PortfolioReturns,
    WeeklyBars,
)
from lotwise.streaming.requests import OutdatedRuns, RequestedReports, RunQueue
from lotwise.streaming.uploads import WorkbookPositions
from lotwise.workspace import new_scratch_path


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly bars updated incrementally from the quote feed, including the week in progress."""
    return WeeklyBars.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_closed_week_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized weekly bars, each emitted once after a one-day grace period for late quotes."""
    return ClosedWeekBars.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close and daily change for each symbol."""
    return LatestPrices.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-to-date value and return for each portfolio."""
    return PortfolioReturns.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_dividend_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notice per holder for each dividend in the feed."""
    return DividendNotices.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics for redelivered, invalid and late feed messages."""
    return FeedHealth.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_workbook_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current holdings from each portfolio's latest readable workbook."""
    return WorkbookPositions.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_run_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate report requests into one queued job per portfolio and run date, with sender and recipient."""
    return RunQueue.run(spark, data_dir, new_scratch_path(spark, "stream"))


def requests_to_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an HTML report email for each portfolio's first request of each day."""
    return RequestedReports.run(
        spark, data_dir, new_scratch_path(spark, "stream")
    ).drop("subject", "content_type")


def stream_outdated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report runs that are stale because quotes for their window arrived after the request."""
    return OutdatedRuns.run(spark, data_dir, new_scratch_path(spark, "stream"))
