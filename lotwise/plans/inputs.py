"""Input loaders shared by the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators.bars import (
    build_index_bars,
    filter_quotes_by_date,
    filter_quotes_to_window,
    weekly_bars,
)
from lotwise.operators.exports import extract_typed_lots
from lotwise.operators.reports import build_priced_holdings, build_report_lines
from lotwise.operators.skew import ensure_min_parallelism
from lotwise.operators.valuation import compute_portfolio_returns
from lotwise.sources.tables import DAILY_QUOTES, POSITIONS, SHEET_ROWS


def load_positions_and_quotes(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load positions and daily quotes, optionally filtering the quotes to a date range."""
    return POSITIONS.read(spark, data_dir), filter_quotes_by_date(
        DAILY_QUOTES.read(spark, data_dir), start, end
    )


def load_positions_and_bars(
    spark: SparkSession, data_dir: str, *date_range: date | None
) -> tuple[DataFrame, DataFrame]:
    """Load positions and weekly bars."""
    positions, quotes = load_positions_and_quotes(spark, data_dir, *date_range)
    return positions, weekly_bars(quotes)


def load_repartitioned_positions_and_bars(
    spark: SparkSession, data_dir: str, *date_range: date | None
) -> tuple[DataFrame, DataFrame]:
    """Load positions and weekly bars, repartitioning a small positions table across all cores.

    Intended for queries that fan out lots by week without a shuffle.
    """
    positions, bars = load_positions_and_bars(spark, data_dir, *date_range)
    return ensure_min_parallelism(positions), bars


def load_weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load positions and bars, and compute each portfolio's weekly value and return."""
    return compute_portfolio_returns(*load_positions_and_bars(spark, data_dir))


def load_returns_and_index_bars(
    spark: SparkSession, data_dir: str, *date_range: date | None
) -> tuple[DataFrame, DataFrame]:
    """Load weekly portfolio returns and benchmark index bars."""
    positions, quotes = load_positions_and_quotes(spark, data_dir, *date_range)
    return compute_portfolio_returns(positions, weekly_bars(quotes)), build_index_bars(
        quotes
    )


def load_window_report_lines(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Build each portfolio's report lines for the reporting window of `run_date`."""
    positions, quotes = load_positions_and_quotes(spark, data_dir)
    quotes = filter_quotes_to_window(quotes, run_date)
    return build_report_lines(
        build_priced_holdings(positions, weekly_bars(quotes)), build_index_bars(quotes)
    )


def load_exported_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed lots from all dated exports."""
    return extract_typed_lots(SHEET_ROWS.read(spark, data_dir))
