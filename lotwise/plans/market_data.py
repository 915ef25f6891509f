"""Market data queries: build, merge and validate quotes and bars, and compute per-symbol statistics."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import market_data as jobs
from lotwise.operators import coverage, quote_quality, symbol_stats
from lotwise.plans.inputs import load_positions_and_quotes
from lotwise.sources.tables import DAILY_QUOTES
from lotwise.workspace import new_scratch_path


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write adjusted weekly bars and return the stored table."""
    return jobs.store_weekly_bars(spark, data_dir, new_scratch_path(spark, "bars"))


def held_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols to download across all portfolios, with each symbol's latest quote date."""
    return coverage.held_symbols(*load_positions_and_quotes(spark, data_dir))


def unpivot_price_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot archived wide-format downloads into one bar per symbol and week."""
    return jobs.import_price_panels(spark, data_dir, new_scratch_path(spark, "panels"))


def backfill_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weekly bar history from daily quotes and archived downloads, flagging conflicting downloads."""
    return jobs.backfill_bars(spark, data_dir, new_scratch_path(spark, "bars"))


def merge_quote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new, late and corrected quotes into the daily history and return the result."""
    return jobs.merge_feed(spark, data_dir, new_scratch_path(spark, "quotes"))


def refresh_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored bars from the feed and return those inserted, updated or deleted."""
    return jobs.refresh_bars(spark, data_dir, new_scratch_path(spark, "bars"))


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily quotes and return every rule violation."""
    return jobs.screen_quotes(spark, data_dir, new_scratch_path(spark, "quotes"))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading days on which a symbol has no valid price."""
    return quote_quality.find_quote_gaps(DAILY_QUOTES.read(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each symbol's daily returns."""
    return quote_quality.detect_price_spikes(DAILY_QUOTES.read(spark, data_dir))


def rebuild_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute dividend-adjusted closes from raw closes and flag mismatches with the provider's values."""
    return quote_quality.rebuild_adjusted_close(DAILY_QUOTES.read(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling-window and exponentially weighted volatility per symbol and day."""
    return symbol_stats.compute_rolling_volatility(DAILY_QUOTES.read(spark, data_dir))


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 13-week dividend yield at each week's price."""
    return symbol_stats.compute_trailing_dividend_yield(
        DAILY_QUOTES.read(spark, data_dir)
    )


def index_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's sensitivity to the domestic and foreign benchmark indices."""
    return symbol_stats.compute_index_sensitivity(DAILY_QUOTES.read(spark, data_dir))
