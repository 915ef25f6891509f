"""Query plans for the weekly report's tables, formatted rows and outbox.

Tables cover the full history unless `start` and `end` restrict the quotes to an inclusive date range.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import reporting
from lotwise.operators import (
    backtest,
    coverage,
    rendering,
    reports,
    requests,
    valuation,
)
from lotwise.operators.bars import filter_quotes_to_window
from lotwise.operators.ranking import TOP_N_MOVERS
from lotwise.operators.valuation import REPORT_KEY
from lotwise.plans import PERIOD_END, PERIOD_START, RUN_DATE, SENDER
from lotwise.plans.inputs import (
    load_positions_and_bars,
    load_positions_and_quotes,
    load_returns_and_index_bars,
    load_repartitioned_positions_and_bars,
    load_window_report_lines,
)
from lotwise.sources.tables import POSITIONS, RECIPIENTS, REPORT_RUNS, TICKER_CHANGES
from lotwise.workspace import new_scratch_path

DateBound = date | None


def weekly_report_outbox(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the Saturday job, producing one HTML report with its recipient per stored portfolio."""
    outbox = reporting.run_weekly_report(
        spark, data_dir, new_scratch_path(spark, "report"), run_date, SENDER
    )
    return outbox.drop("return_pct", "upload_id")


def workbooks_to_outbox(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the Saturday job from raw files, using each portfolio's latest readable workbook."""
    outbox = reporting.run_workbook_report(
        spark, data_dir, new_scratch_path(spark, "report"), run_date, SENDER
    )
    return outbox.select(*REPORT_KEY, "upload_id", "recipient", "return_pct", "html")


def outbox_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill reports still pending after interrupted or missed runs."""
    outbox = reporting.run_catch_up(
        spark, data_dir, new_scratch_path(spark, "report"), run_date, SENDER
    )
    return outbox.select(*REPORT_KEY, "recipient", "heading", "return_pct", "html")


def report_table_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the rows of the week's five report tables, formatted for display."""
    return rendering.format_lines(
        load_window_report_lines(spark, data_dir, run_date)
    ).select(
        "portfolio_id",
        "section",
        "rank",
        "label",
        "asset_type",
        "money_text",
        "percent_text",
        "colour",
    )


def period_report_tables(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = PERIOD_START,
    end: DateBound = PERIOD_END,
) -> DataFrame:
    """Write and return the unrounded rows of all five tables for each week in a period (default: May 2024)."""
    return reporting.store_period_tables(
        spark, data_dir, new_scratch_path(spark, "period"), start, end
    )


def enrich_positions(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Enrich each lot with its weekly return, close and dividends."""
    return valuation.enrich_positions(
        *load_repartitioned_positions_and_bars(spark, data_dir, start, end)
    )


def benchmark_summary(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Rank each portfolio's weekly return against the two benchmark indices."""
    return reports.benchmark_summary(
        *load_returns_and_index_bars(spark, data_dir, start, end)
    )


def movers_report(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = None,
    end: DateBound = None,
    top: int = TOP_N_MOVERS,
) -> DataFrame:
    """Return the top gainers and losers per portfolio and week (three of each by default)."""
    return reports.movers_report(
        reports.build_priced_holdings(
            *load_positions_and_bars(spark, data_dir, start, end)
        ),
        top,
    )


def movers_backtest(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = None,
    end: DateBound = None,
    top: int = TOP_N_MOVERS,
) -> DataFrame:
    """Backtest holding each week's top gainers or losers for the next week against an all-holdings baseline."""
    return backtest.backtest_movers(
        *load_positions_and_bars(spark, data_dir, start, end), top
    )


def holdings_report(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """List holdings with their price and return per portfolio and week, ranked by descending return."""
    positions, bars = load_positions_and_bars(spark, data_dir, start, end)
    return reports.holdings_report(
        reports.build_priced_holdings(positions, bars, unread=["dividends"])
    )


def dividends_report(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """List dividend-paying holdings and their yields per portfolio and week."""
    positions, bars = load_positions_and_bars(spark, data_dir, start, end)
    return reports.build_dividends_report(
        reports.build_priced_holdings(positions, reports.filter_dividend_payers(bars))
    )


def holdings_collapsed_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group holdings by asset type and return instead of ticker, counting the tickers in each group."""
    return reports.collapse_holdings_by_return(
        *load_positions_and_bars(spark, data_dir)
    )


def requested_run_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio and index returns over each report request's five-day window."""
    return requests.compute_requested_run_returns(
        REPORT_RUNS.read(spark, data_dir), *load_positions_and_quotes(spark, data_dir)
    )


def unpriced_holdings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find unpriced holdings excluded from the week's report, with the reason for each."""
    positions, quotes = load_positions_and_quotes(spark, data_dir)
    ticker_changes = TICKER_CHANGES.read(spark, data_dir)
    return coverage.unpriced_holdings(
        positions, filter_quotes_to_window(quotes, run_date), quotes, ticker_changes
    )


def undeliverable_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portfolios whose report is undeliverable because they lack holdings or a valid email address."""
    return coverage.find_undeliverable_portfolios(
        POSITIONS.read(spark, data_dir), RECIPIENTS.read(spark, data_dir)
    )
