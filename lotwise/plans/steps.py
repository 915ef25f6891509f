"""Individual weekly report steps, each run on the full tables, for tracing a value back to its inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotwise.functions import dates, display, numbers, text
from lotwise.jobs.reporting import run_weekly_report
from lotwise.operators import (
    bars,
    exports,
    holdings,
    ranking,
    rendering,
    reports,
    valuation,
)
from lotwise.operators.bars import BAR_KEY
from lotwise.operators.reports import HOLDING_KEY
from lotwise.operators.valuation import LOT_COLUMNS, REPORT_KEY
from lotwise.plans import RUN_DATE, SENDER
from lotwise.plans.inputs import (
    load_positions_and_bars,
    load_positions_and_quotes,
    load_returns_and_index_bars,
    load_repartitioned_positions_and_bars,
    load_weekly_returns,
    load_window_report_lines,
)
from lotwise.sources import panels, workbooks
from lotwise.sources.tables import (
    DAILY_QUOTES,
    POSITIONS,
    PRICE_PANELS,
    REPORT_RUNS,
    SHEET_ROWS,
    WORKBOOKS,
)
from lotwise.workspace import materialize, new_scratch_path

RANKED = [*REPORT_KEY, *HOLDING_KEY, "return_pct", "rank"]
NOT_RANKED = ("close", "dividends")


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sheets of all uploads by header name, keeping lot fields as strings."""
    sheet_rows = exports.union_sheets(
        workbooks.scan_workbooks(WORKBOOKS.read(spark, data_dir)).cells
    )
    return exports.project_columns(sheet_rows).drop("cells")


def tag_asset_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each exported row with the asset type from its sheet name."""
    return exports.tag_asset_type(SHEET_ROWS.read(spark, data_dir)).select(
        *exports.LOT_KEY
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lot fields from each exported row under their canonical column names."""
    return exports.project_columns(SHEET_ROWS.read(spark, data_dir)).select(
        *exports.SHEET_ROW_KEY, *exports.HEADERS
    )


def held_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio ID and ticker of each lot with a non-null ticker."""
    return holdings.filter_lots_with_ticker(POSITIONS.read(spark, data_dir)).select(
        "portfolio_id", "ticker"
    )


def to_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lot's ticker to the symbol used to look up its quotes."""
    return held_tickers(spark, data_dir).withColumn("symbol", text.to_symbol("ticker"))


def to_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each quoted symbol to the ticker displayed in reports."""
    symbols = DAILY_QUOTES.read(spark, data_dir).select("symbol").distinct()
    return symbols.withColumn("ticker", text.to_ticker("symbol"))


def report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each requested run's report window."""
    start, end = dates.report_window(col("requested_at").cast("date"))
    runs = REPORT_RUNS.read(spark, data_dir)
    return runs.select(
        "run_id", start.alias("period_start"), end.alias("period_end")
    ).distinct()


def scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily quotes for all held symbols."""
    positions, quotes = load_positions_and_quotes(spark, data_dir)
    return bars.scan_held_quotes(quotes, positions)


def scan_benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily quotes for the two benchmark indices."""
    return bars.scan_benchmark_quotes(DAILY_QUOTES.read(spark, data_dir)).drop(
        "dividends"
    )


def unpivot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each valid wide-format price panel to one row per week, symbol and field."""
    return panels.unpivot_quotes(
        panels.parse_panels(PRICE_PANELS.read(spark, data_dir))
    )


def weekly_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum dividends per symbol and week, including weeks without a bar."""
    return bars.sum_weekly_dividends(DAILY_QUOTES.read(spark, data_dir))


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's adjusted weekly open and close, including incomplete bars."""
    adjusted_bars = bars.adjust_prices(
        bars.resample_weekly(DAILY_QUOTES.read(spark, data_dir))
    )
    return adjusted_bars.select(*BAR_KEY, "open", "close")


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop weekly bars that are missing an adjusted open or close."""
    return bars.drop_incomplete_bars(adjust_prices(spark, data_dir))


def weekly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each bar's weekly return alongside its adjusted open and close."""
    return bars.add_weekly_return(drop_incomplete_bars(spark, data_dir))


def classify_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bar's return as up, down or flat."""
    trend = numbers.classify_return("return_pct").alias("trend")
    return _load_weekly_bars(spark, data_dir).select(*BAR_KEY, "return_pct", trend)


def dividend_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter weekly bars to those with a dividend."""
    return reports.filter_dividend_payers(_load_weekly_bars(spark, data_dir)).select(
        *BAR_KEY, "close", "dividends"
    )


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield for each bar with a dividend."""
    return reports.add_dividend_yield(dividend_payers(spark, data_dir))


def join_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lot to its weekly returns."""
    return valuation.join_returns(
        *load_repartitioned_positions_and_bars(spark, data_dir)
    ).select(*LOT_COLUMNS, "return_pct")


def join_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lot to its weekly returns, then to its weekly closing prices."""
    positions, weekly_bars = load_repartitioned_positions_and_bars(spark, data_dir)
    weekly_bars = materialize(weekly_bars)
    joined = valuation.join_close(
        valuation.join_returns(positions, weekly_bars), weekly_bars
    )
    return joined.select(*LOT_COLUMNS, "return_pct", "close")


def join_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lot to its weekly returns, then to its weekly dividends."""
    positions, weekly_bars = load_repartitioned_positions_and_bars(spark, data_dir)
    weekly_bars = materialize(weekly_bars)
    joined = valuation.join_dividends(
        valuation.join_returns(positions, weekly_bars), weekly_bars
    )
    return joined.select(*LOT_COLUMNS, "return_pct", "dividends")


def position_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's market value at each weekly close."""
    enriched = valuation.enrich_positions(
        *load_repartitioned_positions_and_bars(spark, data_dir)
    )
    return valuation.position_value(enriched).select(*LOT_COLUMNS, "market_value")


def position_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's weekly weight as a fraction of portfolio value."""
    return valuation.compute_position_weights(
        *load_positions_and_bars(spark, data_dir)
    ).select(*LOT_COLUMNS, "weight")


def weighted_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's contribution to its portfolio's weekly return."""
    return valuation.compute_position_weights(
        *load_positions_and_bars(spark, data_dir)
    ).select(*LOT_COLUMNS, "contribution_pct")


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's total value at each weekly close."""
    return load_weekly_returns(spark, data_dir).select(*REPORT_KEY, "total_value")


def portfolio_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's value-weighted weekly return."""
    return load_weekly_returns(spark, data_dir).select(*REPORT_KEY, "return_pct")


def append_portfolio_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each portfolio's return row to the weekly index returns."""
    returns, index_bars = load_returns_and_index_bars(spark, data_dir)
    return reports.append_portfolio_row(index_bars, returns).drop("rank")


def distinct_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lots to one row per portfolio, week and holding."""
    return _listed(spark, data_dir, "close", "return_pct")


def distinct_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly dividend per unit for each deduplicated holding."""
    return _listed(spark, data_dir, "close", "dividends")


def rank_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank holdings by descending return within each portfolio and week."""
    return _load_priced_holdings(spark, data_dir, NOT_RANKED).ranked().select(RANKED)


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three holdings with the highest returns per portfolio and week."""
    priced_holdings = _load_priced_holdings(spark, data_dir, NOT_RANKED)
    return priced_holdings.apply(
        lambda df, _: ranking.top_gainers(df, REPORT_KEY, HOLDING_KEY)
    ).select(RANKED)


def top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three holdings with the lowest returns per portfolio and week."""
    priced_holdings = _load_priced_holdings(spark, data_dir, NOT_RANKED)
    return priced_holdings.apply(
        lambda df, _: ranking.top_losers(df, REPORT_KEY, HOLDING_KEY)
    ).select(RANKED)


def round_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each bar's close and return to the report's display precision."""
    rounded_columns = (
        display.round_display(measure).alias(measure)
        for measure in ("close", "return_pct")
    )
    return _load_weekly_bars(spark, data_dir).select(*BAR_KEY, *rounded_columns)


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bar's return as a percentage string for the report."""
    return _load_weekly_bars(spark, data_dir).select(
        *BAR_KEY, display.format_percent("return_pct").alias("return_text")
    )


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bar's close and dividends as currency strings for the report."""
    return _load_weekly_bars(spark, data_dir).select(
        *BAR_KEY,
        display.format_money("close").alias("close_text"),
        display.format_money("dividends", rounded=False).alias("dividends_text"),
    )


def format_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each requested run's date range for the report heading."""
    period = display.format_period("period_start", "period_end").alias("period")
    return report_window(spark, data_dir).select("run_id", period)


def render_table(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Render each portfolio's dividend table for the report week as HTML."""
    lines = load_window_report_lines(spark, data_dir, run_date)
    section = reports.Section.DIVIDENDS
    title, headers = rendering.TABLES[section]
    columns_by_header = dict(
        zip(headers, ["label", "asset_type", "money_text", "percent_text"], strict=True)
    )
    formatted_lines = rendering.format_lines(
        lines.filter(col("section") == section.value)
    )
    return rendering.render_table(
        formatted_lines, title, columns_by_header, reports=lines
    )


def render_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Render the week's full report for each portfolio, including those without a recipient."""
    heading = display.format_period(*dates.report_window(lit(run_date)))
    return rendering.render_report(
        load_window_report_lines(spark, data_dir, run_date), heading
    )


def write_outbox(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the weekly report and return the email metadata written to the outbox."""
    outbox = run_weekly_report(
        spark, data_dir, new_scratch_path(spark, "report"), run_date, SENDER
    )
    return outbox.select(*REPORT_KEY, "sender", "recipient", "subject", "content_type")


def _load_priced_holdings(
    spark: SparkSession, data_dir: str, unread: tuple[str, ...]
) -> reports.PricedHoldings:
    return reports.build_priced_holdings(
        *load_positions_and_bars(spark, data_dir), unread=unread
    )


def _listed(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    priced_holdings = reports.build_priced_holdings(
        *load_positions_and_bars(spark, data_dir), by_portfolio=False
    )
    return priced_holdings.apply(
        lambda df, _: df.select(*REPORT_KEY, *HOLDING_KEY, *measures)
    )


def _load_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.weekly_bars(DAILY_QUOTES.read(spark, data_dir))
