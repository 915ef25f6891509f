"""Weekly report jobs that write addressed HTML emails to an outbox table. A separate system handles delivery.

Reports built from stored holdings and from workbooks use separate outboxes. A run on any day other than Saturday does
not cover a complete week, so it writes to its own outboxes and does not overwrite complete reports.

With `merged`, a job reads holdings and quotes from the tables that `replace_snapshots` and `merge_feed` maintain in the
output directory, if they exist, so its results reflect the latest exports and corrections.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, greatest, least, lit

from lotwise.functions.dates import (
    friday_of,
    is_whole_week,
    last_friday_before,
    report_window,
    monday_of,
    weeks_in_window,
)
from lotwise.functions.display import format_period
from lotwise.functions.text import is_non_empty
from lotwise.jobs.holdings import read_uploads
from lotwise.jobs.outputs import Outputs
from lotwise.operators.bars import (
    build_index_bars,
    get_quoted_weeks,
    filter_quotes_by_date,
    filter_quotes_to_window,
    scan_held_quotes,
    scan_benchmark_quotes,
    weekly_bars,
)
from lotwise.operators.calendar import collect_distinct_weeks, create_weeks_df
from lotwise.operators.exports import (
    LOT_HEADERS,
    get_latest_uploads,
    extract_typed_lots,
    extract_workbook_lots,
)
from lotwise.operators.holdings import clean_lots, merge_lots
from lotwise.operators.market import TICKER_WEEK
from lotwise.operators.month_end import monthly_statements
from lotwise.operators.rendering import CONTENT_TYPE, SUBJECT, render_report
from lotwise.operators.reports import PricedHoldings, build_report_lines
from lotwise.operators.skew import ensure_min_parallelism
from lotwise.operators.valuation import portfolio_values, build_weekly_market
from lotwise.session import compute_num_partitions
from lotwise.sinks.keyed_table import KeyedTable
from lotwise.sinks.weekly_table import WeeklyTable
from lotwise.sources.tables import (
    DAILY_QUOTES,
    POSITIONS,
    RECIPIENTS,
    SHEET_ROWS,
    InputTable,
)
from lotwise.sources.workbooks import scan_workbooks
from lotwise.workspace import materialize

# A holding takes a few bytes in a shuffle, but about 2 KB in the task that ranks, renders and writes it.
HOLDINGS_PER_TASK = 100_000


def run_weekly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    sender: str,
    merged: bool = False,
    held_only: bool = False,
) -> DataFrame:
    """Write a report for every stored portfolio, covering the five days before the run date.

    Returns the stored messages. A rerun overwrites its entire week and preserves other weeks. With `held_only`, bars
    are built only for held symbols, which is faster when they are a small fraction of the market.
    """
    outputs = Outputs(spark, output_dir)
    positions = _read_merged_or_source(POSITIONS, data_dir, outputs.holdings, merged)
    quotes = _read_merged_or_source(
        DAILY_QUOTES, data_dir, outputs.quote_history, merged
    )
    recipients = RECIPIENTS.read(spark, data_dir)
    num_partitions = _estimate_render_partitions(positions)
    # Rendering reuses the partitions of the recipients join, so adaptive query execution must not coalesce them.
    holdings = merge_lots(positions, "asset_type", tasks=num_partitions)
    reports = _build_window_reports(
        _join_recipients(holdings, recipients),
        quotes,
        run_date,
        num_partitions,
        held_only,
    )
    return write_outbox(
        build_email_messages(reports, sender),
        outputs.of_run(run_date).outbox,
        weeks_in_window(run_date),
    )


def run_workbook_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    sender: str,
    workbook_dir: str | None = None,
    merged: bool = False,
) -> DataFrame:
    """Write the weekly report from each portfolio's latest readable workbook, and quarantine unreadable ones.

    Workbooks come from the uploads table, or from the files in `workbook_dir`. Only the symbols in them are priced.
    """
    outputs = Outputs(spark, output_dir)
    quotes = _read_merged_or_source(
        DAILY_QUOTES, data_dir, outputs.quote_history, merged
    )
    recipients = RECIPIENTS.read(spark, data_dir)
    scanned = scan_workbooks(read_uploads(spark, data_dir, workbook_dir), LOT_HEADERS)
    outputs.unreadable_uploads.upsert(scanned.unreadable, replacing=scanned.readable)
    holdings = merge_lots(
        extract_workbook_lots(scanned.cells, get_latest_uploads(scanned.readable)),
        "asset_type",
        "upload_id",
    )
    recipient_holdings = materialize(_join_recipients(holdings, recipients))
    num_partitions = _estimate_render_partitions(recipient_holdings)
    reports = _build_window_reports(
        recipient_holdings,
        quotes,
        run_date,
        num_partitions,
        held_only=True,
        carry=["upload_id"],
    )
    messages = build_email_messages(reports, sender)
    return write_outbox(
        messages, outputs.of_run(run_date).workbook_outbox, weeks_in_window(run_date)
    )


def run_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    sender: str,
    merged: bool = False,
) -> DataFrame:
    """Backfill reports for all complete weeks after each recipient's `last_sent_week`.

    Returns the full outbox, whose other messages are unchanged. Current holdings are used for past weeks too.
    """
    outputs = Outputs(spark, output_dir)
    cutoff_date = lit(last_friday_before(run_date))
    holdings = merge_lots(
        _read_merged_or_source(POSITIONS, data_dir, outputs.holdings, merged),
        "asset_type",
    )
    quotes = _read_merged_or_source(
        DAILY_QUOTES, data_dir, outputs.quote_history, merged
    ).filter(col("trade_date") <= cutoff_date)
    due_recipients = RECIPIENTS.read(spark, data_dir, "last_sent_week").filter(
        _is_report_due(monday_of(cutoff_date))
    )
    market = build_weekly_market(weekly_bars(quotes), "dividends")
    due_holdings = market.in_weeks(
        _join_recipients(holdings, due_recipients),
        date_add("last_sent_week", 1),
        cutoff_date,
    )
    heading = format_period("week_start", friday_of("week_start"))
    reports = _render_reports(
        PricedHoldings.of(
            due_holdings, market, TICKER_WEEK, _estimate_render_partitions(due_holdings)
        ),
        quotes,
        heading,
    )
    outputs.outbox.upsert(build_email_messages(reports, sender))
    return outputs.outbox.read()


def store_portfolio_values(
    spark: SparkSession, data_dir: str, output_dir: str, merged: bool = False
) -> DataFrame:
    """Write each portfolio's weekly value and return, overwriting weeks that have held-symbol or index quotes."""
    outputs = Outputs(spark, output_dir)
    positions = _read_merged_or_source(POSITIONS, data_dir, outputs.holdings, merged)
    quotes = _read_merged_or_source(
        DAILY_QUOTES, data_dir, outputs.quote_history, merged
    )
    weeks_to_overwrite = _get_weeks_to_overwrite(
        scan_held_quotes(quotes, positions), quotes
    )
    outputs.portfolio_values.replace_weeks(
        portfolio_values(positions, weekly_bars(quotes)), weeks_to_overwrite
    )
    return outputs.portfolio_values.read()


def store_period_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    merged: bool = False,
) -> DataFrame:
    """Write the enriched lots and the five report tables of every portfolio for each week of a period.

    `start` and `end` are inclusive, and None means unbounded. Only held-symbol and index quotes within the period are
    used, so the first and last weeks may not be a `whole_week`. Weeks with such quotes are overwritten and others are
    preserved, but a partial week never overwrites a complete one. Returns the stored report tables for these weeks.
    """
    outputs = Outputs(spark, output_dir)
    positions = _read_merged_or_source(POSITIONS, data_dir, outputs.holdings, merged)
    quotes = filter_quotes_by_date(
        _read_merged_or_source(DAILY_QUOTES, data_dir, outputs.quote_history, merged),
        start,
        end,
    )
    held_quotes = scan_held_quotes(
        quotes, materialize(positions.select("ticker").distinct())
    )
    market = build_weekly_market(weekly_bars(held_quotes), "dividends")
    lots = market.join(ensure_min_parallelism(clean_lots(positions)))
    report_lines = build_report_lines(
        PricedHoldings.of(merge_lots(positions, "asset_type"), market),
        build_index_bars(quotes),
    )

    whole_week = is_whole_week("week_start", start, end)
    is_complete_by_week = dict(
        _get_weeks_to_overwrite(held_quotes, quotes)
        .select("week_start", whole_week)
        .collect()
    )
    _overwrite_weeks_preserving_complete(
        outputs.period_lots,
        lots.withColumn("whole_week", whole_week),
        is_complete_by_week,
    )
    report_tables = report_lines.withColumnRenamed("percent", "value_pct").withColumn(
        "whole_week", whole_week
    )
    _overwrite_weeks_preserving_complete(
        outputs.period_tables, report_tables, is_complete_by_week
    )
    return outputs.period_tables.read(is_complete_by_week)


def close_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    merged: bool = False,
) -> DataFrame:
    """Write every portfolio's monthly statements from its dated exports.

    `start` and `end` can be any dates in the first and last months to close. Months for which the run produces
    statements are fully overwritten in one atomic write, and others are preserved. Returns all stored statements.
    """
    outputs = Outputs(spark, output_dir)
    lots = materialize(
        extract_typed_lots(SHEET_ROWS.read(spark, data_dir)).drop(
            "asset_type", "row_no"
        )
    )
    quotes = _read_merged_or_source(
        DAILY_QUOTES, data_dir, outputs.quote_history, merged
    )
    outputs.monthly_statements.upsert(monthly_statements(lots, quotes, start, end))
    return outputs.monthly_statements.read()


def build_email_messages(
    reports: DataFrame, sender: str, subject: str = SUBJECT
) -> DataFrame:
    """Add sender, subject and content type columns to rendered reports, plus a null `upload_id` if it is missing."""
    if not sender:
        raise ValueError("Reports need a sender address")
    message_cols = {
        "sender": lit(sender),
        "subject": lit(subject),
        "content_type": lit(CONTENT_TYPE),
    }
    if "upload_id" not in reports.columns:
        message_cols["upload_id"] = lit(None).cast("bigint")
    return reports.withColumns(message_cols)


def write_outbox(
    messages: DataFrame, outbox: WeeklyTable, weeks: list[date]
) -> DataFrame:
    """Overwrite the given weeks of the outbox with `messages` and return the stored rows."""
    outbox.replace_weeks(messages, create_weeks_df(outbox.spark, weeks))
    return outbox.read(weeks)


def _get_weeks_to_overwrite(held_quotes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return weeks with held-symbol or benchmark quotes. A quote for any other symbol must not clear a stored week."""
    return get_quoted_weeks(held_quotes.unionByName(scan_benchmark_quotes(quotes)))


def _overwrite_weeks_preserving_complete(
    table: WeeklyTable, df: DataFrame, is_complete_by_week: Mapping[date, bool]
) -> None:
    """Overwrite the weeks in `is_complete_by_week`, skipping any that are partial in `df` but complete in the table."""
    partial_weeks = [
        week for week, is_complete in is_complete_by_week.items() if not is_complete
    ]
    preserved_weeks = (
        collect_distinct_weeks(table.read(partial_weeks).filter("whole_week"))
        if partial_weeks and table.exists()
        else []
    )
    weeks_to_overwrite = [
        week for week in is_complete_by_week if week not in preserved_weeks
    ]
    table.replace_weeks(
        df.filter(~col("week_start").isin(preserved_weeks)),
        create_weeks_df(table.spark, weeks_to_overwrite),
    )


def _read_merged_or_source(
    source: InputTable, data_dir: str, merged_table: KeyedTable, merged: bool
) -> DataFrame:
    return (
        merged_table.read()
        if merged and merged_table.exists()
        else source.read(merged_table.spark, data_dir)
    )


def _join_recipients(holdings: DataFrame, recipients: DataFrame) -> DataFrame:
    """Join recipients before rendering, to skip portfolios without a recipient and avoid shuffling rendered HTML."""
    return holdings.join(recipients.filter(is_non_empty("recipient")), "portfolio_id")


def _estimate_render_partitions(holdings: DataFrame) -> int:
    """Scale the partition count with the number of holdings so that each task's reports fit in memory."""
    return compute_num_partitions(
        holdings.sparkSession, holdings.count(), HOLDINGS_PER_TASK
    )


def _build_window_reports(
    holdings: DataFrame,
    quotes: DataFrame,
    run_date: date,
    tasks: int,
    held_only: bool,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build reports for each week that the report window overlaps, with the dates actually covered as the heading."""
    quotes = filter_quotes_to_window(quotes, run_date)
    start, end = report_window(lit(run_date))
    heading = format_period(
        greatest("week_start", start), least(friday_of("week_start"), end)
    )
    market = build_weekly_market(
        weekly_bars(scan_held_quotes(quotes, holdings) if held_only else quotes),
        "dividends",
    )
    return _render_reports(
        PricedHoldings.of(holdings, market, tasks=tasks), quotes, heading, carry
    )


def _render_reports(
    priced_holdings: PricedHoldings,
    quotes: DataFrame,
    heading: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    carry = ["recipient", *carry]
    return render_report(
        build_report_lines(priced_holdings, build_index_bars(quotes), carry),
        heading,
        carry,
    )


def _is_report_due(week_start: Column) -> Column:
    return col("last_sent_week").isNull() | (week_start > col("last_sent_week"))
