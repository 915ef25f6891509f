"""Output table definitions for the batch jobs."""

from datetime import date

from pyspark.sql import SparkSession

from lotwise.functions.dates import covers_whole_week
from lotwise.sinks.keyed_table import KeyedTable
from lotwise.sinks.weekly_table import PARTITION_COLUMN, WeeklyTable
from lotwise.sources.tables import DAILY_QUOTES, QUOTE_FEED, RANGE_AND_VOLUME

QUOTE_SCHEMA = DAILY_QUOTES.schema(*RANGE_AND_VOLUME)
FEED_MESSAGE_SCHEMA = QUOTE_FEED.schema(*RANGE_AND_VOLUME)
BAR_SCHEMA = (
    "ticker STRING, open DOUBLE, close DOUBLE, dividends DOUBLE, return_pct DOUBLE"
)
REPORT_SCHEMA = (
    "portfolio_id BIGINT, week_start DATE, sender STRING, recipient STRING, subject STRING, content_type STRING, "
    "heading STRING, table_rows BIGINT, return_pct DOUBLE, upload_id BIGINT, html STRING"
)
SHEET_ROW_SCHEMA = (
    "portfolio_id BIGINT, export_date DATE, asset_type STRING, row_no INT"
)
SHEET_ROW_KEY = ("export_date", "portfolio_id", "asset_type", "row_no")


class Outputs:
    """Batch job output tables. Each is stored in a subdirectory of `output_dir` named after its attribute."""

    def __init__(self, spark: SparkSession, output_dir: str):
        def make_weekly_table(
            name: str, schema: str, *key_columns: str, repartition_by_week: bool = True
        ) -> WeeklyTable:
            return WeeklyTable(
                spark,
                f"{output_dir}/{name}",
                schema,
                (PARTITION_COLUMN, *key_columns),
                repartition_by_week,
            )

        def make_keyed_table(name: str, schema: str, *key_columns: str) -> KeyedTable:
            return KeyedTable(spark, f"{output_dir}/{name}", schema, key_columns)

        self._spark, self._output_dir = spark, output_dir
        self.outbox = make_weekly_table(
            "outbox", REPORT_SCHEMA, "portfolio_id", repartition_by_week=False
        )
        self.workbook_outbox = make_weekly_table(
            "workbook_outbox", REPORT_SCHEMA, "portfolio_id", repartition_by_week=False
        )
        self.portfolio_values = make_weekly_table(
            "portfolio_values",
            "portfolio_id BIGINT, week_start DATE, total_value DOUBLE, return_pct DOUBLE, priced_lots BIGINT, "
            "unpriced_lots BIGINT",
            "portfolio_id",
        )
        self.period_lots = make_weekly_table(
            "period_lots",
            "portfolio_id BIGINT, week_start DATE, ticker STRING, asset_type STRING, quantity DOUBLE, "
            "return_pct DOUBLE, close DOUBLE, dividends DOUBLE, whole_week BOOLEAN",
            "portfolio_id",
            repartition_by_week=False,
        )
        self.period_tables = make_weekly_table(
            "period_tables",
            "portfolio_id BIGINT, week_start DATE, section INT, rank INT, label STRING, asset_type STRING, "
            "money DOUBLE, value_pct DOUBLE, whole_week BOOLEAN",
            "portfolio_id",
            repartition_by_week=False,
        )
        self.monthly_statements = make_keyed_table(
            "monthly_statements",
            "portfolio_id BIGINT, month_start DATE, opening_value DOUBLE, purchases DOUBLE, sales DOUBLE, "
            "market_gain DOUBLE, closing_value DOUBLE, dividend_cash DOUBLE",
            "month_start",
        )

        self.weekly_bars = make_weekly_table(
            "weekly_bars",
            f"symbol STRING, week_start DATE, {BAR_SCHEMA}, days INT",
            "symbol",
        )
        self.clean_quotes = make_weekly_table(
            "clean_quotes", f"{QUOTE_SCHEMA}, week_start DATE", "symbol", "trade_date"
        )
        self.rejected_quotes = make_weekly_table(
            "rejected_quotes",
            f"{QUOTE_SCHEMA}, rules ARRAY<STRING>, copies BIGINT, week_start DATE",
            "symbol",
            "trade_date",
        )
        self.quote_history = make_keyed_table(
            "quote_history", FEED_MESSAGE_SCHEMA, "trade_date", "symbol"
        )
        self.rejected_messages = make_keyed_table(
            "rejected_messages", f"{FEED_MESSAGE_SCHEMA}, reason STRING", "message_id"
        )
        self.panel_bars = make_keyed_table(
            "panel_bars",
            f"download_id BIGINT, week_start DATE, symbol STRING, {BAR_SCHEMA}",
            "download_id",
        )
        self.rejected_panels = make_keyed_table(
            "rejected_panels",
            "download_id BIGINT, portfolio_id BIGINT, reason STRING",
            "download_id",
        )
        self.bar_candidates = make_keyed_table(
            "bar_candidates",
            "symbol STRING, week_start DATE, download_id BIGINT, fetched_at TIMESTAMP_NTZ, open DOUBLE, close DOUBLE, "
            "dividends DOUBLE",
            PARTITION_COLUMN,
            "symbol",
            "download_id",
        )
        self.bar_history = make_keyed_table(
            "bar_history",
            "symbol STRING, week_start DATE, source STRING, download_id BIGINT, open DOUBLE, close DOUBLE, "
            "dividends DOUBLE, return_pct DOUBLE, downloads BIGINT, conflicts BIGINT",
            PARTITION_COLUMN,
            "symbol",
        )

        self.decoded_workbooks = make_keyed_table(
            "decoded_workbooks",
            "upload_id BIGINT, portfolio_id BIGINT, uploaded_at TIMESTAMP_NTZ, file_name STRING, reason STRING, "
            "sheet STRING, row_no INT, col_no INT, header STRING, value STRING, is_number BOOLEAN, is_leftmost BOOLEAN",
            "upload_id",
        )
        self.unreadable_uploads = make_keyed_table(
            "unreadable_uploads",
            "upload_id BIGINT, portfolio_id BIGINT, uploaded_at TIMESTAMP_NTZ, file_name STRING, reason STRING",
            "upload_id",
        )
        self.lots = make_keyed_table(
            "lots",
            f"{SHEET_ROW_SCHEMA}, ticker STRING, quantity DOUBLE, broker STRING, account_no STRING, status STRING, "
            "other_cells MAP<STRING, STRING>",
            *SHEET_ROW_KEY,
        )
        self.rejected_lots = make_keyed_table(
            "rejected_lots",
            f"{SHEET_ROW_SCHEMA}, status STRING, cells MAP<STRING, STRING>",
            *SHEET_ROW_KEY,
        )
        self.holdings = make_keyed_table(
            "holdings",
            "portfolio_id BIGINT, ticker STRING, asset_type STRING, quantity DOUBLE, export_date DATE",
            "portfolio_id",
        )
        self.holdings_history = make_keyed_table(
            "holdings_history",
            "portfolio_id BIGINT, ticker STRING, valid_from DATE, valid_to DATE, quantity DOUBLE, exports BIGINT",
            "portfolio_id",
        )

    def of_run(self, run_date: date) -> "Outputs":
        """Return the output tables for a run: `self` for a full week, otherwise tables under `interim/<run date>`."""
        return (
            self
            if covers_whole_week(run_date)
            else Outputs(self._spark, f"{self._output_dir}/interim/{run_date}")
        )
