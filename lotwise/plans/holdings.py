"""Holdings ingestion queries: workbooks, exports and holdings history."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import holdings as jobs
from lotwise.operators import coverage, exports, links, rendering
from lotwise.plans.inputs import load_exported_lots, load_positions_and_quotes
from lotwise.sources.tables import POSITIONS, SHEET_ROWS, TICKER_CHANGES
from lotwise.workspace import new_scratch_path


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the uploaded workbooks and return every cell with its column header."""
    return jobs.import_workbooks(spark, data_dir, new_scratch_path(spark, "workbooks"))


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported sheets into one typed, validated table of dated lots."""
    return jobs.load_exports(spark, data_dir, new_scratch_path(spark, "lots")).drop(
        "other_cells"
    )


def sheet_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each exported sheet to detect renamed or missing headers."""
    return exports.profile_sheet_headers(SHEET_ROWS.read(spark, data_dir))


def render_export_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each exported sheet as an HTML table with its own title and columns, to show investors what was read."""
    return rendering.render_sheets(SHEET_ROWS.read(spark, data_dir))


def replace_portfolio_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each portfolio's lots with its latest export and return the stored holdings."""
    return jobs.replace_snapshots(spark, data_dir, new_scratch_path(spark, "holdings"))


def holdings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's position changes between consecutive exports."""
    return exports.compute_holdings_changes(load_exported_lots(spark, data_dir))


def holdings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quantity history per portfolio and ticker, with validity intervals (SCD Type 2)."""
    return jobs.update_history(spark, data_dir, new_scratch_path(spark, "history"))


def resolve_ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired ticker to its current ticker and count the lots that still use the old one."""
    resolved_changes = links.resolve_ticker_changes(
        TICKER_CHANGES.read(spark, data_dir)
    )
    return links.add_affected_lot_counts(
        resolved_changes, POSITIONS.read(spark, data_dir)
    )


def ticker_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a quoted ticker for each misspelt, odd-lot or renamed ticker so that its lots can be priced."""
    resolved_changes = links.resolve_ticker_changes(
        TICKER_CHANGES.read(spark, data_dir)
    )
    return coverage.suggest_ticker_repairs(
        *load_positions_and_quotes(spark, data_dir), resolved_changes
    )


def stale_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stored holdings used for reporting and each portfolio's latest export."""
    return exports.find_stale_positions(
        POSITIONS.read(spark, data_dir), load_exported_lots(spark, data_dir)
    )
