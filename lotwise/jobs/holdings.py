"""Jobs that ingest holdings from workbooks and sheet exports and maintain the derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotwise.functions.numbers import finite
from lotwise.jobs.outputs import Outputs
from lotwise.operators.exports import (
    LOT_KEY,
    holdings_history,
    get_newer_snapshots,
    parse_lots,
    extract_typed_lots,
)
from lotwise.operators.skew import join_lookup
from lotwise.sources.tables import POSITIONS, SHEET_ROWS, WORKBOOKS
from lotwise.sources.workbooks import (
    ScannedWorkbooks,
    decode_workbooks,
    read_workbook_folder,
)


def read_uploads(
    spark: SparkSession, data_dir: str, workbook_dir: str | None = None
) -> DataFrame:
    """Read workbooks from `workbook_dir` if provided, otherwise from the uploads table."""
    return (
        read_workbook_folder(spark, workbook_dir)
        if workbook_dir
        else WORKBOOKS.read(spark, data_dir)
    )


def import_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str, workbook_dir: str | None = None
) -> DataFrame:
    """Upsert cells from readable workbooks, quarantine unreadable workbooks, and return the stored cells."""
    outputs = Outputs(spark, output_dir)
    outputs.decoded_workbooks.upsert(
        decode_workbooks(read_uploads(spark, data_dir, workbook_dir))
    )
    scanned = ScannedWorkbooks.of(outputs.decoded_workbooks.read_last_write())
    outputs.unreadable_uploads.upsert(scanned.unreadable, replacing=scanned.readable)
    return ScannedWorkbooks.of(outputs.decoded_workbooks.read()).cells.drop(
        "is_number", "is_leftmost"
    )


def load_exports(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Parse exported sheet rows into typed lots and upsert them.

    Rows whose status is not `ok` are also written to `rejected_lots` with their raw cells.
    """
    outputs = Outputs(spark, output_dir)
    lots = parse_lots(SHEET_ROWS.read(spark, data_dir))
    outputs.rejected_lots.upsert(
        lots.filter(col("status") != "ok").dropDuplicates(LOT_KEY)
    )
    outputs.lots.upsert(lots.dropDuplicates(LOT_KEY))
    return outputs.lots.read()


def replace_snapshots(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Replace each portfolio's stored lots with its latest export. The table is initialized from `positions`."""
    table = Outputs(spark, output_dir).holdings
    if not table.exists():
        seed_columns = {
            "quantity": finite("quantity"),
            "export_date": lit(None).cast("date"),
        }
        table.overwrite(POSITIONS.read(spark, data_dir).withColumns(seed_columns))
    table.upsert(
        get_newer_snapshots(
            extract_typed_lots(SHEET_ROWS.read(spark, data_dir)), table.read()
        )
    )
    return table.read()


def update_history(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge exports, including late-arriving ones, into the holdings history.

    The exports are upserted into the lots table, then the history is rebuilt for the affected portfolios.
    """
    outputs = Outputs(spark, output_dir)
    sheet_rows = SHEET_ROWS.read(spark, data_dir)
    outputs.lots.upsert(parse_lots(sheet_rows).dropDuplicates(LOT_KEY))
    affected_portfolios = sheet_rows.select("portfolio_id").distinct()
    history = holdings_history(
        join_lookup(
            outputs.lots.read(), affected_portfolios, "portfolio_id", "left_semi"
        )
    )
    outputs.holdings_history.upsert(history, replacing=affected_portfolios)
    return outputs.holdings_history.read()
