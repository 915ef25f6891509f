"""Parse holdings exports into typed lots, and derive changes and history from dated snapshots.

An export is a full snapshot of one portfolio on one date.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    max_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from lotwise.functions.numbers import (
    PLAIN_NUMBER,
    or_zero,
    parse_number,
    parse_quantity,
)
from lotwise.operators.holdings import merge_lots
from lotwise.operators.skew import join_lookup
from lotwise.workspace import materialize

# Maps internal column names to the exchange's column headers.
HEADERS = {
    "ticker": "Código de Negociação",
    "quantity": "Quantidade",
    "broker": "Instituição",
    "account_no": "Conta",
}
LOT_HEADERS = (HEADERS["ticker"], HEADERS["quantity"])

EXPORT_KEY = ["portfolio_id", "export_date"]
SHEET_ROW_KEY = [*EXPORT_KEY, "sheet", "row_no"]
LOT_KEY = [*EXPORT_KEY, "asset_type", "row_no"]

# Quantities are compared at this precision so that splitting a fractional lot is not detected as a change.
AMOUNT_DECIMALS = 6


def union_sheets(cells: DataFrame) -> DataFrame:
    """Union all scanned workbook sheets by header name, returning one row per sheet row with a map of its cells.

    Sheets may have different schemas. Cells without a header are dropped. For duplicate headers, the leftmost column
    is used, even in rows where it is empty.
    """
    cell_map = map_from_entries(
        sort_array(collect_list(struct("header", "value")))
    ).alias("cells")
    return (
        cells.filter("is_leftmost")
        .groupBy("upload_id", "portfolio_id", "sheet", "row_no")
        .agg(cell_map)
    )


def get_latest_uploads(readable_uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each portfolio, breaking ties by highest `upload_id`."""
    latest_upload = F.max(struct("uploaded_at", "upload_id")).alias("newest")
    return (
        readable_uploads.groupBy("portfolio_id")
        .agg(latest_upload)
        .select("portfolio_id", "newest.*")
    )


def extract_workbook_lots(cells: DataFrame, uploads: DataFrame) -> DataFrame:
    """Extract lots with a non-null ticker from the given uploads, using cells scanned with `LOT_HEADERS`."""
    header, value = col("header"), col("value")
    quantity = when(col("is_number"), parse_number(value)).otherwise(
        parse_quantity(value)
    )
    return (
        tag_asset_type(cells.join(uploads, "upload_id", "left_semi"))
        .groupBy("portfolio_id", "upload_id", "asset_type", "row_no")
        .agg(
            F.max(when(header == HEADERS["ticker"], value)).alias("ticker"),
            F.max(when(header == HEADERS["quantity"], quantity)).alias("quantity"),
        )
        .filter(col("ticker").isNotNull())
    )


def tag_asset_type(df: DataFrame) -> DataFrame:
    """Set `asset_type` to the sheet name, ignoring any type column in the sheet."""
    return df.withColumn("asset_type", col("sheet"))


def project_columns(df: DataFrame, headers: Mapping[str, str] = HEADERS) -> DataFrame:
    """Add a column from `cells` for each entry in `headers`, or null if no header matches exactly."""
    return df.withColumns(
        {name: try_element_at("cells", lit(header)) for name, header in headers.items()}
    )


def parse_lots(sheet_rows: DataFrame) -> DataFrame:
    """Add typed lot columns and a `status` to each sheet row, keeping unmapped cells in `other_cells`."""
    status = (
        when(isnull("ticker"), "no_ticker")
        .when(isnull("quantity"), "no_quantity")
        .otherwise("ok")
    )
    other_cells = map_filter("cells", lambda header, _: ~header.isin(*HEADERS.values()))
    return (
        project_columns(tag_asset_type(sheet_rows))
        .withColumn("quantity", parse_quantity("quantity"))
        .withColumns({"status": status, "other_cells": other_cells})
    )


def extract_typed_lots(sheet_rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one lot per distinct sheet row, with ticker, quantity and any `extra_cols` from `parse_lots`."""
    return (
        parse_lots(sheet_rows)
        .select(*LOT_KEY, "ticker", "quantity", *extra_cols)
        .distinct()
    )


def profile_sheet_headers(sheet_rows: DataFrame) -> DataFrame:
    """Profile each sheet and header: export count, filled and numeric cell counts, fill rate and maximum length."""
    deduplicated_rows = sheet_rows.dropDuplicates(SHEET_ROW_KEY)
    # Append a null entry to every row so that the null header gives the sheet's row count in the same pass.
    entries = concat(map_entries("cells"), array(lit(None)))
    export_stats = (
        deduplicated_rows.select(*EXPORT_KEY, "sheet", explode(entries).alias("cell"))
        .groupBy("sheet", col("cell.key").alias("header"), *EXPORT_KEY)
        .agg(
            count("*").alias("rows"),
            count("cell.value").alias("filled_cells"),
            count_if(col("cell.value").rlike(PLAIN_NUMBER)).alias("numeric_cells"),
            F.max(length("cell.value")).alias("max_length"),
        )
    )
    profile = materialize(
        export_stats.groupBy("sheet", "header").agg(
            count("*").alias("exports"),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("rows", "filled_cells", "numeric_cells")
            ),
            F.max("max_length").alias("max_length"),
        )
    )
    sheet_row_counts = profile.filter(col("header").isNull()).select(
        "sheet", col("rows").alias("sheet_rows")
    )
    return (
        profile.filter(col("header").isNotNull())
        .join(sheet_row_counts, "sheet")
        .withColumn("fill_rate", col("filled_cells") / col("sheet_rows"))
        .drop("rows", "sheet_rows")
    )


def build_export_calendar(lots: DataFrame) -> DataFrame:
    """Return each export with its `export_no` within the portfolio and the previous and next export dates."""
    portfolio_window = Window.partitionBy("portfolio_id").orderBy("export_date")
    return (
        lots.select(*EXPORT_KEY)
        .distinct()
        .withColumns(
            {
                "export_no": row_number().over(portfolio_window),
                "previous_date": lag("export_date").over(portfolio_window),
                "next_date": lead("export_date").over(portfolio_window),
            }
        )
    )


def get_holdings_by_export(lots: DataFrame) -> DataFrame:
    """Return each export's holdings with the columns from `build_export_calendar`."""
    return merge_lots(lots, "export_date").join(build_export_calendar(lots), EXPORT_KEY)


def get_amounts_by_export(lots: DataFrame) -> DataFrame:
    """Round the quantities from `get_holdings_by_export` and drop those that are null or zero."""
    holdings = get_holdings_by_export(lots).withColumn(
        "quantity", F.round(or_zero("quantity"), AMOUNT_DECIMALS)
    )
    return holdings.filter(col("quantity") != 0)


def get_newer_snapshots(lots: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the lots in each portfolio's latest export, unless `stored` already has that export or a later one."""
    dates = lots.select(*EXPORT_KEY).unionByName(
        stored.select("portfolio_id", col("export_date").alias("stored_date")).dropna(),
        allowMissingColumns=True,
    )
    latest_dates = dates.groupBy("portfolio_id").agg(
        *(F.max(name).alias(name) for name in ("export_date", "stored_date"))
    )
    newer_exports = latest_dates.filter(
        col("stored_date").isNull() | (col("export_date") > col("stored_date"))
    )
    return lots.join(newer_exports, EXPORT_KEY, "left_semi")


def find_stale_positions(positions: DataFrame, lots: DataFrame) -> DataFrame:
    """Return positions whose stored quantity differs from the portfolio's latest export."""
    latest_exports = lots.groupBy("portfolio_id").agg(
        F.max("export_date").alias("export_date")
    )
    stored = join_lookup(
        merge_lots(positions), latest_exports, "portfolio_id"
    ).withColumnRenamed("quantity", "stored_quantity")
    exported = (
        merge_lots(lots, "export_date")
        .join(latest_exports, EXPORT_KEY)
        .withColumnRenamed("quantity", "exported_quantity")
    )
    quantity_cols = ["stored_quantity", "exported_quantity"]
    return (
        stored.unionByName(exported, allowMissingColumns=True)
        .groupBy(*EXPORT_KEY, "ticker")
        .agg(
            *(
                F.round(or_zero(F.sum(name)), AMOUNT_DECIMALS).alias(name)
                for name in quantity_cols
            )
        )
        .filter(col("stored_quantity") != col("exported_quantity"))
    )


def compute_holdings_changes(lots: DataFrame) -> DataFrame:
    """Return positions opened, closed, increased or reduced between a portfolio's consecutive exports.

    Each quantity is emitted as its export's new value and the next export's old value, so a sum replaces an outer join.
    """
    zero = lit(0.0)
    change_schema = (
        "export_date DATE, previous_date DATE, old_quantity DOUBLE, new_quantity DOUBLE"
    )
    change_records = array(
        struct("export_date", "previous_date", zero, "quantity").cast(
            f"STRUCT<{change_schema}>"
        ),
        struct("next_date", "export_date", "quantity", zero).cast(
            f"STRUCT<{change_schema}>"
        ),
    )
    old = col("old_quantity")
    new = col("new_quantity")
    change_type = (
        when(old == 0, "opened")
        .when(new == 0, "closed")
        .when(new > old, "increased")
        .otherwise("reduced")
    )
    return (
        get_amounts_by_export(lots)
        .select("portfolio_id", "ticker", inline(change_records))
        .dropna(subset=["export_date", "previous_date"])
        .groupBy(*EXPORT_KEY, "ticker", "previous_date")
        .agg(F.sum(old).alias("old_quantity"), F.sum(new).alias("new_quantity"))
        .filter(old != new)
        .withColumn("change_type", change_type)
    )


def holdings_history(lots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive exports where a holding's quantity is constant."""
    partition_cols = ["portfolio_id", "ticker", "quantity"]
    # Gaps and islands: export number minus row number is constant within a consecutive run, so it identifies the run.
    island_id = col("export_no") - row_number().over(
        Window.partitionBy(partition_cols).orderBy("export_no")
    )
    return (
        get_amounts_by_export(lots)
        .withColumn("run", island_id)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("export_date").alias("valid_from"),
            max_by("next_date", "export_date").alias("valid_to"),
            count("*").alias("exports"),
        )
        .select(
            "portfolio_id", "ticker", "valid_from", "valid_to", "quantity", "exports"
        )
    )
