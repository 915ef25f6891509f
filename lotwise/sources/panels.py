"""Wide price downloads: comma-separated text with a line of fields, a line of symbols and a line per week.

Every download has its own columns, so no one schema fits them. They are split and checked with array
functions, without Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    exists,
    explode,
    forall,
    get,
    inline,
    isnull,
    transform,
    when,
    zip_with,
)

from lotwise.functions.numbers import parse_number
from lotwise.operators.bars import add_weekly_return
from lotwise.session import get_shuffle_partitions

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The provider's names for the fields that a bar needs.
FIELDS = {"open": "Open", "close": "Close", "dividends": "Dividends"}


def parse_panels(downloads: DataFrame) -> DataFrame:
    """Split each download into `columns` (field and symbol) and dated `lines`, or give it a `reason`."""
    text_lines = array_remove(F.split("body", r"\r?\n"), "")
    # As the output of a generator the grid is built once; as a plain column it is inlined into every check.
    grid = explode(array(transform(text_lines, lambda line: F.split(line, ","))))
    # Moving the text is cheaper than moving its cells, which later steps group within a download.
    spread = downloads.repartition(
        get_shuffle_partitions(downloads.sparkSession), "download_id"
    )
    split = spread.select(
        "download_id", "portfolio_id", grid.alias("grid")
    ).withColumns(
        {
            "field": _drop_first(get("grid", 0), 1),
            "symbol": _drop_first(get("grid", 1), 1),
            "lines": _drop_first(col("grid"), 2),
        }
    )
    dated = split.withColumns(
        {
            "columns": arrays_zip("field", "symbol"),
            "dates": transform("lines", lambda line: _parse_iso_date(line[0])),
        }
    )
    reason = (
        when(col("grid").isNull(), "no_body")
        .when(
            array_size(array_distinct(transform("grid", array_size))) > 1,
            "unequal_cell_counts",
        )
        .when(exists("dates", isnull), "bad_date")
        .when(_has_duplicates(col("dates")), "repeated_date")
        .when(
            _has_duplicates(
                zip_with("field", "symbol", lambda a, b: concat_ws(",", a, b))
            ),
            "repeated_column",
        )
        .when(array_size("lines") == 0, "no_dated_line")
    )
    return dated.select(
        "download_id", "portfolio_id", "columns", "lines", reason.alias("reason")
    )


def rejected_panels(panels: DataFrame) -> DataFrame:
    """The parsed downloads that give no rows, with the reason."""
    return panels.filter(col("reason").isNotNull()).select(
        "download_id", "portfolio_id", "reason"
    )


def unpivot_quotes(panels: DataFrame, complete_lines_only: bool = False) -> DataFrame:
    """One row per cell of the accepted downloads: `week_start, symbol, field, value`.

    With `complete_lines_only`, one cell that is not a number drops its week for all symbols of the download.
    """
    lines = (
        panels.filter(col("reason").isNull())
        .select(
            "download_id", "portfolio_id", "columns", explode("lines").alias("line")
        )
        .withColumns(
            {
                "week_start": col("line")[0].try_cast("date"),
                "text": _drop_first(col("line"), 1),
            }
        )
    )
    if complete_lines_only:
        lines = lines.filter(
            forall("text", lambda text: parse_number(text).isNotNull())
        )
    line_key = ["download_id", "portfolio_id", "week_start"]
    cells = lines.select(*line_key, inline(arrays_zip("columns", "text")))
    return cells.select(
        *line_key,
        "columns.symbol",
        "columns.field",
        parse_number("text").alias("value")
    )


def panel_bars(cells: DataFrame) -> DataFrame:
    """One bar per download, week and symbol of the unpivoted cells. Its prices come adjusted."""
    measures = (
        F.max(when(col("field") == field, col("value"))).alias(name)
        for name, field in FIELDS.items()
    )
    return add_weekly_return(
        cells.groupBy("download_id", "portfolio_id", "week_start", "symbol").agg(
            *measures
        )
    )


def _drop_first(items: Column, count: int) -> Column:
    return F.slice(items, count + 1, array_size(items))


def _has_duplicates(items: Column) -> Column:
    return array_size(array_distinct(items)) < array_size(items)


def _parse_iso_date(text: Column) -> Column:
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
