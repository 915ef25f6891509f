"""Render reports, exported sheets and arbitrary rows as HTML using Spark's string functions."""

import html
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from lotwise.functions.display import (
    escape_html,
    format_money,
    format_percent,
    return_colour,
)
from lotwise.functions.numbers import ColumnOrName, as_column
from lotwise.operators.exports import EXPORT_KEY
from lotwise.operators.reports import PORTFOLIO_LABEL, Section
from lotwise.operators.valuation import REPORT_KEY

CONTENT_TYPE = "text/html"

# Investor-facing text: the subject, and each table's title and column headers.
SUBJECT = "Rentabilidade da carteira na semana"
TABLES = {
    Section.DIVIDENDS: (
        "Dividendos",
        ["Código de Negociação", "Tipo", "Dividendo", "DY"],
    ),
    Section.SUMMARY: ("Resumo Carteira X Indices", ["Ativo", "Retorno"]),
    Section.GAINERS: (
        "Maiores altas da semana",
        ["Código de Negociação", "Tipo", "Retorno"],
    ),
    Section.LOSERS: (
        "Maiores baixas da semana",
        ["Código de Negociação", "Tipo", "Retorno"],
    ),
    Section.HOLDINGS: (
        "Retornos Carteira",
        ["Código de Negociação", "Tipo", "Preço", "Retorno"],
    ),
}

STYLESHEET = (
    "body{font:15px/1.4 system-ui,sans-serif;color:#1f2933;max-width:44em;margin:auto;padding:1em}"
    "h1{font-size:1.5em}"
    "h2{font-size:1.1em;margin:1.6em 0 .4em}"
    "table{width:100%;border-spacing:0}"
    "th,td{padding:.4em .7em;text-align:left}"
    "th{border-bottom:2px solid #52606d}"
    "th:last-child,td:last-child{text-align:right}"
    "tbody tr:nth-child(even){background:#f0f4f8}"
)


def format_lines(lines: DataFrame) -> DataFrame:
    """Add `money_text`, `percent_text` and `colour`. Dividends are neither rounded to cents nor coloured."""
    is_dividend = col("section") == Section.DIVIDENDS.value
    money_text = when(is_dividend, format_money("money", rounded=False)).otherwise(
        format_money("money")
    )
    return lines.withColumns(
        {
            "money_text": money_text,
            "percent_text": format_percent("percent"),
            "colour": when(~is_dividend, return_colour("percent")),
        }
    )


def render_table(
    df: DataFrame,
    title: str,
    columns: Mapping[str, ColumnOrName],
    reports: DataFrame | None = None,
    key_cols: Sequence[str] = REPORT_KEY,
    colour: Column | None = None,
) -> DataFrame:
    """Render one titled `html` table per key, with rows ordered by `rank`. `columns` maps headers to cell values.

    All text is escaped, and nulls become empty cells. `colour` applies to each row's last cell. Keys in `reports`
    that have no rows get a table with only the title and headers.
    """
    cell_texts = [
        coalesce(escape_html(as_column(cell).cast("string")), lit(""))
        for cell in columns.values()
    ]
    markup = _render_row(
        cell_texts[:-1],
        cell_texts[-1],
        lit(None) if colour is None else escape_html(colour),
    )
    rendered_rows = df.select(
        *key_cols, struct("rank", markup.alias("markup")).alias("row")
    )
    if reports is not None:
        rendered_rows = rendered_rows.unionByName(
            reports.select(*key_cols), allowMissingColumns=True
        )
    return rendered_rows.groupBy(*key_cols).agg(
        _aggregate_table_html(title, list(columns), col("row")).alias("html")
    )


def html_table(
    title: ColumnOrName, headers: ColumnOrName, rows: ColumnOrName
) -> Column:
    """Render a table under an `h1` heading. Use this when the title and columns vary between tables.

    `headers` is an array of strings and `rows` an array of maps from header to text, both in display order. All text
    is escaped, missing or null values become empty cells, and a table without rows keeps its title and headers.
    """

    def render_data_row(cells: Column) -> Column:
        cell_texts = transform(headers, lambda header: try_element_at(cells, header))
        return concat(lit("<tr>"), _render_cells("td", cell_texts), lit("</tr>\n"))

    return _render_titled_table(
        "h1",
        escape_html(title),
        _render_cells("th", headers),
        array_join(transform(rows, render_data_row), ""),
    )


def render_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Render each exported sheet as an `html` table, with its `headers` in code point order and `table_rows` count.

    The aggregation that collects a sheet also deduplicates redelivered rows, so only one shuffle is needed. Each
    output row holds an entire sheet, which the workbook format limits to about a million rows.
    """
    sorted_rows = sort_array(
        collect_set(struct("row_no", sort_array(map_entries("cells")).alias("entries")))
    )
    sheets = sheet_rows.groupBy(*EXPORT_KEY, "sheet").agg(
        transform(sorted_rows, lambda row: map_from_entries(row.entries)).alias("rows"),
        sort_array(array_distinct(flatten(collect_set(map_keys("cells"))))).alias(
            "headers"
        ),
    )
    return sheets.select(
        *EXPORT_KEY,
        "sheet",
        "headers",
        array_size("rows").cast("long").alias("table_rows"),
        html_table("sheet", "headers", "rows").alias("html"),
    )


def render_report(
    lines: DataFrame,
    heading: Column,
    passthrough_cols: Sequence[str] = (),
    stylesheet: str = STYLESHEET,
) -> DataFrame:
    """Return one row per report with `heading`, `table_rows`, the portfolio's `return_pct` and the `html` document.

    `heading` is an expression over the report key and `passthrough_cols`.
    """
    is_portfolio_return = (col("section") == Section.SUMMARY.value) & (
        col("label") == PORTFOLIO_LABEL
    )
    html_prefix = (
        '<!DOCTYPE html>\n<html lang="pt-BR"><head><meta charset="utf-8"/>'
        f"<title>{SUBJECT}</title><style>{stylesheet}</style></head>\n<body><h1>"
    )
    document = concat(
        lit(html_prefix),
        escape_html("heading"),
        lit("</h1>\n"),
        "tables",
        lit("</body></html>"),
    )
    return (
        _add_row_markup(lines)
        .groupBy(*REPORT_KEY, *passthrough_cols)
        .agg(
            count("*").alias("table_rows"),
            F.max(when(is_portfolio_return, col("percent"))).alias("return_pct"),
            concat(*map(_render_section_table, Section)).alias("tables"),
        )
        .withColumn("heading", heading)
        .select(
            *REPORT_KEY,
            *passthrough_cols,
            "heading",
            "table_rows",
            "return_pct",
            document.alias("html"),
        )
    )


def _add_row_markup(lines: DataFrame) -> DataFrame:
    """Add `markup`, the HTML table row for each line. Cells that do not apply to a section are null and omitted."""
    cells = [escape_html("label"), escape_html("asset_type"), col("money_text")]
    return format_lines(lines).withColumn(
        "markup", _render_row(cells, col("percent_text"), col("colour"))
    )


def _render_row(cells: Sequence[Column], last_cell: Column, colour: Column) -> Column:
    unstyled_cells = (concat(lit("<td>"), text, lit("</td>")) for text in cells)
    last_cell_tag = coalesce(
        concat(lit('<td style="color: '), colour, lit(';">')), lit("<td>")
    )
    return concat_ws(
        "", lit("<tr>"), *unstyled_cells, last_cell_tag, last_cell, lit("</td></tr>\n")
    )


def _render_section_table(section: Section) -> Column:
    return _aggregate_table_html(
        *TABLES[section],
        when(col("section") == section.value, struct("rank", "markup")),
    )


def _aggregate_table_html(title: str, headers: Sequence[str], row: Column) -> Column:
    """Aggregate `(rank, markup)` structs into an HTML table with a title and headers, ordered by rank."""
    header_cells = "".join(f"<th>{html.escape(header)}</th>" for header in headers)
    body = array_join(sort_array(collect_list(row))["markup"], "")
    return _render_titled_table("h2", lit(html.escape(title)), lit(header_cells), body)


def _render_cells(tag: str, cell_texts: ColumnOrName) -> Column:
    cells = transform(
        cell_texts,
        lambda text: concat_ws(
            "", lit(f"<{tag}>"), escape_html(text), lit(f"</{tag}>")
        ),
    )
    return array_join(cells, "")


def _render_titled_table(
    heading_tag: str, title: Column, header_cells: Column, body: Column
) -> Column:
    html_prefix = concat_ws(
        "",
        lit(f"<{heading_tag}>"),
        title,
        lit(f"</{heading_tag}>\n<table><thead><tr>"),
        header_cells,
    )
    return concat_ws(
        "", html_prefix, lit("</tr></thead><tbody>\n"), body, lit("</tbody></table>\n")
    )
