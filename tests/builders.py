"""Builders for small input tables and workbooks. All tickers, accounts and addresses in the tests are synthetic."""

import io
import zipfile
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from lotwise.sources import tables

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.InputTable)
}
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "MAP<STRING, STRING>": pa.map_(pa.string(), pa.string()),
}

TICKER = "Código de Negociação"
QUANTITY = "Quantidade"
MONDAY = date(2024, 6, 24)
SATURDAY = date(2024, 6, 29)

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def day(offset: int) -> date:
    """Return the date `offset` days after the Monday of the report week."""
    return MONDAY + timedelta(offset)


def make_timestamp(offset: int, hours: float = 0) -> datetime:
    """Return the timestamp `hours` after midnight on `day(offset)`."""
    return datetime.combine(day(offset), datetime.min.time()) + timedelta(hours=hours)


def weekdays(count: int, end_date: date = day(4)) -> list[date]:
    """Return the last `count` weekdays up to and including `end_date`, oldest first."""
    dates = (end_date - timedelta(days_back) for days_back in range(2 * count + 7))
    return [d for d in dates if d.weekday() < 5][:count][::-1]


def make_arrow_table(table_name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an input table from dicts or from tuples of its leading columns. Omitted columns are null."""
    columns = TABLES[table_name].columns
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {column: ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
        ),
    )


def make_df(spark, table_name: str, rows: Iterable[tuple | dict]):
    """Build a DataFrame with the schema of the named input table."""
    table = TABLES[table_name]
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), table.schema(*table.optional)
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple | dict]) -> str:
    """Append one Parquet file to each named table and return the data directory."""
    for table_name, rows in rows_by_table.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
        )
    return str(data_dir)


def make_quote(symbol, trade_date, close, **overrides) -> dict:
    """Build a quote whose prices all equal `close` unless overridden."""
    prices = dict.fromkeys(["open", "high", "low", "close", "adj_close"], close)
    return {
        "symbol": symbol,
        "trade_date": trade_date,
        **prices,
        "volume": 100,
        "dividends": 0.0,
        **overrides,
    }


def make_week_quotes(
    symbol, open_price, close_price, dividends=0.0, monday=MONDAY
) -> list[dict]:
    """Build Monday and Friday quotes that aggregate to the given weekly bar."""
    return [
        make_quote(symbol, monday, open_price),
        make_quote(symbol, monday + timedelta(4), close_price, dividends=dividends),
    ]


def quotes_from_returns(symbol: str, returns: Iterable[float | None]) -> list[dict]:
    """Build weekday quotes ending in the report week from the given daily returns. None skips a day."""
    returns, price = list(returns), 100.0
    start_date, *trade_dates = weekdays(len(returns) + 1)
    rows = [make_quote(symbol, start_date, price)]
    for trade_date, daily_return in zip(trade_dates, returns):
        if daily_return is not None:
            price *= 1 + daily_return
            rows.append(make_quote(symbol, trade_date, price))
    return rows


def make_message(
    message_id, received_at, symbol, trade_date, close, **overrides
) -> dict:
    """Build a feed message with a payload from `make_quote`."""
    return {
        "message_id": message_id,
        "received_at": received_at,
        **make_quote(symbol, trade_date, close, **overrides),
    }


def make_export_rows(
    portfolio_id: int,
    export_date: date,
    lots: Iterable[tuple],
    sheet: str = "Acoes",
    **cells,
) -> list[tuple]:
    """Build sheet rows from `(ticker, quantity)` pairs."""
    return [
        (
            "made-up.xlsx",
            sheet,
            row_no,
            {TICKER: ticker, QUANTITY: str(quantity), **cells},
            portfolio_id,
            export_date,
        )
        for row_no, (ticker, quantity) in enumerate(lots, 2)
    ]


def workbook(sheets: dict[str, list[list] | str], shared_strings: str = "") -> bytes:
    """Build an xlsx file. Each sheet is either a list of rows, where None is an empty cell, or raw row XML.

    Worksheet files are numbered in reverse sheet order.
    """
    file_numbers = range(len(sheets), 0, -1)
    targets = {
        f"sheet{number}": ("worksheet", f"worksheets/sheet{number}.xml")
        for number in file_numbers
    }
    entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="sheet{number}"/>'
        for name, number in zip(sheets, file_numbers)
    )
    parts = {
        "_rels/.rels": _relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            {**targets, "text": ("sharedStrings", "/xl/text.xml")}
        ),
        "xl/text.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for number, rows in zip(file_numbers, sheets.values()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(f"<row>{''.join(map(_cell_xml, row))}</row>" for row in rows)
        )
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{number}.xml"] = sheet_xml
    return make_zip(parts)


def make_lots_workbook(*lots: tuple) -> bytes:
    """Build a workbook with one sheet of `(ticker, quantity)` rows."""
    return workbook({"Acoes": [[TICKER, QUANTITY], *map(list, lots)]})


def make_zip(parts: dict[str, str]) -> bytes:
    """Build an in-memory zip archive of text files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _relationships_xml(targets: dict[str, tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="{key}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{path}"/>'
        for key, (kind, path) in targets.items()
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def _cell_xml(value: str | float | None) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return (
            f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        )
    return f"<c><v>{value}</v></c>"
