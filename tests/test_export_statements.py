"""Tests for investor statements built from exports: cost basis, gains and HTML rendering of source sheets."""

from xml.etree import ElementTree

from pyspark.sql.functions import array, lit

from lotwise.operators.cost_basis import compute_average_cost_gains
from lotwise.operators.exports import extract_typed_lots
from lotwise.operators.rendering import html_table, render_sheets
from tests.builders import MONDAY, day, make_export_rows, make_df, make_quote
from tests.comparing import collect_sorted_rows


def parse_table(html):
    fragment = ElementTree.fromstring(f"<div>{html}</div>")
    return fragment.findtext("h1"), [
        [cell.text or "" for cell in row] for row in fragment.iter("tr")
    ]


def test_average_cost_tracks_purchases_sales_and_reopened_positions(spark):
    closes = {1: 10, 2: 20, 3: 30, 4: 40, 5: 999, 14: 50}
    quotes = [
        make_quote(f"{ticker}.SA", day(offset), close)
        for ticker in "ABC"
        for offset, close in closes.items()
    ]
    sheet_rows = [
        *make_export_rows(
            1, day(0), [("A", 4), ("A", 6), ("B", 2), ("C", 1), ("UNQUOTED", 1)]
        ),
        *make_export_rows(1, day(2), [("A", 20), ("C", -5)]),
        *make_export_rows(1, day(3), [("A", 5), ("B", 1)]),
        *make_export_rows(1, day(6), [("A", 5), ("B", 2)]),
        *make_export_rows(2, day(1), [("A", 1), ("B", -1)]),
        *make_export_rows(2, day(3), [(None, 1)]),
    ]
    lots = extract_typed_lots(make_df(spark, "sheet_rows", sheet_rows * 2))
    assert collect_sorted_rows(
        compute_average_cost_gains(lots, make_df(spark, "daily_quotes", quotes))
    ) == [
        (1, "A", 5, 15, 225, 175),
        (1, "B", 2, 35, 20, 30),
        (1, "C", 0, None, 10, 0),
        (2, "A", 0, None, 20, 0),
    ]


def test_gains_are_exactly_zero_at_constant_price(spark):
    quantities = [0.3, 1.7, 0.1]
    sheet_rows = [
        row
        for offset, quantity in enumerate(quantities)
        for row in make_export_rows(1, day(offset), [("A", quantity)])
    ]
    quotes = make_df(spark, "daily_quotes", [make_quote("A.SA", MONDAY, 10.1)])
    gains = compute_average_cost_gains(
        extract_typed_lots(make_df(spark, "sheet_rows", sheet_rows)), quotes
    ).first()
    assert (gains.realised_gain, gains.unrealised_gain) == (0, 0)


def test_sheet_round_trips_through_html(spark):
    # Synthetic markup and whitespace that must round-trip as literal text.
    title = "P&L <b>"
    note = ' <script>"a"</script>\r\n&amp; '
    cells = {
        10: {"\U0001d400": note, "<i>": None},
        9: {"Ａ": "x", "a": ""},
        11: {"Ａ": "x", "a": ""},
        12: {},
    }
    sheet_rows = [
        ("made-up.xlsx", title, row_no, row, 1, MONDAY) for row_no, row in cells.items()
    ]
    (sheet,) = render_sheets(make_df(spark, "sheet_rows", sheet_rows * 2)).collect()
    headers = ["<i>", "a", "Ａ", "\U0001d400"]
    repeated_row = ["", "", "x", ""]
    assert (sheet.headers, sheet.table_rows) == (headers, 4)
    assert parse_table(sheet.html) == (
        title,
        [headers, repeated_row, ["", "", "", note], repeated_row, [""] * 4],
    )


def test_empty_table_keeps_title_and_headers(spark):
    table = html_table(
        lit("Empty"), lit(["b", "a"]), array().cast("array<map<string,string>>")
    )
    assert parse_table(spark.range(1).select(table).first()[0]) == (
        "Empty",
        [["b", "a"]],
    )
