import html
import io
import os
import random
import re
import zipfile
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotwise.jobs.holdings import import_workbooks
from lotwise.jobs.outputs import Outputs
from lotwise.operators.exports import (
    LOT_HEADERS,
    project_columns,
    union_sheets,
    extract_workbook_lots,
)
from lotwise.plans import holdings, reports, streams
from lotwise.sources import xlsx
from lotwise.sources.workbooks import (
    ROWS_PER_BATCH,
    read_workbook_folder,
    scan_workbooks,
)
from tests.builders import (
    QUANTITY,
    TICKER,
    make_df,
    make_lots_workbook,
    make_timestamp,
    workbook,
    write_tables,
    make_zip,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def scan(spark, *contents, headers=None):
    uploads = [
        (upload_id, 7, make_timestamp(0), "made-up.xlsx", content)
        for upload_id, content in enumerate(contents)
    ]
    return scan_workbooks(make_df(spark, "workbooks", uploads), headers)


def read_cells(content):
    return [
        (sheet, *cell) for sheet, cells in xlsx.read_sheets(content) for cell in cells
    ]


def test_reads_shared_inline_and_formula_strings():
    shared_strings = "<si><t>plain</t></si><si><r><rPr><b/></rPr><t>in </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si><si/>"
    rows_xml = (
        '<row r="3"><c r="B3" t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="s"><v>2</v></c>'
        '<c r="AB3"><v>1.50E-2</v></c></row>'
        '<row><c t="str"><f>A1</f><v>a_x000D_&amp;_x005F_x0041_</v></c>'
        '<c t="inlineStr"><is><t> </t></is></c><c t="s"/></row>'
    )
    assert read_cells(workbook({"A&B": rows_xml, "Empty": []}, shared_strings)) == [
        ("A&B", 3, 2, "in runs", False),
        ("A&B", 3, 3, "plain", False),
        ("A&B", 3, 28, "1.50E-2", True),
        ("A&B", 4, 1, "a\r&_x0041_", False),
        ("A&B", 4, 2, " ", False),
    ]


@given(st.text(min_size=1))
def test_escaped_text_round_trips(text):
    utf16_hex = text.encode("utf-16-be").hex()
    escaped = "".join(
        f"_x{utf16_hex[start : start + 4]}_" for start in range(0, len(utf16_hex), 4)
    )
    assert read_cells(workbook({"S": [[escaped]]})) == [("S", 1, 1, text, False)]


def test_random_workbooks_round_trip(spark):
    rng = random.Random(5)
    values = [
        None,
        None,
        "",
        " ",
        "Ação",
        "Ac\u0327a\u0303o",
        "<&>",
        "x" * 3000,
        0,
        -2.5,
    ]
    workbooks = [
        {
            sheet: [
                rng.choices(values, k=rng.randrange(30))
                for _ in range(rng.randrange(6))
            ]
            for sheet in "ABC"
        }
        for _ in range(12)
    ]
    workbooks.append({"Large": [["n"], *([i] for i in range(ROWS_PER_BATCH + 5))]})
    expected = [
        (
            upload_id,
            sheet,
            row_no,
            col_no,
            dict(enumerate(rows[0], 1)).get(col_no),
            value,
        )
        for upload_id, sheets in enumerate(workbooks)
        for sheet, rows in sheets.items()
        for row_no, row in enumerate(rows[1:], 2)
        for col_no, value in enumerate(row, 1)
        if value not in (None, "")
    ]
    cells_df = scan(spark, *map(workbook, workbooks)).cells
    assert collect_sorted_rows(
        cells_df, "upload_id", "sheet", "row_no", "col_no", "header", "value"
    ) == [
        (*cell_key, None if header in (None, "") else str(header), str(value))
        for *cell_key, header, value in expected
    ]


def test_unreadable_files_report_reason_and_yield_no_cells(spark):
    # The invalid inputs below are intentionally corrupted.
    valid_xlsx = make_lots_workbook(("AAAA3", 1))
    malformed_second_sheet = workbook({"Good": [["h"], ["v"]], "Bad": "<row><c>"})
    result = scan(
        spark,
        None,
        b"",
        b"<html>502</html>",
        valid_xlsx[:-30],
        make_zip({"a.txt": ""}),
        malformed_second_sheet,
        valid_xlsx,
    )
    reasons = [
        reason.split(":")[0]
        for _, reason in collect_sorted_rows(result.unreadable, "upload_id", "reason")
    ]
    assert reasons == [
        "no_content",
        "no_content",
        "not_xlsx",
        "damaged",
        "damaged",
        "damaged",
    ]
    assert (
        collect_sorted_rows(result.cells.select("upload_id").distinct())
        == collect_sorted_rows(result.readable, "upload_id")
        == [(6,)]
    )


def test_lot_extraction_uses_leftmost_exact_header_match(spark):
    rows = [
        [TICKER.lower(), TICKER, QUANTITY, QUANTITY, TICKER],
        ["no", "A", 1e-07, 5, "no"],
        ["no", "B", "1e-07", 5, "no"],
        ["no", " c ", " 12 ", 5, "no"],
        ["no", "D", None, 5, "no"],
        ["no", None, 3, 5, "no"],
    ]
    content = workbook({"FII": rows, "Bonds": [[QUANTITY], [1]]})
    projected_df = project_columns(union_sheets(scan(spark, content).cells)).filter(
        "ticker IS NOT NULL"
    )
    assert collect_sorted_rows(projected_df, "ticker", "quantity") == [
        (" c ", " 12 "),
        ("A", "1e-07"),
        ("B", "1e-07"),
        ("D", None),
    ]

    result = scan(spark, content, headers=LOT_HEADERS)
    lots_df = extract_workbook_lots(result.cells, result.readable)
    assert collect_sorted_rows(
        lots_df, "row_no", "asset_type", "ticker", "quantity"
    ) == [
        (2, "FII", "A", 1e-07),
        (3, "FII", "B", None),
        (4, "FII", " c ", 12.0),
        (5, "FII", "D", None),
    ]


def test_union_sheets_aligns_different_columns_by_header(spark):
    content = workbook(
        {
            "One": [["a", "b", None, "a"], [1, 2, 3, 4]],
            "Two": [["c", "a"], [5, 6], [None, 7]],
        }
    )
    rows = union_sheets(scan(spark, content).cells).sort("sheet", "row_no").collect()
    assert [row.cells for row in rows] == [
        {"a": "1", "b": "2"},
        {"a": "6", "c": "5"},
        {"a": "7"},
    ]


def test_imports_folder_files_as_uploads(spark, tmp_path):
    folder = tmp_path / "files"
    (folder / "june").mkdir(parents=True)
    (folder / "12.xlsx").write_bytes(make_lots_workbook(("AAAA3", 1)))
    (folder / "june" / "portfolio-34-final.xlsx").write_bytes(
        make_lots_workbook(("BBBB4", 2))
    )
    (folder / "56.xlsx").write_bytes(b"made-up error page")
    (folder / "notes.txt").write_text("not a workbook")
    os.utime(folder / "12.xlsx", (86_400, 86_400))

    upload = (
        read_workbook_folder(spark, str(folder)).filter("portfolio_id = 12").first()
    )
    assert upload.uploaded_at == datetime(1970, 1, 2)
    cells_df = import_workbooks(spark, "unused", str(tmp_path / "out"), str(folder))
    assert collect_sorted_rows(cells_df, "portfolio_id", "value") == [
        (12, "1"),
        (12, "AAAA3"),
        (34, "2"),
        (34, "BBBB4"),
    ]
    quarantine_df = Outputs(spark, str(tmp_path / "out")).unreadable_uploads.read()
    assert collect_sorted_rows(quarantine_df, "file_name", "reason") == [
        ("56.xlsx", "not_xlsx"),
        ("notes.txt", "not_xlsx"),
    ]


def test_imports_or_quarantines_every_file_without_parsing_dates_as_ids(
    spark, tmp_path
):
    names_without_id = [
        "posicao-2024.xlsx",
        "2024-06-28 posicao.xlsx",
        "2024 posição+1.xlsx",
        "20240628.xlsx",
        "28.06.xlsx",
    ]
    names_without_id += [
        "28062024.xlsx",
        "portfolio-2024-06-28.xlsx",
        "9" * 30 + ".xlsx",
    ]
    contents = dict.fromkeys(
        [*names_without_id, "1.XLSX"], make_lots_workbook(("AAAA3", 1))
    )
    contents |= {
        "2.xlsx": b"",
        "portfolio-4 100% vazio+ç.xlsx": b"",
        "3.xls": b"made-up legacy format",
    }
    folder = tmp_path / "new files"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)

    cells_df = import_workbooks(spark, "unused", str(tmp_path / "out"), str(folder))
    assert collect_sorted_rows(cells_df, "portfolio_id") == [(1,), (1,)]
    quarantine_df = Outputs(spark, str(tmp_path / "out")).unreadable_uploads.read()
    assert collect_sorted_rows(
        quarantine_df, "portfolio_id", "file_name", "reason"
    ) == [
        (2, "2.xlsx", "no_content"),
        (3, "3.xls", "not_xlsx"),
        (4, "portfolio-4 100% vazio+ç.xlsx", "no_content"),
        *((None, name, "no_portfolio_id") for name in sorted(names_without_id)),
    ]


def test_repaired_upload_is_removed_from_quarantine(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for name, content in [
        ("broken", b""),
        ("repaired", make_lots_workbook(("A", 1))),
        ("again", make_lots_workbook(("A", 1))),
    ]:
        data_dir = write_tables(
            tmp_path / name,
            workbooks=[(1, 7, make_timestamp(0), "made-up.xlsx", content)],
        )
        cells_df = import_workbooks(spark, data_dir, output_dir)
    assert collect_sorted_rows(cells_df, "value") == [("1",), ("A",)]
    assert Outputs(spark, output_dir).unreadable_uploads.read().isEmpty()


def read_cells_with_regex(content):
    """Parse cells into `{(sheet, row_no, col_no): text}`. This reference parser only supports the sample files."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.rpartition("/")[2]: archive.read(name).decode()
            for name in archive.namelist()
        }

    def extract_text(markup):
        return html.unescape(re.sub("<[^>]*>", "", markup))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL
        )
    ]
    files_by_rel_id = dict(
        re.findall(r'Id="(\w+)"[^>]*/([\w.]+)"/>', parts["workbook.xml.rels"])
    )
    cells = {}
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["workbook.xml"]
    ):
        for col_letters, row_no, attrs, body in re.findall(
            r'(?s)<c r="(\D+)(\d+)"([^>/]*)>(.*?)</c>', parts[files_by_rel_id[rel_id]]
        ):
            col_no = sum(
                26**power * (ord(letter) - 64)
                for power, letter in enumerate(reversed(col_letters))
            )
            cells[html.unescape(name), int(row_no), col_no] = (
                shared_strings[int(extract_text(body))]
                if '"s"' in attrs
                else extract_text(body)
            )
    return {cell_key: value for cell_key, value in cells.items() if value}


@pytest.fixture(scope="module")
def sample_uploads(sample_dir):
    uploads = run_sql(
        "SELECT * FROM workbooks ORDER BY uploaded_at, upload_id", sample_dir
    ).to_pylist()
    readable_uploads = [
        upload
        for upload in uploads
        if zipfile.is_zipfile(io.BytesIO(upload["content"]))
    ]
    return [
        (
            upload["upload_id"],
            upload["portfolio_id"],
            read_cells_with_regex(upload["content"]),
        )
        for upload in readable_uploads
    ]


def test_sample_upload_cells_match_reference_parser(spark, sample_dir, sample_uploads):
    assert collect_sorted_rows(holdings.scan_workbooks(spark, sample_dir)) == sorted(
        (
            upload_id,
            portfolio_id,
            sheet,
            row_no,
            col_no,
            cells.get((sheet, 1, col_no)),
            value,
        )
        for upload_id, portfolio_id, cells in sample_uploads
        for (sheet, row_no, col_no), value in cells.items()
        if row_no > 1
    )


def test_latest_sample_uploads_produce_expected_lots_and_reports(
    spark, tmp_path, sample_dir, sample_uploads
):
    expected_lots = []
    for upload_id, portfolio_id, cells in {
        upload[1]: upload for upload in sample_uploads
    }.values():
        header_columns = {
            (sheet, header): col
            for (sheet, row, col), header in reversed(cells.items())
            if row == 1
        }
        for (sheet, row_no, col_no), ticker in cells.items():
            if row_no > 1 and col_no == header_columns.get((sheet, TICKER)):
                raw_quantity = cells.get(
                    (sheet, row_no, header_columns.get((sheet, QUANTITY))), ""
                )
                quantity = (
                    float(raw_quantity)
                    if re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", raw_quantity)
                    else None
                )
                expected_lots.append(
                    (portfolio_id, sheet, row_no, upload_id, ticker, quantity)
                )
    assert collect_sorted_rows(
        streams.stream_workbook_positions(spark, sample_dir)
    ) == sorted(expected_lots)

    other_tables = {
        name: run_sql(f"FROM {name}", sample_dir).to_pylist()
        for name in ("daily_quotes", "recipients")
    }
    positions = [
        (portfolio_id, ticker, sheet, quantity)
        for portfolio_id, sheet, _, _, ticker, quantity in expected_lots
    ]
    expected_df = reports.weekly_report_outbox(
        spark, write_tables(tmp_path, positions=positions, **other_tables)
    )
    actual_df = reports.workbooks_to_outbox(spark, sample_dir).drop(
        "upload_id", "return_pct"
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))
