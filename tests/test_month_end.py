"""Tests for computing and storing monthly statements."""

from datetime import date

import pytest

from lotwise.jobs.reporting import close_months
from tests.builders import make_export_rows, make_quote, write_tables
from tests.comparing import collect_sorted_rows

JANUARY, FEBRUARY, APRIL, MAY = (date(2024, month, 1) for month in (1, 2, 4, 5))

QUOTES = [
    make_quote("A.SA", date(2024, 1, 15), 10, dividends=1),
    *[make_quote("A.SA", date(2024, 1, 16), None, dividends=2)] * 2,
    make_quote("A.SA", date(2024, 1, 30), 12),
    make_quote("A.SA", date(2024, 2, 3), 99, dividends=9),
    make_quote("A.SA", date(2024, 2, 14), 15, dividends=0.5),
    make_quote("B.SA", date(2024, 4, 10), 7),
    make_quote("B.SA", date(2024, 4, 11), 8, dividends=1),
    make_quote("UNPRICED.SA", date(2024, 1, 17), 0, dividends=3),
]
EXPORTS = [
    *make_export_rows(1, date(2024, 1, 15), [("A", 6), ("A", 4), ("UNPRICED", 1)]),
    *make_export_rows(1, date(2024, 2, 14), [("A", 4), ("B", -2)]),
    *make_export_rows(1, date(2024, 5, 31), [(None, "Total")]),
    *make_export_rows(2, date(2024, 4, 30), [("UNPRICED", 5)]),
]

# Amounts: opening value, purchases, sales, market gain, closing value and dividends. March has no quotes or exports.
EXPECTED_STATEMENTS = [
    (1, JANUARY, 0, 100, 0, 20, 120, 20),
    (1, FEBRUARY, 120, 0, 104, 30, 46, 5),
    (1, APRIL, 46, 0, 0, -2, 44, -2),
    (1, MAY, 44, 16, 60, 0, 0, 0),
    (2, APRIL, 0, 0, 0, 0, 0, 0),
    (2, MAY, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture
def close(spark, tmp_path):
    def run(exports=EXPORTS, **period):
        input_dir = tmp_path / f"in-{len(list(tmp_path.iterdir()))}"
        data_dir = write_tables(input_dir, sheet_rows=exports, daily_quotes=QUOTES)
        return collect_sorted_rows(
            close_months(spark, data_dir, str(tmp_path / "out"), **period)
        )

    return run


def test_statements_reconcile_and_rerun_is_idempotent(close):
    assert close() == EXPECTED_STATEMENTS
    assert close() == EXPECTED_STATEMENTS


def test_closing_period_writes_its_months_and_preserves_others(close):
    assert close(start=date(2024, 3, 20), end=date(2024, 4, 2)) == [
        row for row in EXPECTED_STATEMENTS if row[1] == APRIL
    ]
    assert close(end=FEBRUARY) == [row for row in EXPECTED_STATEMENTS if row[1] != MAY]


def test_rerun_fully_overwrites_only_months_with_new_statements(close):
    close()
    other_months = [row for row in EXPECTED_STATEMENTS if row[1] != APRIL]
    assert close(make_export_rows(3, APRIL, [("B", 1)])) == [
        *other_months,
        (3, APRIL, 0, 7, 0, 1, 8, 1),
    ]
