"""Tests for backfilling bar history from daily quotes and synthetic wide-format downloads."""

from lotwise.jobs.market_data import backfill_bars
from lotwise.jobs.outputs import Outputs
from lotwise.plans.market_data_sql import BACKFILL_BAR_HISTORY_SQL
from tests.builders import (
    MONDAY,
    day,
    make_timestamp,
    make_quote,
    make_week_quotes,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

PREVIOUS_MONDAY = day(-7)


def make_download(download_id, fetch_offset, *rows):
    lines = [
        "Field,Open,Close,Dividends",
        "Symbol,A.SA,A.SA,A.SA",
        *(",".join(map(str, row)) for row in rows),
    ]
    return download_id, download_id, make_timestamp(fetch_offset), "\n".join(lines)


QUOTES = make_week_quotes("A.SA", 20, 22)
DOWNLOADS = [
    make_download(1, 9, (PREVIOUS_MONDAY, 0, 11, 0)),
    make_download(2, 8, (PREVIOUS_MONDAY, 10, 11 + 1e-12, 0), (MONDAY, 20, 22, 0)),
    make_download(3, 8, (PREVIOUS_MONDAY, 10, 11, 0), (day(1), 1, 1, 0)),
    make_download(4, 7, (PREVIOUS_MONDAY, 10, 11, 0.5), (MONDAY, 20, 21, 0)),
    make_download(5, 7, (PREVIOUS_MONDAY, 10, 11, 0.5), (MONDAY, 20, 22, "NaN")),
    (6, 6, make_timestamp(9), "Too many requests"),
]
EXPECTED_HISTORY = [
    ("A.SA", PREVIOUS_MONDAY, "panel", 3, 10, 11, 0, 10, 5, 3),
    ("A.SA", MONDAY, "quotes", None, 20, 22, 0, 10, 2, 1),
]


def test_backfill_prefers_quotes_then_positive_prices_then_latest_download(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, price_panels=DOWNLOADS, daily_quotes=QUOTES)
    output_dir = str(tmp_path / "out")
    history = backfill_bars(spark, data_dir, output_dir)
    assert collect_sorted_rows(history) == EXPECTED_HISTORY
    assert_same_rows(history, run_sql(BACKFILL_BAR_HISTORY_SQL, data_dir))
    assert collect_sorted_rows(Outputs(spark, output_dir).rejected_panels.read()) == [
        (6, 6, "no_dated_line")
    ]


def test_overlapping_incremental_loads_without_old_quotes_match_full_build(
    spark, tmp_path
):
    for batch_id, (downloads, quotes) in enumerate(
        [(DOWNLOADS[:2], QUOTES), (DOWNLOADS[3:], []), (DOWNLOADS[1:4], [])]
    ):
        data_dir = write_tables(
            tmp_path / str(batch_id), price_panels=downloads, daily_quotes=quotes
        )
        history = backfill_bars(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(history) == EXPECTED_HISTORY


def test_falls_back_to_download_when_quote_bar_becomes_incomplete(spark, tmp_path):
    for batch_id, (downloads, quotes) in enumerate(
        [(DOWNLOADS, QUOTES), ([], [make_quote("A.SA", MONDAY, None)])]
    ):
        data_dir = write_tables(
            tmp_path / str(batch_id), price_panels=downloads, daily_quotes=quotes
        )
        history = backfill_bars(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(history) == [
        EXPECTED_HISTORY[0],
        ("A.SA", MONDAY, "panel", 2, 20, 22, 0, 10, 2, 1),
    ]
