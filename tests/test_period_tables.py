"""Tests for storing report tables for a given period."""

import pytest

from lotwise.jobs.outputs import Outputs
from lotwise.jobs.reporting import store_period_tables
from tests.builders import MONDAY, day, make_quote, make_week_quotes, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    """Provide a function that runs the job for a period and returns all stored `week_start, close, whole_week` rows."""
    quotes = [
        *make_week_quotes("A.SA", 8, 9, monday=day(-7)),
        *make_week_quotes("A.SA", 10, 12),
        make_quote("A.SA", day(2), 11),
    ]
    data_dir = write_tables(
        tmp_path / "in", positions=[(1, "A", "FII", 1)] * 2, daily_quotes=quotes
    )
    outputs = Outputs(spark, str(tmp_path / "out"))

    def run(start=None, end=None):
        store_period_tables(spark, data_dir, str(tmp_path / "out"), start, end)
        holdings = collect_sorted_rows(
            outputs.period_tables.read().filter("section = 5"),
            "week_start",
            "money",
            "whole_week",
        )
        assert collect_sorted_rows(
            outputs.period_lots.read(), "week_start", "close", "whole_week"
        ) == sorted(holdings * 2)
        return holdings

    return run


def test_longer_period_completes_partial_week_and_preserves_other_weeks(store):
    assert store(MONDAY, day(1)) == [(MONDAY, 10, False)]
    assert store(MONDAY, day(2)) == [(MONDAY, 11, False)]
    assert store(end=day(-3)) == [(day(-7), 9, True), (MONDAY, 11, False)]
    assert store(start=MONDAY) == [(day(-7), 9, True), (MONDAY, 12, True)]


def test_partial_week_does_not_overwrite_complete_week(store):
    complete_weeks = [(day(-7), 9, True), (MONDAY, 12, True)]
    assert store() == complete_weeks
    assert store(day(-5), day(2)) == complete_weeks
    assert store(day(-7), day(2)) == complete_weeks
    assert store(day(-2), day(-1)) == complete_weeks


def test_rerun_preserves_week_with_only_unheld_ticker_quotes(spark, tmp_path, store):
    store()
    outputs = Outputs(spark, str(tmp_path / "out"))
    before = [
        collect_sorted_rows(table.read())
        for table in (outputs.period_tables, outputs.period_lots)
    ]
    quotes = [*make_week_quotes("A.SA", 10, 12), make_quote("UNHELD.SA", day(-7), 5)]
    rerun_dir = write_tables(
        tmp_path / "rerun", positions=[(1, "A", "FII", 1)] * 2, daily_quotes=quotes
    )
    store_period_tables(spark, rerun_dir, str(tmp_path / "out"))
    assert [
        collect_sorted_rows(table.read())
        for table in (outputs.period_tables, outputs.period_lots)
    ] == before
