"""Tests for the streaming job that serves report requests. All email addresses are fictitious."""

import pytest

from lotwise.jobs.outputs import Outputs
from lotwise.jobs.reporting import run_weekly_report
from lotwise.operators import skew
from lotwise.plans.reports_sql import REQUESTED_RUN_RETURNS_SQL
from lotwise.plans.streams_sql import STREAM_RUN_QUEUE_SQL
from lotwise.streaming.requests import RequestedReports
from tests.awkward import write_edge_case_tables
from tests.builders import (
    MONDAY,
    SATURDAY,
    day,
    make_timestamp,
    make_quote,
    make_week_quotes,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.documents import parse_report
from tests.test_streaming import run_until_interrupted

SENDER = "reports@example.com"
SERVED_SQL = f"""
SELECT portfolio_id, run_date, week_start, run_id, sender, recipient,
       greatest(week_start, period_start) || ' a ' || least(week_start + 6, period_end) AS heading, return_pct
FROM ({STREAM_RUN_QUEUE_SQL}) JOIN ({REQUESTED_RUN_RETURNS_SQL}) USING (run_id, portfolio_id) WHERE status = 'ready'"""


@pytest.fixture
def serve(spark, tmp_path):
    """Provide a function that appends requests to a small dataset, runs the stream and returns the job."""
    data_dir = write_tables(
        tmp_path / "in",
        positions=[
            (1, "A", "FII", 2),
            (1, "B", "Acoes", 1),
            (2, "A", "FII", 1),
            (3, "UNQUOTED", "FII", 1),
        ],
        daily_quotes=[
            *make_week_quotes("A.SA", 10, 11, dividends=0.5),
            *make_week_quotes("B.SA", 20, 19),
            *make_week_quotes("^BVSP", 100, 101),
            make_quote("A.SA", day(7), 12, open=8),
        ],
        recipients=[(1, "one@example.com"), (3, "three@example.com")],
    )

    def run(*requests):
        write_tables(tmp_path / "in", report_runs=requests)
        RequestedReports.run(spark, data_dir, str(tmp_path / "out"))
        static_dfs = (table.read(spark, data_dir) for table in RequestedReports.FIXED)
        return RequestedReports(spark, str(tmp_path / "out"), *static_dfs)

    return run


def test_serves_eligible_requests_exactly_once_despite_reordering_and_restart(
    spark, tmp_path, monkeypatch
):
    full_data_dir = write_edge_case_tables(tmp_path / "whole")
    static_tables = {
        table.name: run_sql(f"FROM {table.name}", full_data_dir).to_pylist()
        for table in RequestedReports.FIXED
    }
    runs = run_sql("FROM report_runs", full_data_dir).to_pylist()
    data_dir = write_tables(tmp_path / "in", **static_tables, report_runs=runs[0::2])

    def run():
        return RequestedReports.run(spark, data_dir, str(tmp_path / "out"))

    run()
    write_tables(tmp_path / "in", report_runs=runs[1::2])
    run_until_interrupted(monkeypatch, run, after_writing=True)
    outbox = run()
    expected = run_sql(SERVED_SQL, full_data_dir)
    assert expected.num_rows
    assert_same_rows(outbox.select(expected.column_names), expected)
    for heading, table_rows, html in collect_sorted_rows(
        outbox, "heading", "table_rows", "html"
    ):
        rendered_heading, tables = parse_report(html)
        assert (rendered_heading, sum(len(rows) - 1 for rows in tables.values())) == (
            heading,
            table_rows,
        )


def test_each_run_date_uses_own_window_and_preserves_weekly_outbox(
    spark, tmp_path, serve
):
    weekly_outbox = run_weekly_report(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), SATURDAY, SENDER
    )
    message_cols = [
        "sender",
        "recipient",
        "subject",
        "content_type",
        "table_rows",
        "html",
    ]
    before = collect_sorted_rows(weekly_outbox, *message_cols)
    outbox = serve(
        (1, 1, make_timestamp(5), SENDER), (2, 1, make_timestamp(8), SENDER)
    ).result()
    assert collect_sorted_rows(outbox.filter("run_id = 1"), *message_cols) == before
    assert collect_sorted_rows(
        outbox.filter("run_id = 2"), "week_start", "heading", "return_pct", "table_rows"
    ) == [
        (MONDAY, "2024-06-27 a 2024-06-30", 0.0, 9),
        (day(7), "2024-07-01 a 2024-07-01", 50.0, 4),
    ]
    assert (
        collect_sorted_rows(
            Outputs(spark, str(tmp_path / "out")).outbox.read(), *message_cols
        )
        == before
    )


def test_earlier_request_supersedes_later_and_duplicates_write_nothing(tmp_path, serve):
    job = serve(
        (5, 1, make_timestamp(5, 9), SENDER),
        (6, 2, make_timestamp(5), SENDER),
        (7, 3, make_timestamp(5), SENDER),
    )
    expected_unserved = [(6, "no_recipient"), (7, "nothing_priced")]
    assert (
        collect_sorted_rows(job.unserved.read(), "run_id", "reason")
        == expected_unserved
    )

    job = serve(
        (5, 1, make_timestamp(5, 9), SENDER), (1, 1, make_timestamp(5, 10), SENDER)
    )
    assert collect_sorted_rows(job.result(), "run_id") == [(5,)]
    assert len(list((tmp_path / "out" / job.NAME / "table").iterdir())) == 1

    job = serve((9, 1, make_timestamp(5, 8), ""))
    assert job.result().isEmpty()
    assert collect_sorted_rows(job.unserved.read(), "run_id", "reason") == [
        *expected_unserved,
        (9, "no_sender"),
    ]

    job = serve((8, 1, make_timestamp(5, 8), SENDER))
    assert collect_sorted_rows(job.result(), "run_id") == [(8,)]
    assert (
        collect_sorted_rows(job.unserved.read(), "run_id", "reason")
        == expected_unserved
    )


def test_portfolio_ranked_across_tasks_produces_same_reports(
    spark, tmp_path, serve, settings, monkeypatch
):
    expected = collect_sorted_rows(
        serve(
            (1, 1, make_timestamp(5), SENDER), (2, 1, make_timestamp(8), SENDER)
        ).result()
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        collect_sorted_rows(
            RequestedReports.run(spark, str(tmp_path / "in"), str(tmp_path / "split"))
        )
        == expected
    )
