"""Tests for streaming jobs across micro-batches, including checkpoint recovery after a mid-batch failure."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from lotwise.operators.valuation import position_value
from lotwise.plans import streams_sql
from lotwise.sinks.keyed_table import KeyedTable
from lotwise.sources.tables import QUOTE_FEED
from lotwise.streaming.base import read_pruned_by_keys
from lotwise.streaming.closed_weeks import MERGE_BEFORE_SHUFFLE, ClosedWeekBars
from lotwise.streaming.feed_health import FeedHealth
from lotwise.streaming.quotes import (
    DividendNotices,
    LatestPrices,
    PortfolioReturns,
    WeeklyBars,
)
from lotwise.streaming.requests import OutdatedRuns, RunQueue
from lotwise.streaming.uploads import WorkbookPositions
from tests.awkward import write_edge_case_tables
from tests.builders import (
    MONDAY,
    day,
    make_df,
    make_lots_workbook,
    make_message,
    make_timestamp,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def run_until_interrupted(monkeypatch, run_stream, after_writing):
    """Run a stream and inject a failure at its result table upsert, before Spark commits the batch."""
    original_upsert = KeyedTable.upsert

    def upsert_with_failure(table, *args, **kwargs):
        is_result_table = table.path.endswith("/table")
        if after_writing or not is_result_table:
            original_upsert(table, *args, **kwargs)
        if is_result_table:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_with_failure)
        run_stream()


@pytest.mark.parametrize(
    "job, sql, after_writing",
    [
        (WeeklyBars, streams_sql.STREAM_WEEKLY_BARS_SQL, False),
        (LatestPrices, streams_sql.STREAM_LATEST_PRICES_SQL, True),
        (PortfolioReturns, streams_sql.STREAM_PORTFOLIO_RETURNS_SQL, False),
        (DividendNotices, streams_sql.STREAM_DIVIDEND_NOTICES_SQL, True),
        (FeedHealth, streams_sql.STREAM_FEED_HEALTH_SQL, True),
        (RunQueue, streams_sql.STREAM_RUN_QUEUE_SQL, True),
        (OutdatedRuns, streams_sql.STREAM_OUTDATED_RUNS_SQL, False),
    ],
    ids=lambda value: getattr(value, "NAME", ""),
)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, tmp_path, monkeypatch, job, sql, after_writing
):
    full_data_dir = write_edge_case_tables(tmp_path / "whole")
    table_names = ("positions", "recipients", "quote_feed", "report_runs")
    positions, recipients, feed, runs = (
        run_sql(f"SELECT * FROM {name}", full_data_dir).to_pylist()
        for name in table_names
    )
    data_dir = write_tables(tmp_path / "in", positions=positions, recipients=recipients)

    def run_stream():
        return job.run(spark, data_dir, str(tmp_path / "out"))

    write_tables(tmp_path / "in", quote_feed=feed[0::2], report_runs=runs[0::2])
    run_stream()
    write_tables(tmp_path / "in", quote_feed=feed[1::2], report_runs=runs[1::2])
    run_until_interrupted(monkeypatch, run_stream, after_writing)
    assert_same_rows(run_stream(), run_sql(sql, full_data_dir))


def test_closed_week_bars_match_batch_on_ordered_input(spark, tmp_path):
    full_data_dir = write_edge_case_tables(tmp_path / "whole")
    feed = run_sql(
        "SELECT * FROM quote_feed ORDER BY received_at", full_data_dir
    ).to_pylist()
    snapshots = []
    for offsets in ([0, 150], [300, 450]):
        for offset in offsets:
            data_dir = write_tables(
                tmp_path / "in", quote_feed=feed[offset : offset + 150]
            )
            os.utime(max((tmp_path / "in").glob("*/part-*")), (offset, offset))
        bars = ClosedWeekBars.run(
            spark, data_dir, str(tmp_path / "out"), files_per_batch=1
        )
        snapshots.append(set(collect_sorted_rows(bars)))
    assert set() < snapshots[0] < snapshots[1]
    assert_same_rows(
        bars, run_sql(streams_sql.STREAM_CLOSED_WEEK_BARS_SQL, full_data_dir)
    )


def test_week_closes_exactly_at_watermark_and_drops_late_data(spark, tmp_path):
    def process_messages(*messages):
        data_dir = write_tables(tmp_path / "in", quote_feed=messages)
        query = job.start(QUOTE_FEED.stream(spark, data_dir))
        query.awaitTermination()
        return (
            collect_sorted_rows(job.result(), "close"),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    job = ClosedWeekBars(spark, str(tmp_path / "out"))
    assert process_messages(
        make_message(1, make_timestamp(0), "A", MONDAY, 10),
        make_message(2, make_timestamp(7, 23.9999), "A", MONDAY, 11),
    ) == ([], 1)
    assert process_messages(make_message(3, make_timestamp(8), None, None, None)) == (
        [(11.0,)],
        0,
    )
    assert process_messages(
        make_message(4, make_timestamp(8), "A", MONDAY, 12),
        make_message(5, make_timestamp(1), "A", day(1), 13),
    ) == ([(11.0,)], 0)
    assert MERGE_BEFORE_SHUFFLE not in spark.conf.getAll


def test_running_stream_detects_first_file_in_empty_directory(spark, tmp_path):
    (tmp_path / "in" / "quote_feed.parquet").mkdir(parents=True)
    job = WeeklyBars(spark, str(tmp_path / "out"))
    query = job.start(
        QUOTE_FEED.stream(spark, str(tmp_path / "in")), every="100 milliseconds"
    )
    try:
        write_tables(
            tmp_path / "new",
            quote_feed=[make_message(1, make_timestamp(0), "A", MONDAY, 10)],
        )
        (tmp_path / "in/quote_feed.parquet/first.parquet").hardlink_to(
            next(tmp_path.glob("new/*/*"))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "symbol", "close") == [("A", 10.0)]


def merge(spark, job, *messages):
    job.merge(make_df(spark, "quote_feed", messages), batch_id=0)
    return job.result()


@pytest.mark.parametrize("kind", [WeeklyBars, PortfolioReturns, DividendNotices])
def test_correction_retracts_result_and_stale_message_is_ignored(spark, tmp_path, kind):
    static_inputs = (
        []
        if kind is WeeklyBars
        else [make_df(spark, "positions", [(1, "A", "FII", 2)])]
    )
    job = kind(spark, str(tmp_path), *static_inputs)
    assert (
        merge(
            spark,
            job,
            make_message(1, make_timestamp(0), "A.SA", MONDAY, 10, dividends=1),
        ).count()
        == 1
    )
    assert merge(
        spark, job, make_message(2, make_timestamp(2), "A.SA", MONDAY, None)
    ).isEmpty()
    assert merge(
        spark, job, make_message(3, make_timestamp(1), "A.SA", MONDAY, 10, dividends=1)
    ).isEmpty()


def test_batch_revalues_only_affected_portfolios(spark, tmp_path, monkeypatch):
    def spy_position_value(lots):
        lot_counts.append(lots.count())
        return position_value(lots)

    lot_counts = []
    monkeypatch.setattr("lotwise.streaming.quotes.position_value", spy_position_value)
    lots = [(portfolio_id, "A", "FII", 1) for portfolio_id in range(50)] + [
        (7, "B", "FII", 2)
    ]
    job = PortfolioReturns(spark, str(tmp_path), make_df(spark, "positions", lots))
    for message_id, symbol in enumerate(["A.SA", "UNHELD.SA", "B.SA"]):
        result = merge(
            spark, job, make_message(message_id, make_timestamp(0), symbol, MONDAY, 10)
        )
    assert lot_counts == [50, 2]
    assert collect_sorted_rows(result.groupBy("total_value").count()) == [
        (10.0, 49),
        (30.0, 1),
    ]


def test_repeated_corrections_do_not_increase_rows_scanned(
    spark, tmp_path, monkeypatch, settings, capsys
):
    monkeypatch.setattr("lotwise.sinks.keyed_table.MAX_DELTAS", 1)
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    job = WeeklyBars(spark, str(tmp_path))
    merge(
        spark,
        job,
        *(
            make_message(message_id, make_timestamp(0), f"S{message_id}", MONDAY, 10)
            for message_id in range(20)
        ),
    )
    for message_id in range(20, 24):
        bars = merge(
            spark,
            job,
            make_message(message_id, make_timestamp(1), "S1", MONDAY, message_id),
        )
        assert spark.read.parquet(*job.winners.read().inputFiles()).count() <= 21
    assert collect_sorted_rows(bars.filter("symbol = 'S1'"), "close") == [(23.0,)]

    read_pruned_by_keys(job.winners, spark.sql("SELECT 'S1' AS symbol")).explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert scans and all("EqualTo(symbol,S1)" in scan for scan in scans)


def test_latest_prices_fall_back_to_older_quotes_after_retraction(spark, tmp_path):
    def process_messages(*messages):
        return collect_sorted_rows(
            merge(spark, job, *messages), "close", "message_id", "previous_close"
        )

    job = LatestPrices(spark, str(tmp_path))
    assert process_messages(
        *(
            make_message(n, make_timestamp(0), "A", day(-7 * n), 10 + n)
            for n in range(3)
        )
    ) == [(10.0, 0, 11.0)]
    assert process_messages(make_message(3, make_timestamp(1), "A", day(-4), 20)) == [
        (10.0, 0, 20.0)
    ]
    assert process_messages(
        make_message(4, make_timestamp(2), "A", day(0), 0),
        make_message(5, make_timestamp(2), "A", day(-7), None),
    ) == [(20.0, 3, 12.0)]
    assert (
        process_messages(
            make_message(6, make_timestamp(3), "A", day(-4), -1),
            make_message(7, make_timestamp(3), "A", day(-14), -1),
        )
        == []
    )


def test_latest_readable_upload_replaces_portfolio_positions(
    spark, tmp_path, monkeypatch
):
    def write_uploads(*uploads):
        rows = [
            (
                upload_id,
                portfolio_id,
                make_timestamp(day_offset),
                "made-up.xlsx",
                content,
            )
            for upload_id, portfolio_id, day_offset, content in uploads
        ]
        write_tables(tmp_path / "in", workbooks=rows)

    def run_stream():
        lots = WorkbookPositions.run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        return collect_sorted_rows(lots, "portfolio_id", "upload_id", "ticker")

    write_uploads(
        (1, 1, 1, make_lots_workbook(("A", 1), ("A", 1))),
        (2, 2, 1, make_lots_workbook(("B", 1))),
    )
    assert run_stream() == [(1, 1, "A"), (1, 1, "A"), (2, 2, "B")]
    write_uploads(
        (3, 1, 2, make_lots_workbook(("C", 1))),
        (4, 1, 3, b"made-up error page"),
        (5, 2, 3, make_lots_workbook()),
    )
    run_until_interrupted(monkeypatch, run_stream, after_writing=True)
    assert run_stream() == [(1, 3, "C")]
    write_uploads(
        (6, 1, 0, make_lots_workbook(("D", 1))), (7, 2, 2, make_lots_workbook(("E", 1)))
    )
    assert run_stream() == [(1, 3, "C")]
    quarantine = WorkbookPositions(spark, str(tmp_path / "out")).quarantine
    assert collect_sorted_rows(quarantine.read(), "upload_id", "reason") == [
        (4, "not_xlsx")
    ]
