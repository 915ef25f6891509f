"""Tests for scan pruning in small micro-batches and idempotent writes on stream restart."""

import pyarrow.parquet as pq
import pytest

from lotwise.operators.holdings import merge_lots
from lotwise.operators.outdated_runs import outdated_runs
from lotwise.sinks.keyed_table import KeyedTable
from lotwise.streaming import holdings
from lotwise.streaming.holdings import BucketedHoldings
from lotwise.streaming.quotes import DividendNotices, PortfolioReturns
from lotwise.streaming.requests import OutdatedRuns, RequestedReports
from tests.builders import (
    MONDAY,
    day,
    make_df,
    make_message,
    make_timestamp,
    make_week_quotes,
)
from tests.comparing import collect_sorted_rows

LOTS = [
    (portfolio_id, f"T{portfolio_id % 20}", "FII", 1) for portfolio_id in range(100)
] + [(7, "B", "FII", 2)]
ONE_QUOTE = make_message(1, make_timestamp(6), "B.SA", MONDAY, 10, dividends=1)
ONE_REQUEST = (1, 7, make_timestamp(5, 12), "made-up@example.com")


def make_batch(spark, runs=(), messages=()):
    return make_df(spark, "report_runs", runs).unionByName(
        make_df(spark, "quote_feed", messages), allowMissingColumns=True
    )


@pytest.mark.parametrize(
    "kind, filters",
    [
        (PortfolioReturns, ["EqualTo(ticker,B)", "EqualTo(portfolio_id,7)"]),
        (DividendNotices, ["EqualTo(ticker,B)"]),
        (RequestedReports, ["EqualTo(portfolio_id,7)"]),
        (OutdatedRuns, ["EqualTo(portfolio_id,7)", "EqualTo(ticker,B)"]),
    ],
)
def test_small_batch_pushes_down_key_filters(
    spark, tmp_path, monkeypatch, settings, capsys, kind, filters
):
    def near_with_explain(*args):
        df = original_near(*args)
        df.explain()
        return df

    original_near = BucketedHoldings.near
    monkeypatch.setattr(BucketedHoldings, "near", near_with_explain)
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    rows_by_table = {
        "positions": LOTS,
        "recipients": [(7, "made-up@example.com")],
        "daily_quotes": make_week_quotes("B.SA", 1, 2),
    }
    rows_by_table |= {"report_runs": [ONE_REQUEST], "quote_feed": [ONE_QUOTE]}
    job = kind(
        spark,
        str(tmp_path),
        *(
            make_df(spark, table.name, rows_by_table[table.name])
            for table in kind.FIXED
        ),
    )
    for batch_id, table in enumerate(kind.STREAMED):
        batch = make_df(spark, table.name, rows_by_table[table.name])
        job.merge(
            batch.unionByName(make_batch(spark), allowMissingColumns=True), batch_id
        )
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "FileScan parquet" in line
    ]
    assert all(
        pushed_filter in scan
        for pushed_filter, scan in zip(filters, scans, strict=True)
    )
    assert collect_sorted_rows(job.result(), "portfolio_id") == [(7,)]


def test_restart_rewrites_holdings_only_when_positions_change(spark, tmp_path):
    def init_job(lots):
        job = DividendNotices(spark, str(tmp_path), make_df(spark, "positions", lots))
        mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
        return mtimes, collect_sorted_rows(
            job.holdings.near(spark.sql("SELECT 'B' AS ticker"), "ticker"), "quantity"
        )

    initial_mtimes, _ = init_job(LOTS)
    assert init_job(LOTS[::-1]) == (initial_mtimes, [(2,)])
    updated_mtimes, quantities = init_job([*LOTS[:-1], (7, "B", "FII", 3)])
    assert initial_mtimes.items() < updated_mtimes.items() and quantities == [(3,)]


def test_lookup_prunes_unrelated_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(holdings, "LOTS_PER_BUCKET", 10)
    bucketed_holdings = BucketedHoldings(
        str(tmp_path), make_df(spark, "positions", LOTS), merge_lots, "ticker"
    )
    # Corrupt the other buckets' files so the lookup fails if it reads them.
    unrelated_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "T3" not in pq.read_table(path)["ticker"].to_pylist()
    ]
    for path in unrelated_files:
        path.write_bytes(bytes(path.stat().st_size))
    result = bucketed_holdings.near(spark.sql("SELECT 'T3' AS ticker"), "ticker")
    assert unrelated_files and collect_sorted_rows(result, "portfolio_id") == [
        (3,),
        (23,),
        (43,),
        (63,),
        (83,),
    ]


def test_outdated_runs_processes_new_messages_incrementally(
    spark, tmp_path, monkeypatch
):
    def spy_outdated_runs(runs, messages, holdings_df, **kwargs):
        input_counts.append((messages.count(), holdings_df.count()))
        return outdated_runs(runs, messages, holdings_df, **kwargs)

    def process_batch(batch_id, *messages, runs=()):
        job.merge(make_batch(spark, runs, messages), batch_id)
        return collect_sorted_rows(job.result().drop("portfolio_id"))

    job = OutdatedRuns(spark, str(tmp_path), make_df(spark, "positions", LOTS))
    input_counts = []
    monkeypatch.setattr("lotwise.streaming.requests.outdated_runs", spy_outdated_runs)
    runs = [(hour, 7, make_timestamp(5, hour)) for hour in (6, 12, 18)]
    noon_message = make_message(1, make_timestamp(5, 12), "B.SA", day(2), 10)
    next_week_message = make_message(2, make_timestamp(12, 18), "B.SA", day(3), 10)
    assert process_batch(0, noon_message, next_week_message, runs=runs) == [
        (6, 1, 1, day(2)),
        (18, 1, 1, day(3)),
    ]
    result = process_batch(
        1,
        noon_message,
        make_message(3, make_timestamp(7), "B.SA", MONDAY, 10),
        runs=runs[:1],
    )
    assert result == [
        (6, 2, 1, MONDAY),
        (12, 1, 1, MONDAY),
        (18, 2, 1, MONDAY),
    ] and input_counts == [(2, 2), (1, 1)]


def test_batch_retry_is_idempotent_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    def upsert_or_fail(table, *args):
        if failure_points and table.path.endswith(failure_points[0]):
            raise InterruptedError(failure_points.pop(0))
        original_upsert(table, *args)

    job = OutdatedRuns(spark, str(tmp_path), make_df(spark, "positions", LOTS))
    original_upsert = KeyedTable.upsert
    job.merge(make_batch(spark, [ONE_REQUEST], [ONE_QUOTE]), 0)
    batch = make_batch(
        spark,
        [(2, 7, make_timestamp(5, 13))],
        [make_message(2, make_timestamp(7), "T7.SA", day(1), 10)],
    )
    failure_points = ["/safe_periods", "/runs", "/messages"]
    monkeypatch.setattr(KeyedTable, "upsert", upsert_or_fail)
    while failure_points:
        with pytest.raises(InterruptedError):
            job.merge(batch, 1)
    job.merge(batch, 1)
    assert collect_sorted_rows(job.result()) == [
        (1, 7, 2, 2, MONDAY),
        (2, 7, 2, 2, MONDAY),
    ]
