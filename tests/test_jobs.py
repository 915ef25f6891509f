"""Tests for batch job output tables after reruns, incremental loads and out-of-order input."""

import pytest

from lotwise.jobs import holdings, market_data
from lotwise.jobs.outputs import Outputs
from lotwise.jobs.reporting import store_portfolio_values
from lotwise.plans.holdings_sql import (
    HOLDINGS_HISTORY_SQL,
    REPLACE_PORTFOLIO_SNAPSHOTS_SQL,
)
from lotwise.plans.market_data_sql import MERGE_QUOTE_FEED_SQL, WEEKLY_BARS_SQL
from tests.awkward import PANEL_BODIES, write_edge_case_tables
from tests.builders import (
    MONDAY,
    QUANTITY,
    TICKER,
    day,
    make_export_rows,
    make_message,
    make_timestamp,
    make_quote,
    make_week_quotes,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def awkward_dir(tmp_path):
    return write_edge_case_tables(tmp_path / "awkward")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


def read_records(data_dir, table, condition="true"):
    return run_sql(f"SELECT * FROM {table} WHERE {condition}", data_dir).to_pylist()


def test_load_exports_is_idempotent(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        sheet_rows=make_export_rows(1, MONDAY, [("A", 1), ("B", "12,00")], Tipo="ON")
        * 2,
    )
    for _ in range(2):
        valid_lot, invalid_lot = (
            holdings.load_exports(spark, data_dir, output_dir).sort("row_no").collect()
        )
        assert (valid_lot.asset_type, valid_lot.status, valid_lot.other_cells) == (
            "Acoes",
            "ok",
            {"Tipo": "ON"},
        )
        (rejected,) = Outputs(spark, output_dir).rejected_lots.read().collect()
        assert (rejected.row_no, rejected.status) == (invalid_lot.row_no, "no_quantity")
        assert rejected.cells == {TICKER: "B", QUANTITY: "12,00", "Tipo": "ON"}


@pytest.mark.parametrize(
    "job, sql",
    [
        (holdings.replace_snapshots, REPLACE_PORTFOLIO_SNAPSHOTS_SQL),
        (holdings.update_history, HOLDINGS_HISTORY_SQL),
    ],
    ids=["snapshots", "history"],
)
def test_late_and_duplicate_exports_match_full_load(
    spark, tmp_path, awkward_dir, output_dir, job, sql
):
    positions = read_records(awkward_dir, "positions")
    for batch_id, bucket in enumerate([0, 1, 2, 0]):
        batch = read_records(
            awkward_dir, "sheet_rows", f"hash(portfolio_id, export_date) % 3 = {bucket}"
        )
        stored_df = job(
            spark,
            write_tables(
                tmp_path / str(batch_id), positions=positions, sheet_rows=batch
            ),
            output_dir,
        )
    assert_same_rows(stored_df, run_sql(sql, awkward_dir))


@pytest.mark.parametrize("job", [market_data.store_weekly_bars, store_portfolio_values])
def test_rerun_overwrites_only_weeks_in_input_quotes(spark, tmp_path, output_dir, job):
    def run_job(run_name, closes):
        quotes = [
            row
            for offset, close in closes.items()
            for row in make_week_quotes("A.SA", 10, close, monday=day(offset))
        ]
        data_dir = write_tables(
            tmp_path / run_name, daily_quotes=quotes, positions=[(1, "A", "FII", 1)]
        )
        return job(spark, data_dir, output_dir)

    run_job("first", {0: 11, 7: 12, 14: 13})
    assert collect_sorted_rows(
        run_job("second", {7: 15, 14: None}), "week_start", "return_pct"
    ) == [(day(0), 10.0), (day(7), 50.0)]


def test_quotes_for_unheld_ticker_leave_stored_values_unchanged(
    spark, tmp_path, output_dir
):
    for symbol in ("A.SA", "UNHELD.SA"):
        tables = {
            "daily_quotes": make_week_quotes(symbol, 10, 11),
            "positions": [(1, "A", "FII", 1)],
        }
        stored_df = store_portfolio_values(
            spark, write_tables(tmp_path / symbol, **tables), output_dir
        )
        assert collect_sorted_rows(stored_df, "week_start", "total_value") == [
            (MONDAY, 11.0)
        ]


def test_refresh_bars_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path, awkward_dir, output_dir
):
    merged_dir = write_tables(
        tmp_path / "merged",
        daily_quotes=run_sql(MERGE_QUOTE_FEED_SQL, awkward_dir).to_pylist(),
    )
    changes = market_data.refresh_bars(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(changes.select("action").distinct()) == [
        ("deleted",),
        ("inserted",),
        ("updated",),
    ]
    assert_same_rows(
        Outputs(spark, output_dir).weekly_bars.read(),
        run_sql(WEEKLY_BARS_SQL, merged_dir),
    )

    files_before = set((tmp_path / "out").rglob("*.parquet"))
    assert market_data.refresh_bars(spark, awkward_dir, output_dir).isEmpty()
    assert set((tmp_path / "out").rglob("*.parquet")) == files_before


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "reversed"])
def test_corrections_persist_across_feed_batches(spark, tmp_path, output_dir, order):
    feeds = [
        [
            make_message(1, make_timestamp(5), "A.SA", MONDAY, 20),
            make_message(2, make_timestamp(5), "A.SA", day(4), 25),
        ],
        [make_message(3, make_timestamp(6), "A.SA", day(4), 30)],
    ]
    for batch_id, feed in enumerate(feeds[::order]):
        data_dir = write_tables(
            tmp_path / str(batch_id),
            daily_quotes=make_week_quotes("A.SA", 10, 11),
            quote_feed=feed,
        )
        market_data.refresh_bars(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        Outputs(spark, output_dir).weekly_bars.read(), "open", "close"
    ) == [(20.0, 30.0)]
    assert collect_sorted_rows(
        market_data.store_weekly_bars(spark, data_dir, output_dir), "open", "close"
    ) == [(20.0, 30.0)]


def test_merge_feed_is_independent_of_message_order(
    spark, tmp_path, awkward_dir, output_dir
):
    quotes = read_records(awkward_dir, "daily_quotes")
    for batch_id, bucket in enumerate([1, 0, 1]):
        batch = read_records(
            awkward_dir, "quote_feed", f"hash(message_id) % 2 = {bucket}"
        )
        data_dir = write_tables(
            tmp_path / str(batch_id), daily_quotes=quotes, quote_feed=batch
        )
        merged_df = market_data.merge_feed(spark, data_dir, output_dir)
    assert collect_sorted_rows(merged_df.select("action").distinct()) == [("kept",)]
    assert_same_rows(
        merged_df.drop("action"),
        run_sql(MERGE_QUOTE_FEED_SQL, awkward_dir).drop_columns("action"),
    )

    null_key_sql = "SELECT DISTINCT message_id FROM quote_feed WHERE symbol IS NULL OR trade_date IS NULL"
    quarantine_df = Outputs(spark, output_dir).rejected_messages.read()
    assert_same_rows(
        quarantine_df.select("message_id"), run_sql(null_key_sql, awkward_dir)
    )


def test_screen_quotes_splits_clean_and_rejected_rows(spark, tmp_path, output_dir):
    quotes = [
        make_quote("A", MONDAY, 1),
        make_quote("A", MONDAY, 1),
        make_quote("B", day(5), -1),
        make_quote("C", MONDAY, 2, high=1),
    ]
    for _ in range(2):
        market_data.screen_quotes(
            spark, write_tables(tmp_path / "in", daily_quotes=quotes), output_dir
        )
    outputs = Outputs(spark, output_dir)
    assert collect_sorted_rows(outputs.clean_quotes.read(), "symbol") == [("A",)]
    assert collect_sorted_rows(outputs.rejected_quotes.read(), "symbol", "rules") == [
        ("B", ["non_positive_price", "weekend", "repeated"]),
        ("C", ["outside_range", "repeated"]),
    ]


def test_rejected_downloads_are_quarantined_with_a_reason(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        price_panels=[
            (n, 1, make_timestamp(0), body) for n, body in enumerate(PANEL_BODIES)
        ],
    )
    for _ in range(2):
        assert market_data.import_price_panels(spark, data_dir, output_dir).count() == 9
    assert dict(
        collect_sorted_rows(
            Outputs(spark, output_dir).rejected_panels.read(), "download_id", "reason"
        )
    ) == {
        3: "repeated_column",
        4: "repeated_date",
        5: "bad_date",
        6: "bad_date",
        7: "unequal_cell_counts",
        8: "no_dated_line",
        10: "no_dated_line",
        11: "no_dated_line",
        12: "no_body",
    }
