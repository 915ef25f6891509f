"""Tests that queries run on empty or minimal input, as on the first day of a new deployment."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotwise.plans.catalog import discover_queries
from tests.awkward import PANEL_BODIES
from tests.builders import (
    MONDAY,
    make_export_rows,
    make_lots_workbook,
    make_message,
    make_timestamp,
    quotes_from_returns,
    write_tables,
)

COMPOSITE_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if not query.__module__.endswith("steps")
}

MINIMAL_TABLES = {
    "positions": [(1, "AAAA3", "Acoes", 1)],
    "daily_quotes": quotes_from_returns("AAAA3.SA", [0.01, -0.02] * 35),
    "quote_feed": [make_message(1, make_timestamp(0), "AAAA3.SA", MONDAY, 10)],
    "sheet_rows": make_export_rows(1, MONDAY, [("AAAA3", 1)]),
    "workbooks": [
        (1, 1, make_timestamp(0), "made-up.xlsx", make_lots_workbook(("AAAA3", 1)))
    ],
    "price_panels": [(1, 1, make_timestamp(0), PANEL_BODIES[0])],
    "recipients": [(1, "made-up@example.com")],
    "report_runs": [(1, 1, make_timestamp(5))],
    "ticker_changes": [("OLD3", "AAAA3", MONDAY)],
}


@pytest.mark.parametrize("empty", [True, False], ids=["empty tables", "one of each"])
def test_composite_queries_run_on_sparse_input(spark, tmp_path, empty):
    data_dir = write_tables(
        tmp_path,
        **{name: [] if empty else rows for name, rows in MINIMAL_TABLES.items()}
    )
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(
                COMPOSITE_QUERIES,
                pool.map(
                    lambda query: len(query(spark, data_dir).collect()),
                    COMPOSITE_QUERIES.values(),
                ),
            )
        )
    if empty:
        assert {name: count for name, count in row_counts.items() if count} == {
            "held_symbols": 2,
            "approx_distinct_holders": 1,
        }
    else:
        assert (
            row_counts["weekly_report_outbox"]
            == row_counts["asset_type_classifier"]
            == row_counts["portfolio_segments"]
            == 1
        )
