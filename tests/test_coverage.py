from lotwise.operators.coverage import suggest_ticker_repairs
from lotwise.operators.links import resolve_ticker_changes
from lotwise.plans.reports import unpriced_holdings
from tests.builders import MONDAY, day, make_df, make_quote, write_tables
from tests.comparing import collect_sorted_rows


def test_unpriced_holdings_reports_first_matching_reason(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        positions=[
            (1, ticker, "Acoes", 1)
            for ticker in ["OK3", "HALF3", "IDLE3", "OLD3", "o k3", "??", "??", None]
        ],
        daily_quotes=[
            make_quote("OK3.SA", MONDAY, 1),
            make_quote("HALF3.SA", MONDAY, None),
            make_quote("IDLE3.SA", day(5), 1),
        ],
        ticker_changes=[("OLD3", "OK3", day(-900)), ("IDLE3", None, day(-900))],
    )
    assert collect_sorted_rows(
        unpriced_holdings(spark, data_dir), "ticker", "lots", "reason"
    ) == [
        ("??", 2, "unknown"),
        ("HALF3", 1, "incomplete_bar"),
        ("IDLE3", 1, "not_traded"),
        ("OLD3", 1, "retired"),
        ("o k3", 1, "misspelt"),
    ]


def test_suggests_minimal_repair_that_matches_quoted_ticker(spark):
    held_tickers = ["OK3", " ok3.sa", "OK3F", "old3f", "OK3FF", "LOST3", "BOTH4 "]
    positions = make_df(
        spark, "positions", [(1, ticker, "Acoes", 1) for ticker in held_tickers]
    )
    quotes = make_df(
        spark,
        "daily_quotes",
        [make_quote("OK3.SA", MONDAY, 1), make_quote("BOTH4.SA", MONDAY, 1)],
    )
    renames = [
        ("OLD3", "MID3"),
        ("MID3", "OK3"),
        ("LOST3", "NOWHERE3"),
        ("BOTH4", "OK3"),
    ]
    changes = resolve_ticker_changes(
        make_df(spark, "ticker_changes", [(*rename, MONDAY) for rename in renames])
    )
    assert collect_sorted_rows(
        suggest_ticker_repairs(positions, quotes, changes),
        "ticker",
        "quoted_ticker",
        "repair",
    ) == [
        (" ok3.sa", "OK3", "spelling"),
        ("BOTH4 ", "BOTH4", "spelling"),
        ("OK3F", "OK3", "odd_lot"),
        ("old3f", "OK3", "renamed"),
    ]
