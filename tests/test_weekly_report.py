"""End-to-end tests of the weekly report against hand-calculated results for one week."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lotwise.functions.display import format_percent, return_colour
from lotwise.jobs.holdings import replace_snapshots
from lotwise.jobs.market_data import merge_feed
from lotwise.jobs.outputs import Outputs
from lotwise.jobs.reporting import run_catch_up, run_weekly_report, run_workbook_report
from lotwise.operators.bars import weekly_bars
from lotwise.operators.rendering import render_table
from lotwise.plans import reports, steps
from lotwise.plans.reports_sql import REPORT_TABLE_ROWS_SQL
from lotwise.plans.steps_sql import PORTFOLIO_RETURN_SQL
from lotwise.sources.tables import MissingColumnsError
from tests.builders import (
    MONDAY,
    QUANTITY,
    SATURDAY,
    TICKER,
    make_arrow_table,
    day,
    make_export_rows,
    make_lots_workbook,
    make_timestamp,
    make_quote,
    make_week_quotes,
    workbook,
    write_tables,
)
from tests.builders import make_message as feed_message
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.documents import parse_report

# Placeholder email addresses for testing.
SENDER = "reports@example.com"
RECIPIENTS = [(1, "one@example.com", day(-14)), (2, "two@example.com", day(-7))]

SHEETS = {
    "Acoes": [
        ("AAAA3", 100),
        ("AAAA3", 50),
        ("ITSA4", 200),
        ("BBBB4", 40),
        (None, None),
    ],
    "ETF": [("CCCC11", 10)],
    "FII": [("DDDD11", 20), ("EEEE11", 30)],
    "BDR": [("FFFF34", 5)],
    "Outros": [(None, 1)],
}
POSITIONS = [
    (1, ticker, sheet, quantity)
    for sheet, lots in SHEETS.items()
    for ticker, quantity in lots
]
BARS = [
    ("AAAA3.SA", 10, 11, 0.25),
    ("ITSA4.SA", 8, 8.4),
    ("DDDD11.SA", 80, 82, 2.46),
    ("CCCC11.SA", 100, 100),
    ("FFFF34.SA", 40, 39.2),
    ("EEEE11.SA", 20, 19),
    ("BBBB4.SA", 50, 45),
    ("^BVSP", 100_000, 102_000),
    ("^DJI", 40_000, 39_800),
]
QUOTES = [row for bar in BARS for row in make_week_quotes(*bar)] + make_week_quotes(
    "AAAA3.SA", 8, 10, monday=day(-7)
)

EXPECTED_TABLES = {
    "Dividendos": [
        [TICKER, "Tipo", "Dividendo", "DY"],
        ["AAAA3", "Acoes", "R$ 0.25", "2.27%"],
        ["DDDD11", "FII", "R$ 2.46", "3.0%"],
    ],
    "Resumo Carteira X Indices": [
        ["Ativo", "Retorno"],
        ["^BVSP", "2.0%|green"],
        ["CARTEIRA", "0.91%|green"],
        ["^DJI", "-0.5%|red"],
    ],
    "Maiores altas da semana": [
        [TICKER, "Tipo", "Retorno"],
        ["AAAA3", "Acoes", "10.0%|green"],
        ["ITSA4", "Acoes", "5.0%|green"],
        ["DDDD11", "FII", "2.5%|green"],
    ],
    "Maiores baixas da semana": [
        [TICKER, "Tipo", "Retorno"],
        ["BBBB4", "Acoes", "-10.0%|red"],
        ["EEEE11", "FII", "-5.0%|red"],
        ["FFFF34", "BDR", "-2.0%|red"],
    ],
    "Retornos Carteira": [
        [TICKER, "Tipo", "Preço", "Retorno"],
        ["AAAA3", "Acoes", "R$ 11.0", "10.0%|green"],
        ["ITSA4", "Acoes", "R$ 8.4", "5.0%|green"],
        ["DDDD11", "FII", "R$ 82.0", "2.5%|green"],
        ["CCCC11", "ETF", "R$ 100.0", "0.0%"],
        ["FFFF34", "BDR", "R$ 39.2", "-2.0%|red"],
        ["EEEE11", "FII", "R$ 19.0", "-5.0%|red"],
        ["BBBB4", "Acoes", "R$ 45.0", "-10.0%|red"],
    ],
}


@pytest.fixture
def data_dir(tmp_path):
    positions = [*POSITIONS, (2, "AAAA3", "Acoes", 1)]
    return write_tables(
        tmp_path / "in", positions=positions, daily_quotes=QUOTES, recipients=RECIPIENTS
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


def test_report_message_matches_expected_values(spark, data_dir, output_dir):
    message = (
        run_weekly_report(spark, data_dir, output_dir, SATURDAY, SENDER)
        .filter("portfolio_id = 1")
        .first()
    )
    heading, tables = parse_report(message.html)
    assert list(tables.items()) == list(EXPECTED_TABLES.items())
    assert heading == message.heading == "2024-06-24 a 2024-06-28"
    assert (message.sender, message.recipient, message.content_type) == (
        SENDER,
        "one@example.com",
        "text/html",
    )
    assert (message.subject, message.table_rows) == (
        "Rentabilidade da carteira na semana",
        18,
    )
    assert message.return_pct == pytest.approx(7758 / 8536)


def test_values_are_html_escaped_and_empty_tables_keep_headers(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "in",
        positions=[
            (1, "<b>", 'A&B "x"\r', None),
            (2, "<b>", "", 1),
            (3, "<b>", "FII", 1),
        ],
        daily_quotes=[make_quote("<b>.SA", MONDAY, 5, open=0)],
        recipients=[*RECIPIENTS, (3, "")],
    )
    first_message, second_message = (
        run_weekly_report(spark, data_dir, output_dir, SATURDAY, SENDER)
        .sort("portfolio_id")
        .collect()
    )
    dividends, summary, gainers, losers, holdings = parse_report(first_message.html)[
        1
    ].values()
    assert [len(table) for table in (dividends, gainers, losers)] == [1, 1, 1]
    assert summary[1:] == [["CARTEIRA", "0.0%"]]
    assert holdings[1:] == [["<b>", 'A&B "x"\r', "R$ 5.0", ""]]
    assert parse_report(second_message.html)[1]["Retornos Carteira"][1:] == [
        ["<b>", "", "R$ 5.0", ""]
    ]


def test_rerun_overwrites_only_its_week_partition(
    spark, tmp_path, data_dir, output_dir
):
    def read_outbox_keys():
        return collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/outbox"), "week_start", "portfolio_id"
        )

    run_weekly_report(spark, data_dir, output_dir, day(-2), SENDER)
    run_weekly_report(spark, data_dir, output_dir, SATURDAY, SENDER)
    assert read_outbox_keys() == [(day(-7), 1), (day(-7), 2), (MONDAY, 1), (MONDAY, 2)]

    single_portfolio_dir = write_tables(
        tmp_path / "fewer",
        positions=POSITIONS,
        daily_quotes=QUOTES,
        recipients=RECIPIENTS,
    )
    assert (
        run_weekly_report(
            spark, single_portfolio_dir, output_dir, SATURDAY, SENDER
        ).count()
        == 1
    )
    assert read_outbox_keys() == [(day(-7), 1), (day(-7), 2), (MONDAY, 1)]

    no_recipients_dir = write_tables(
        tmp_path / "nobody", positions=POSITIONS, daily_quotes=QUOTES, recipients=[]
    )
    assert run_weekly_report(
        spark, no_recipients_dir, output_dir, SATURDAY, SENDER
    ).isEmpty()
    assert read_outbox_keys() == [(day(-7), 1), (day(-7), 2)]


def test_merged_option_includes_exports_and_corrections(
    spark, tmp_path, data_dir, output_dir
):
    def get_reported_holdings(merged):
        outbox = run_weekly_report(
            spark, data_dir, output_dir, SATURDAY, SENDER, merged
        )
        return parse_report(outbox.filter("portfolio_id = 2").first().html)[1][
            "Retornos Carteira"
        ][1:]

    correction = feed_message(1, make_timestamp(5), "BBBB4.SA", day(4), 60)
    write_tables(
        tmp_path / "in",
        sheet_rows=make_export_rows(2, MONDAY, [("BBBB4", 1)]),
        quote_feed=[correction],
    )
    replace_snapshots(spark, data_dir, output_dir)
    assert get_reported_holdings(merged=True) == [
        ["BBBB4", "Acoes", "R$ 45.0", "-10.0%|red"]
    ]
    merge_feed(spark, data_dir, output_dir)
    assert get_reported_holdings(merged=True) == [
        ["BBBB4", "Acoes", "R$ 60.0", "20.0%|green"]
    ]
    assert get_reported_holdings(merged=False) == [
        ["AAAA3", "Acoes", "R$ 11.0", "10.0%|green"]
    ]


def test_midweek_run_reports_two_partial_weeks(spark, data_dir, output_dir):
    outbox = run_weekly_report(spark, data_dir, output_dir, day(2), SENDER).filter(
        "portfolio_id = 2"
    )
    assert collect_sorted_rows(outbox, "heading") == [
        ("2024-06-21 a 2024-06-21",),
        ("2024-06-24 a 2024-06-25",),
    ]


def test_other_runs_do_not_overwrite_completed_week_reports(
    spark, tmp_path, data_dir, output_dir
):
    write_tables(
        tmp_path / "in",
        workbooks=[
            (1, 2, make_timestamp(-9), "made-up.xlsx", make_lots_workbook(("AAAA3", 1)))
        ],
    )
    weekly_reports = run_weekly_report(
        spark, data_dir, output_dir, day(-2), SENDER
    ).toArrow()
    workbook_reports = run_workbook_report(
        spark, data_dir, output_dir, day(-2), SENDER
    ).toArrow()
    for job in (run_weekly_report, run_workbook_report):
        assert (
            job(spark, data_dir, output_dir, day(2), SENDER)
            .filter("portfolio_id = 2")
            .count()
            == 2
        )
    assert (weekly_reports.num_rows, workbook_reports.num_rows) == (2, 1)
    assert_same_rows(Outputs(spark, output_dir).outbox.read(), weekly_reports)
    assert_same_rows(
        Outputs(spark, output_dir).workbook_outbox.read(), workbook_reports
    )


def test_pricing_only_held_symbols_produces_same_report(
    spark, tmp_path, output_dir, monkeypatch
):
    def spy_weekly_bars(quotes):
        priced_symbols.append({row.symbol for row in quotes.collect()})
        return weekly_bars(quotes)

    priced_symbols = []
    monkeypatch.setattr("lotwise.jobs.reporting.weekly_bars", spy_weekly_bars)
    data_dir = write_tables(
        tmp_path, positions=POSITIONS[:3], daily_quotes=QUOTES, recipients=RECIPIENTS
    )
    expected = run_weekly_report(
        spark, data_dir, output_dir, SATURDAY, SENDER
    ).toArrow()
    assert_same_rows(
        run_weekly_report(
            spark, data_dir, output_dir, SATURDAY, SENDER, held_only=True
        ),
        expected,
    )
    assert priced_symbols == [{bar[0] for bar in BARS}, {"AAAA3.SA", "ITSA4.SA"}]


def test_missing_column_raises_only_when_required(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, daily_quotes=QUOTES, recipients=RECIPIENTS)
    positions = make_arrow_table("positions", POSITIONS)
    pq.write_table(positions.drop_columns("quantity"), tmp_path / "positions.parquet")
    with pytest.raises(
        MissingColumnsError, match="positions .* has no column quantity"
    ):
        run_weekly_report(spark, data_dir, output_dir, SATURDAY, SENDER)

    pq.write_table(positions.drop_columns("broker"), tmp_path / "positions.parquet")
    assert run_weekly_report(spark, data_dir, output_dir, SATURDAY, SENDER).count() == 1


def test_latest_readable_workbook_produces_expected_report(
    spark, tmp_path, data_dir, output_dir
):
    sheets = {
        name: [
            ["Tipo", QUANTITY, TICKER],
            *(["ON", quantity, ticker] for ticker, quantity in lots),
        ]
        for name, lots in SHEETS.items()
    }
    uploads = [
        (9, 1, make_timestamp(0), "older.xlsx", make_lots_workbook(("BBBB4", 1))),
        (
            4,
            1,
            make_timestamp(1),
            "same instant.xlsx",
            make_lots_workbook(("BBBB4", 1)),
        ),
        (5, 1, make_timestamp(1), "counts.xlsx", workbook(sheets)),
        (6, 1, make_timestamp(2), "cut off.xlsx", workbook(sheets)[:200]),
        (7, 2, make_timestamp(0), "replaced.xlsx", make_lots_workbook(("BBBB4", 1))),
        (8, 2, make_timestamp(1), "no lots.xlsx", make_lots_workbook()),
    ]
    write_tables(tmp_path / "in", workbooks=uploads)
    for _ in range(2):
        (message,) = run_workbook_report(
            spark, data_dir, output_dir, SATURDAY, SENDER
        ).collect()
        assert (message.upload_id, parse_report(message.html)[1]) == (
            5,
            EXPECTED_TABLES,
        )
        assert collect_sorted_rows(
            Outputs(spark, output_dir).unreadable_uploads.read(), "upload_id"
        ) == [(6,)]


def test_catch_up_backfills_missing_reports_idempotently(
    spark, tmp_path, data_dir, output_dir
):
    run_weekly_report(spark, data_dir, output_dir, day(-2), "earlier@example.com")
    outbox = run_catch_up(spark, data_dir, output_dir, SATURDAY, SENDER)
    assert collect_sorted_rows(outbox, "portfolio_id", "heading", "sender") == [
        (1, "2024-06-17 a 2024-06-21", SENDER),
        (1, "2024-06-24 a 2024-06-28", SENDER),
        (2, "2024-06-17 a 2024-06-21", "earlier@example.com"),
        (2, "2024-06-24 a 2024-06-28", SENDER),
    ]
    assert (
        parse_report(outbox.filter("table_rows = 18").first().html)[1]
        == EXPECTED_TABLES
    )

    files_before = set((tmp_path / "out").rglob("*.parquet"))
    run_catch_up(spark, data_dir, output_dir, SATURDAY, SENDER)
    assert set((tmp_path / "out").rglob("*.parquet")) == files_before


def test_catch_up_skips_incomplete_week(spark, data_dir, output_dir):
    outbox = run_catch_up(spark, data_dir, output_dir, day(4), SENDER)
    assert collect_sorted_rows(outbox, "portfolio_id", "week_start") == [(1, day(-7))]


def test_standalone_table_html_matches_full_report(spark, data_dir):
    tables = dict(
        collect_sorted_rows(steps.render_table(spark, data_dir), "portfolio_id", "html")
    )
    for portfolio_id, html in collect_sorted_rows(
        steps.render_report(spark, data_dir), "portfolio_id", "html"
    ):
        assert tables[portfolio_id].startswith("<h2>Dividendos</h2>")
        assert tables[portfolio_id] in html


def test_render_table_supports_custom_title_and_columns(spark):
    schema = "desk INT, rank INT, name STRING, move DOUBLE"
    df = spark.createDataFrame([(1, 2, "<b>", None), (1, 1, "A", 1.5)], schema)
    columns = {"Name": "name", "<Move>": format_percent("move")}
    desks = spark.createDataFrame([(1,), (2,)], "desk INT")
    header = "<h2>P&amp;L</h2>\n<table><thead><tr><th>Name</th><th>&lt;Move&gt;</th></tr></thead><tbody>\n"
    body = '<tr><td>A</td><td style="color: green;">1.5%</td></tr>\n<tr><td>&lt;b&gt;</td><td></td></tr>\n'
    assert collect_sorted_rows(
        render_table(df, "P&L", columns, desks, ["desk"], return_colour("move"))
    ) == [
        (1, f"{header}{body}</tbody></table>\n"),
        (2, f"{header}</tbody></table>\n"),
    ]


def test_sample_reports_contain_expected_table_rows(spark, sample_dir):
    expected = defaultdict(list)
    for row in run_sql(
        f"{REPORT_TABLE_ROWS_SQL} ORDER BY rank", sample_dir
    ).to_pylist():
        percent = (row["percent_text"] or "") + (
            f"|{row['colour']}" if row["colour"] else ""
        )
        cells = [row["label"], row["asset_type"], row["money_text"], percent]
        expected[row["portfolio_id"], row["section"]].append(
            [cell for cell in cells if cell is not None]
        )

    messages = reports.weekly_report_outbox(spark, sample_dir).collect()
    ids_with_recipient = run_sql(
        "SELECT portfolio_id FROM recipients WHERE recipient <> ''", sample_dir
    )[0].to_pylist()
    assert sorted(message.portfolio_id for message in messages) == sorted(
        {key[0] for key in expected} & {*ids_with_recipient}
    )
    for message in messages:
        tables = [table[1:] for table in parse_report(message.html)[1].values()]
        assert tables == [
            expected[message.portfolio_id, section] for section in range(1, 6)
        ]
        assert message.table_rows == sum(map(len, tables))


def test_catch_up_returns_exactly_the_unsent_weeks_on_sample(spark, sample_dir):
    unsent_reports_sql = f"""
        SELECT portfolio_id, week_start, recipient, week_start || ' a ' || (week_start + 4) AS heading, return_pct
        FROM ({PORTFOLIO_RETURN_SQL}) JOIN recipients USING (portfolio_id)
        WHERE recipient <> '' AND coalesce(week_start > last_sent_week, true) AND week_start <= DATE '{MONDAY}'"""
    assert_same_rows(
        reports.outbox_catch_up(spark, sample_dir).drop("html"),
        run_sql(unsent_reports_sql, sample_dir),
    )
