import pytest

from lotwise import cli
from tests.builders import (
    MONDAY,
    make_df,
    make_message,
    make_timestamp,
    make_week_quotes,
    write_tables,
)


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return write_tables(
        tmp_path / "in",
        positions=[(1, "A", "FII", 1)],
        daily_quotes=make_week_quotes("A.SA", 10, 11),
        quote_feed=[make_message(1, make_timestamp(0), "A.SA", MONDAY, 10)],
        recipients=[(1, "made-up@example.com")],
        ticker_changes=[],
    )


def test_job_accepts_settings_as_cli_options(spark, tmp_path, data_dir):
    path_args = ["--data-dir", data_dir, "--output-dir", str(tmp_path / "out")]
    cli.main(
        [
            "weekly-report",
            *path_args,
            "--run-date",
            "2024-06-29",
            "--sender",
            "reports@example.com",
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "outbox")).first().sender
        == "reports@example.com"
    )


def test_stream_writes_checkpoint_to_output_dir(tmp_path, data_dir):
    cli.main(
        ["stream-health", "--data-dir", data_dir, "--output-dir", str(tmp_path / "out")]
    )
    assert (tmp_path / "out" / "feed_health" / "checkpoint" / "commits" / "0").exists()


def test_query_can_be_listed_and_saved(spark, tmp_path, data_dir, capsys):
    cli.main(["list"])
    assert "benchmark_summary" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "benchmark_summary",
            "--data-dir",
            data_dir,
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().asset == "CARTEIRA"


def test_only_single_run_queries_accept_run_date(data_dir, capsys):
    cli.main(
        ["query", "unpriced_holdings", "--data-dir", data_dir, "--as-of", "2024-06-22"]
    )
    assert "not_traded" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no run date"):
        cli.main(
            ["query", "weekly_bars", "--data-dir", data_dir, "--as-of", "2024-06-22"]
        )


def test_report_query_accepts_date_range_or_run_date(data_dir, capsys):
    for date_args, expected_output in [
        (["--as-of", "2024-06-29"], "| 11.0|"),
        (["--end", "2024-06-25"], "| 10.0|"),
    ]:
        cli.main(["query", "holdings_report", "--data-dir", data_dir, *date_args])
        assert expected_output in capsys.readouterr().out


def test_only_movers_report_accepts_top_option(data_dir, capsys):
    cli.main(["query", "movers_report", "--data-dir", data_dir, "--top", "1"])
    assert "gainer" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no top"):
        cli.main(["query", "holdings_report", "--data-dir", data_dir, "--top", "1"])


def test_missing_column_exits_with_clear_error(spark, tmp_path, data_dir, capsys):
    runs = make_df(spark, "report_runs", [(1, 1, make_timestamp(0))])
    runs.drop("requested_at").write.parquet(f"{data_dir}/report_runs.parquet")
    with pytest.raises(SystemExit, match="1"):
        cli.main(["query", "report_window", "--data-dir", data_dir])
    assert "has no column requested_at" in capsys.readouterr().err
