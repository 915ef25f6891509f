"""Tests for the physical plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, repeat, spark_partition_id

from lotwise.operators import skew
from lotwise.operators.bars import filter_quotes_to_window, weekly_bars
from lotwise.operators.copies import find_duplicate_portfolios
from lotwise.operators.market import BROADCAST_LIMIT, Market
from lotwise.operators.ranking import top_gainers
from lotwise.operators.valuation import (
    compute_portfolio_returns,
    compute_position_weights,
)
from lotwise.plans import reports, steps
from lotwise.plans.catalog import get_equivalent_sql
from lotwise.plans.inputs import load_positions_and_bars
from lotwise.sinks.keyed_table import KeyedTable
from lotwise.sources.tables import DAILY_QUOTES
from lotwise.workspace import materialize, new_scratch_path, get_shared_folder
from tests.builders import (
    SATURDAY,
    day,
    make_export_rows,
    make_week_quotes,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

# Simulate cluster-scale planning: disable automatic broadcasts and lower partition size thresholds to a few kilobytes.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided_lots(spark):
    """Skewed lots: one per portfolio, with a third of the portfolios holding an identical lot."""
    ticker_expr = "if(id % 3 = 0, 'HOT', string(id)) AS ticker"
    return spark.range(90_000).selectExpr(
        "id AS portfolio_id", ticker_expr, "'FII' AS asset_type", "1d AS quantity"
    )


def test_weekly_run_pushes_down_date_filter_and_prunes_columns(
    spark, settings, sample_dir, plan_of
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of(
        weekly_bars(
            filter_quotes_to_window(DAILY_QUOTES.read(spark, sample_dir), SATURDAY)
        )
    )
    assert (
        "GreaterThanOrEqual(trade_date,2024-06-24), LessThanOrEqual(trade_date,2024-06-28)"
        in plan
    )
    assert "volume" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        reports.benchmark_summary,
        reports.movers_report,
        reports.movers_backtest,
        steps.render_report,
    ],
)
def test_reports_stay_in_jvm_and_do_not_shuffle_exploded_rows(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert not re.search(r"hashpartitioning\(portfolio_id\S+ week_start", plan)


@pytest.mark.parametrize("query", [reports.movers_report, reports.movers_backtest])
def test_gainers_and_losers_share_one_join_and_one_sort(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert [
        len(re.findall(pattern, plan))
        for pattern in ("FileScan", "Join ", r"Sort \[.*return_pct")
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    "query", [reports.movers_report, reports.movers_backtest, reports.holdings_report]
)
def test_non_broadcast_market_join_does_not_shuffle_by_week(
    spark, settings, sample_dir, plan_of, query
):
    settings(SCALED_DOWN_SETTINGS)
    plan_after_explode = plan_of(query(spark, sample_dir)).partition(
        "Generate inline(arrays_zip"
    )[0]
    assert "Window" in plan_after_explode and "Exchange" not in plan_after_explode


def test_market_is_broadcast_only_within_threshold(spark, settings, plan_of):
    settings({BROADCAST_LIMIT: "100000"})
    small_df, large_df = (
        spark.range(100).select(repeat(lit("x"), length).alias("ticker"))
        for length in (5, 5000)
    )
    assert Market(small_df).is_small and "ResolvedHint" in plan_of(
        Market(small_df).join(large_df), "extended"
    )
    assert not Market(large_df).is_small and "ResolvedHint" not in plan_of(
        Market(large_df).join(small_df), "extended"
    )


def test_hot_ticker_uses_skew_join(settings, plan_of, lopsided_lots):
    settings(SCALED_DOWN_SETTINGS)
    symbols = lopsided_lots.selectExpr("ticker || '.SA' AS symbol").distinct()
    weeks_expr = "explode(sequence(DATE '2024-06-03', DATE '2024-07-15', INTERVAL 7 DAYS)) AS week_start"
    returns = compute_portfolio_returns(
        lopsided_lots,
        symbols.selectExpr("*", weeks_expr, "1d AS close", "2d AS return_pct"),
    )
    assert returns.toArrow().num_rows == 7 * 90_000
    assert "skew=true" in plan_of(returns)


def test_large_duplicate_group_uses_skew_join(settings, plan_of, lopsided_lots):
    settings(SCALED_DOWN_SETTINGS)
    duplicates = find_duplicate_portfolios(lopsided_lots)
    assert duplicates.toArrow()["copies"].to_pylist() == [30_000] * 30_000
    assert "skew=true" in plan_of(duplicates)


def test_keyed_table_read_uses_skew_join_for_hot_key(
    spark, settings, plan_of, lopsided_lots, tmp_path
):
    settings(SCALED_DOWN_SETTINGS)
    table = KeyedTable(
        spark, str(tmp_path), "ticker STRING, portfolio_id BIGINT", ("ticker",)
    )
    table.overwrite(lopsided_lots)
    table.upsert(lopsided_lots.where("portfolio_id = 1"))
    stored = table.read()
    assert stored.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(stored)


def test_hot_portfolio_weights_are_computed_without_shuffling_lots(
    spark, sample_dir, plan_of, monkeypatch
):
    positions, bars = load_positions_and_bars(spark, sample_dir)
    skewed_positions = positions.withColumn(
        "portfolio_id", expr("if(portfolio_id % 3 = 0, 0, portfolio_id)")
    )
    week_bars = bars.where("week_start = DATE '2024-06-24'")
    shuffled = compute_position_weights(skewed_positions, week_bars)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    skew_aware = compute_position_weights(skewed_positions, week_bars)
    assert "Union" in plan_of(skew_aware) and "Union" not in plan_of(shuffled)
    assert_same_rows(skew_aware, shuffled)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        top_gainers(
            weekly_bars(DAILY_QUOTES.read(spark, sample_dir)),
            ["week_start"],
            ["symbol"],
        )
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.fixture(scope="module")
def one_huge_portfolio(tmp_path_factory):
    """Portfolio 0 holds all 1,200 tickers, with ties, dividends and missing returns; 100 others hold three each."""
    bars = [(f"T{n}.SA", 10 * (n % 50 > 0), 5 + n % 300, n % 2) for n in range(1200)]
    lots = [(0, f"T{n}", "FII", 1) for n in range(1200)] + [
        (1 + n % 100, f"T{n}", "ETF", 2) for n in range(300)
    ]
    quotes = [row for bar in bars for row in make_week_quotes(*bar)]
    return write_tables(
        tmp_path_factory.mktemp("huge"), positions=lots, daily_quotes=quotes
    )


RANKED_QUERIES = [
    reports.holdings_report,
    reports.dividends_report,
    reports.report_table_rows,
    steps.rank_by_return,
]


@pytest.mark.parametrize("query", [*RANKED_QUERIES, reports.movers_report])
def test_hot_portfolio_is_ranked_across_tasks(
    spark, settings, monkeypatch, plan_of, one_huge_portfolio, query
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 500)
    result = query(spark, one_huge_portfolio)
    rows = result.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(
        rows.drop_columns("task"),
        run_sql(get_equivalent_sql(query), one_huge_portfolio),
    )
    if query in RANKED_QUERIES:
        assert (
            rows.to_pandas()
            .query("portfolio_id == 0")
            .task.value_counts(normalize=True)
            .max()
            < 0.4
        )
    else:
        assert len(re.findall("WindowGroupLimit.*Partial", plan_of(result))) == 2


def test_hot_portfolio_is_backtested_across_tasks(
    spark, settings, monkeypatch, plan_of, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    bars = [
        (f"T{n}.SA", 10 * (n % 50 != w), 5 + n * w % 90, 0, day(7 * w))
        for n in range(300)
        for w in (1, 2, 3)
    ]
    quotes = [row for bar in bars for row in make_week_quotes(*bar)]
    lots = [
        (0, f"T{n}", asset_type, 1)
        for n in range(300)
        for asset_type in ("FII", "ETF")[: 1 + n % 2]
    ] + [(1, "T7", "FII", 1)]
    data_dir = write_tables(tmp_path, positions=lots, daily_quotes=quotes)
    result = reports.movers_backtest(spark, data_dir)
    assert "Union" in plan_of(result)
    assert_same_rows(
        result, run_sql(get_equivalent_sql(reports.movers_backtest), data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        *RANKED_QUERIES[:2],
        reports.movers_report,
        reports.enrich_positions,
        reports.benchmark_summary,
    ],
)
def test_report_period_filter_is_pushed_down_to_scan(
    spark, settings, monkeypatch, plan_of, sample_dir, query
):
    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    plans = []
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr("lotwise.operators.market.materialize", materialize_spy)
    week_sql = f"SELECT * FROM ({get_equivalent_sql(query)}) WHERE week_start = DATE '{day(-7)}'"
    assert_same_rows(
        query(spark, sample_dir, day(-7), day(-3)), run_sql(week_sql, sample_dir)
    )
    assert (
        "GreaterThanOrEqual(trade_date,2024-06-17), LessThanOrEqual(trade_date,2024-06-21)"
        in plans[0]
    )


@pytest.mark.parametrize("query", [reports.outbox_catch_up])
def test_holdings_join_only_their_effective_weeks(spark, tmp_path, monkeypatch, query):
    def join_spy(market, *args):
        joined_dfs.append(original_join(market, *args))
        return joined_dfs[-1]

    original_join, joined_dfs = Market.join, []
    monkeypatch.setattr(Market, "join", join_spy)
    data_dir = write_tables(
        tmp_path,
        daily_quotes=[
            row
            for week in range(20)
            for row in make_week_quotes("A.SA", 10, 11, monday=day(-7 * week))
        ],
        sheet_rows=make_export_rows(1, day(-16), [("A", 1)])
        + make_export_rows(1, day(-7), [("A", 2)]),
        positions=[(1, "A", "FII", 1)],
        recipients=[(1, "made-up@example.com", day(-21))],
    )
    assert collect_sorted_rows(query(spark, data_dir), "week_start") == [
        (day(-14),),
        (day(-7),),
        (day(0),),
    ]
    assert [df.count() for df in joined_dfs] == [3]


def test_intermediate_results_use_shared_folder(spark):
    assert materialize(spark.range(3)).count() == 3
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "result")


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
