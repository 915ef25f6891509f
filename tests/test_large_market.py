"""Tests that market data above the broadcast limit gives the same results without shuffling history per holding."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import expr, input_file_name, spark_partition_id

from lotwise.jobs import reporting
from lotwise.operators import co_holding, lookup, skew, tiles
from lotwise.operators.market import BROADCAST_LIMIT, TICKER_WEEK, Market
from lotwise.plans.catalog import get_equivalent_sql, discover_queries
from tests.builders import day, make_timestamp, make_quote, weekdays, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

# Only some of the ticker histories in the fixtures below fit within this broadcast limit.
LOW_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT: "6000",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}
EXPLODE_PLAN_NODE = "Generate inline(arrays_zip"


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """Write 200 synthetic portfolios covering 60 tickers over six weeks, with gaps, duplicate lots and nulls."""
    rng = random.Random(0)
    symbols = [f"T{i}.SA" for i in range(60)] + ["^BVSP", "^DJI"]
    quotes = [
        make_quote(
            symbol,
            date,
            rng.uniform(9, 11),
            open=rng.choice([0, None, *range(8, 13)]),
            dividends=date.day % 2,
        )
        for symbol in symbols
        for date in weekdays(30)
    ]
    lots = [
        (
            portfolio_id,
            ticker,
            rng.choice(["FII", "ETF"]),
            rng.choice([None, -2, 3, 50, 700]),
        )
        for portfolio_id in range(200)
        for ticker in [
            "T0",
            None,
            "UNQUOTED",
            *(f"T{portfolio_id % 6 * 10 + rng.randrange(10)}" for _ in range(7)),
        ]
    ]
    feed = [
        make_quote(
            symbol, day(4 - i % 6 * 7), 12, message_id=i, received_at=make_timestamp(5)
        )
        for i, symbol in enumerate(symbols[::3])
    ]
    recipients = [
        (portfolio_id, f"made-up-{portfolio_id}@example.com")
        for portfolio_id in range(200)
    ]
    data_dir = tmp_path_factory.mktemp("book")
    return write_tables(
        data_dir,
        positions=lots,
        daily_quotes=quotes,
        quote_feed=feed,
        recipients=recipients,
    )


@pytest.fixture(scope="module")
def lopsided_book(tmp_path_factory):
    """Write skewed synthetic data: the first portfolio holds most lots, and some of the 60 tickers lack a week."""
    rng = random.Random(2)
    symbols = [f"T{i}.SA" for i in range(60)] + ["^BVSP", "^DJI"]
    quotes = [
        make_quote(
            symbol,
            date,
            rng.uniform(9, 11),
            open=rng.choice([0, *range(8, 13)]),
            dividends=date.day % 2,
        )
        for i, symbol in enumerate(symbols)
        for date in weekdays(30)
        if (i + date.isocalendar().week) % 13
    ]
    lots = [
        (
            portfolio_id,
            f"T{rng.randrange(62)}",
            rng.choice(["FII", "ETF"]),
            rng.choice([None, 3, 50, 700]),
        )
        for portfolio_id in [*[0] * 600, *range(1, 100), *range(1, 80), *range(1, 60)]
    ]
    feed = [
        make_quote(
            symbol,
            day(7 - n % 7 * 7),
            12,
            open=[None, 11][n % 2],
            message_id=n,
            received_at=make_timestamp(5),
        )
        for n, symbol in enumerate(symbols)
    ]
    recipients = [
        (portfolio_id, f"made-up-{portfolio_id}@example.com")
        for portfolio_id in range(100)
    ]
    data_dir = tmp_path_factory.mktemp("lopsided")
    return write_tables(
        data_dir,
        positions=lots,
        daily_quotes=quotes,
        quote_feed=feed,
        recipients=recipients,
    )


@pytest.fixture
def checked_plan(spark, settings, book, capsys):
    """Provide a function that verifies a query's rows under `LOW_BROADCAST_SETTINGS` and returns its plan.

    Expected rows come from the equivalent SQL or, if there is none, from running the query without those settings.
    """

    def verify_and_explain(
        name, book=book, limit=LOW_BROADCAST_SETTINGS[BROADCAST_LIMIT]
    ):
        query = discover_queries()[name]
        expected = (
            run_sql(sql, book)
            if (sql := get_equivalent_sql(query))
            else query(spark, book).toArrow()
        )
        settings(LOW_BROADCAST_SETTINGS | {BROADCAST_LIMIT: limit})
        result = query(spark, book)
        capsys.readouterr()
        result.explain()
        plan = capsys.readouterr().out
        assert expected.num_rows
        assert_same_rows(result, expected)
        return plan

    return verify_and_explain


def test_lookup_attaches_series_only_to_holdings_of_rare_tickers(spark, settings):
    settings({BROADCAST_LIMIT: "10000"})
    market = Market(
        spark.range(100).selectExpr(
            "string(id) AS ticker", "array_repeat(id, 100) AS series"
        )
    )
    holdings = spark.range(5000).selectExpr(
        "id AS portfolio_id", "string(if(id < 200, id, 95 + id % 5)) AS ticker"
    )
    split_lookup = market.lookup_for(holdings)
    assert 5 <= split_lookup.popular.count() <= 10000 // 800
    assert (
        split_lookup.attach(holdings).where("series IS NOT NULL").count()
        == split_lookup.rare.count()
    )
    assert sorted(
        split_lookup.complete(split_lookup.attach(holdings)).collect()
    ) == sorted(market.join(holdings).collect())


def test_risk_parity_sorts_holdings_before_broadcast_join(checked_plan):
    downstream_plan, join_node, _ = checked_plan("risk_parity_weights").partition(
        "BroadcastHashJoin"
    )
    assert join_node and not re.search("Exchange|Sort", downstream_plan)


@pytest.mark.parametrize(
    "name",
    [
        "position_weight",
        "weighted_contribution",
        "ticker_recommendations",
        "holdings_report",
        "rank_by_return",
        "top_losers",
        "top_gainers",
    ],
)
def test_popular_histories_are_broadcast_joined_after_last_shuffle(checked_plan, name):
    downstream_plan, _, upstream_plan = checked_plan(name).partition(EXPLODE_PLAN_NODE)
    assert "Exchange" not in downstream_plan
    assert "BroadcastHashJoin" in upstream_plan.partition("Exchange")[0]


def test_join_tasks_scale_with_holdings_and_split_skewed_portfolio(
    spark, settings, monkeypatch
):
    settings(LOW_BROADCAST_SETTINGS)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(lookup, "JOINED_BYTES_PER_TASK", 10_000)
    market = Market(
        spark.range(8000).selectExpr(
            "id DIV 8 AS ticker", "id % 8 AS week", "id AS close"
        )
    )
    holdings = spark.range(3000).selectExpr(
        "if(id < 1000, 0, id) AS portfolio_id", "id % 1000 AS ticker"
    )
    result = (
        market.join_by_portfolio(holdings)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert_same_rows(result.drop_columns("task"), market.join(holdings))
    assert result.to_pandas().query("portfolio_id == 0").task.nunique() > 16


@pytest.mark.parametrize("looked_up", [2, 32])
def test_pair_uses_min_support_of_rarer_ticker_for_any_basket_size(
    spark, monkeypatch, looked_up
):
    monkeypatch.setattr(tiles, "TILE_SIZE", 8)
    monkeypatch.setattr(co_holding, "TILE_SIZE", 8)
    monkeypatch.setattr(co_holding, "LOOKED_UP_BASKETS", looked_up)
    rng = random.Random(1)
    baskets = [
        sorted(rng.sample(range(40), size)) for size in [12, 35, 20, 30, 25, *[3] * 30]
    ]
    holder_counts = Counter(ticker for basket in baskets for ticker in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if n >= max(2, min(holder_counts[a], holder_counts[b]) // 2)
    ]
    position_rows = [
        (portfolio_id, ticker)
        for portfolio_id, basket in enumerate(baskets)
        for ticker in basket
    ]
    positions = spark.createDataFrame(
        position_rows, "portfolio_id BIGINT, ticker BIGINT"
    )
    pairs = co_holding.find_co_held_tickers(positions, 2, needed=expr("holders DIV 2"))
    assert collect_sorted_rows(pairs, "ticker_a", "ticker_b", "together") == sorted(
        expected
    )


@pytest.mark.parametrize("name", ["join_dividends", "join_close"])
def test_joining_second_measure_avoids_shuffle_by_week(checked_plan, name):
    assert not re.search(r"hashpartitioning\(ticker\S+ week_start", checked_plan(name))


def test_join_by_week_returns_both_bars_for_duplicate_key(spark, settings):
    settings(LOW_BROADCAST_SETTINGS)
    bars = spark.range(400).selectExpr(
        "id % 20 AS ticker", "date_from_unix_date(int(id DIV 40)) AS week_start", "id"
    )
    market = Market(bars)
    lot_weeks = bars.drop("id").distinct()
    assert_same_rows(
        market.join_by_week(lot_weeks), market.join(lot_weeks, TICKER_WEEK)
    )


@pytest.mark.parametrize("name", ["distinct_holdings", "distinct_dividends"])
def test_distinct_queries_do_not_repartition_by_portfolio(checked_plan, name):
    downstream_plan, join_node, _ = checked_plan(name).partition("SortMergeJoin")
    assert join_node and "Exchange" not in downstream_plan


def count_reports_per_file(outbox):
    return [
        count
        for _, count in outbox.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]


def test_render_tasks_scale_with_holdings(spark, settings, monkeypatch, book):
    settings(LOW_BROADCAST_SETTINGS | {BROADCAST_LIMIT: "100"})
    monkeypatch.setattr(reporting, "HOLDINGS_PER_TASK", 100)
    counts = count_reports_per_file(
        discover_queries()["weekly_report_outbox"](spark, book)
    )
    assert sum(counts) > 190 and len(counts) == 20 and max(counts) <= 20


def test_render_partitions_are_not_coalesced_by_input_size(spark, settings, book):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    query = discover_queries()["write_outbox"]
    outbox = query(spark, book)
    assert_same_rows(outbox, run_sql(get_equivalent_sql(query), book))
    assert len(count_reports_per_file(outbox)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_offsetting_lots_have_null_weight_in_large_market(spark, settings, tmp_path):
    quotes = [make_quote("A.SA", date, 10 + date.day / 7) for date in weekdays(30)]
    lots = [
        (1, "A", "FII", 1000),
        (1, "A", "ETF", -301),
        (1, "A", "FII", -699),
        *[(2, "A", "FII", 5)] * 2,
    ]
    settings({BROADCAST_LIMIT: "1"})
    weights = discover_queries()["position_weight"](
        spark, write_tables(tmp_path, positions=lots, daily_quotes=quotes)
    )
    assert (
        collect_sorted_rows(weights, "portfolio_id", "weight")
        == [(1, None)] * 18 + [(2, 0.5)] * 12
    )


@pytest.mark.parametrize(("limit", "carried"), [(1, 100), (80_000, 0)])
def test_histories_are_sorted_and_dates_are_estimated_at_four_bytes(
    spark, settings, limit, carried
):
    def capture_histories(df, _):
        attached_histories.extend(
            row.day_history for row in df.collect() if row.asDict().get("day_history")
        )
        return df

    settings({BROADCAST_LIMIT: limit})
    attached_histories = []
    day_expr = "date_from_unix_date(int(id * 7919 % 5000)) AS day"
    market = Market(
        spark.range(5000).selectExpr(
            "id % 100 AS ticker", day_expr, "double(id) AS close"
        )
    )
    holdings = spark.range(100).toDF("ticker")
    assert_same_rows(
        market.join_after(holdings, capture_histories), market.join(holdings)
    )
    assert len(attached_histories) == carried and all(
        dates == sorted(dates) for dates in attached_histories
    )


@pytest.mark.parametrize("limit", [1, 20_000, 60_000])
def test_dates_count_toward_broadcast_limit_only_for_irregular_histories(
    spark, settings, capsys, limit
):
    settings(LOW_BROADCAST_SETTINGS | {BROADCAST_LIMIT: limit})
    week_expr = "date_from_unix_date(int(id DIV 100 * 7)) AS week_start"
    bars = spark.range(3, 5002).selectExpr(
        "id % 100 AS ticker", week_expr, "double(id) AS close"
    )
    market = Market(bars)
    holdings = spark.range(101).toDF("ticker")
    joined_df = market.join_after(holdings, lambda df, _: df)
    joined_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == (limit < 60_000)
    assert_same_rows(joined_df, bars)
    assert_same_rows(
        market.join_by_week(
            spark.range(5200).selectExpr("id % 100 AS ticker", week_expr)
        ),
        bars,
    )


@pytest.mark.parametrize(("hot_rows", "merged_beforehand"), [(1000, 0), (200, 1)])
def test_lots_are_aggregated_in_render_tasks_unless_skewed(
    spark, settings, monkeypatch, capsys, lopsided_book, hot_rows, merged_beforehand
):
    def explain_and_write(messages, *args):
        messages.explain()
        return original_write_outbox(messages, *args)

    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    original_write_outbox = reporting.write_outbox
    query = discover_queries()["write_outbox"]
    monkeypatch.setattr(reporting, "write_outbox", explain_and_write)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", hot_rows)
    outbox = query(spark, lopsided_book)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(portfolio_id\S+ ticker", capsys.readouterr().out
            )
        )
        == merged_beforehand
    )
    assert_same_rows(outbox, run_sql(get_equivalent_sql(query), lopsided_book))
    assert len(count_reports_per_file(outbox)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
