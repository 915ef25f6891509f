"""Test pair, itemset, graph and ranking operators against brute force, exercising their large-input code paths."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from lotwise.operators import co_holding, tiles
from lotwise.operators.frequent_sets import mine_frequent_ticker_sets
from lotwise.operators.holdings import distinct_tickers
from lotwise.operators.links import connected_components, resolve_ticker_changes
from lotwise.operators.outdated_runs import outdated_runs
from lotwise.operators.performance import compute_portfolio_peer_ranks
from lotwise.operators.ranking import add_row_number_by_key, add_running_totals
from lotwise.operators.similarity import find_similar_portfolios
from lotwise.plans.streams_sql import STREAM_OUTDATED_RUNS_SQL
from lotwise.sources.tables import POSITIONS, QUOTE_FEED, REPORT_RUNS
from tests.awkward import write_edge_case_tables
from tests.builders import day, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIZE", 4)
    monkeypatch.setattr(co_holding, "TILE_SIZE", 4)


@pytest.fixture
def many_ranges(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_positions_df(spark, baskets):
    lots = [
        (portfolio_id, ticker, "Acoes", 1.0)
        for portfolio_id, tickers in enumerate(baskets)
        for ticker in [*tickers, None]
    ]
    return make_df(spark, "positions", lots + lots[::3])


def random_ticker_sets(seed, num_tickers, sizes):
    rng = random.Random(seed)
    return [{f"T{i}" for i in rng.sample(range(num_tickers), size)} for size in sizes]


def test_co_held_counts_include_tiled_and_oversized_baskets(spark, small_tiles):
    baskets = (
        random_ticker_sets(1, 30, [30, 29, 28, 27, 20, 20, 12, *[3] * 40])
        + [{"T1", "T2"}] * 9
    )
    pair_counts = Counter(
        pair for tickers in baskets for pair in combinations(sorted(tickers), 2)
    )
    result = co_holding.find_co_held_tickers(make_positions_df(spark, baskets))
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 5
    )
    assert collect_sorted_rows(result, "ticker_a", "ticker_b", "together") == expected


@pytest.mark.parametrize(
    "rests_per_task, sets_per_stem", [(3, 1000), (1000, 1000), (1000, 8)]
)
def test_frequent_itemsets_are_independent_of_partitioning(
    spark, rests_per_task, sets_per_stem
):
    baskets = (
        random_ticker_sets(2, 9, [9, *[5] * 30, *[2] * 10])
        + [{"T1", "T3", "T4", "T6", "T8"}] * 37
    )
    counts = Counter(
        itemset
        for tickers in baskets
        for size in range(2, 10)
        for itemset in combinations(sorted(tickers), size)
    )
    result = mine_frequent_ticker_sets(
        make_positions_df(spark, baskets), 4, rests_per_task, sets_per_stem
    )
    assert collect_sorted_rows(result, "tickers", "portfolios") == sorted(
        (list(itemset), n) for itemset, n in counts.items() if n >= 4
    )


def test_itemsets_of_heavily_duplicated_basket_are_mined_across_tasks(spark):
    itemsets = mine_frequent_ticker_sets(
        make_positions_df(spark, random_ticker_sets(0, 12, [12]) * 20),
        sets_per_stem=300,
    )
    rows_per_task = [
        row["count"] for row in itemsets.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 2**12 - 13 and max(rows_per_task) < 2**10


def test_finds_all_similar_pairs_across_portfolio_sizes(spark, small_tiles):
    rng, baskets = random.Random(3), []
    for base_basket in random_ticker_sets(
        3, 150, [4, 5, 6, 9, 10, 15, 16, 17, 20, 21, 40, 64, 66, 80, 82, 120]
    ):
        for _ in range(12):
            num_dropped, num_added = (
                rng.randrange(len(base_basket) // 5 + 2) for _ in range(2)
            )
            retained_tickers = base_basket - set(
                rng.sample(sorted(base_basket), num_dropped)
            )
            baskets.append(
                retained_tickers
                | {f"X{rng.randrange(999)}" for _ in range(num_added // 2)}
            )
    baskets += [baskets[30]] * 15 + random_ticker_sets(4, 900, [300, 500, 900]) * 2
    expected = [
        (a, b, len(basket_a & basket_b))
        for (a, basket_a), (b, basket_b) in combinations(enumerate(baskets), 2)
        if min(len(basket_a), len(basket_b)) >= 5
        and 5 * len(basket_a & basket_b) >= 4 * len(basket_a | basket_b)
    ]
    assert (
        collect_sorted_rows(
            find_similar_portfolios(make_positions_df(spark, baskets)),
            "portfolio_a",
            "portfolio_b",
            "shared",
        )
        == expected
    )


@pytest.mark.parametrize("links_per_chunk", [2, 10_000])
def test_connected_components_of_chain_star_and_cycle_graphs(spark, links_per_chunk):
    nodes = random.Random(4).sample(range(-500, 500), 400)
    chain = nodes[:150]
    star = nodes[150:380]
    cycle = nodes[380:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        pair,
        pair,
    ]
    components = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long"), links_per_chunk
    )
    actual = components.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(actual, "nodes") == sorted(
        (sorted(group),) for group in (chain, star, cycle, pair)
    )


def test_ticker_changes_resolve_to_rename_delisting_or_cycle(spark):
    changes = [(f"L{n}", f"L{n + 1}", day(-n)) for n in range(70)]
    changes += [
        (*pair, day(0))
        for pair in [
            ("TAIL", "A"),
            ("A", "B"),
            ("B", "C"),
            ("C", "A"),
            ("SELF", "SELF"),
        ]
    ]
    changes += [
        ("X", "Y", day(0)),
        ("X", None, day(0)),
        ("X", "ZZ", day(-1)),
        ("Y", "Z", day(-1)),
        ("Y", None, day(0)),
    ]
    expected = [(f"L{n}", "renamed", "L70", 70 - n) for n in range(70)]
    expected += [
        (ticker, "cycle", None, None) for ticker in ("TAIL", "A", "B", "C", "SELF")
    ]
    expected += [("X", "delisted", None, 2), ("Y", "delisted", None, 1)]
    assert collect_sorted_rows(
        resolve_ticker_changes(make_df(spark, "ticker_changes", changes))
    ) == sorted(expected)


def test_running_totals_carry_across_range_partitions(spark, many_ranges):
    rng = random.Random(5)
    group_sizes = {"a": 3, "hot": 500, "z": 40}
    values = {
        group: [rng.randrange(-5, 9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, index, value)
        for group in group_sizes
        for index, value in enumerate(values[group])
    ]
    totals = add_running_totals(
        spark.createDataFrame(rows, "g string, place int, v int"),
        ["g"],
        ["place"],
        {"total": "v"},
    )
    expected = [
        (group, index, total)
        for group in group_sizes
        for index, total in enumerate(accumulate(values[group]))
    ]
    assert collect_sorted_rows(totals, "g", "place", "total") == expected


def test_row_numbers_are_correct_when_hot_key_spans_tasks(
    spark, many_ranges, monkeypatch
):
    monkeypatch.setattr("lotwise.operators.skew.MIN_HOT_ROWS", 0)
    df = spark.range(900).selectExpr("id", "least(id div 10, 10) AS key")
    numbered = (
        add_row_number_by_key(df, "key", ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert all(row.place == row.id - 10 * row.key + 1 for row in numbered)
    assert (
        len(numbered) == 900
        and max(Counter(row.task for row in numbered).values()) < 600
    )


def test_peer_ranks_handle_many_ties_and_chained_near_ties(spark, many_ranges):
    returns = [0.0] * 100 + [1 + step * 0.4e-9 for step in range(60)] + [-3.5, 7.0]
    rows = [(portfolio_id, day(0), value) for portfolio_id, value in enumerate(returns)]
    ranks = compute_portfolio_peer_ranks(
        spark.createDataFrame(
            rows, "portfolio_id long, week_start date, return_pct double"
        )
    )
    expected = [
        (portfolio_id, 1 + sum(other - value > 1e-9 for other in returns))
        for portfolio_id, _, value in rows
    ]
    assert collect_sorted_rows(ranks, "portfolio_id", "rank") == expected


def test_outdated_runs_match_sql_on_high_request_volume_path(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    runs, messages, positions = (
        table.read(spark, data_dir) for table in (REPORT_RUNS, QUOTE_FEED, POSITIONS)
    )
    stale_runs = outdated_runs(
        runs, messages, distinct_tickers(positions), few_requests=0
    )
    assert_same_rows(stale_runs, run_sql(STREAM_OUTDATED_RUNS_SQL, data_dir))
