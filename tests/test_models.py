"""Test models against brute-force results where an exact answer exists, and on held-out data otherwise."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, dayofmonth, floor, lit, log2, pmod, when

from lotwise.models.correlation import find_correlated_symbols
from lotwise.models.factors import compute_factor_loadings
from lotwise.models.recommendations import (
    MIN_AFFINITY,
    PRIOR_HOLDERS,
    compute_affinities,
)
from lotwise.models.risk_parity import risk_parity_weights
from lotwise.models.segments import portfolio_segments
from lotwise.models.unusual_exports import score_export_anomalies
from lotwise.models.volatility import forecast_volatility
from lotwise.operators import co_holding, tiles
from lotwise.plans import models
from lotwise.plans.inputs import load_positions_and_quotes
from lotwise.plans.inputs_sql import CLOSES_CTES, DAILY_RETURNS_CTES
from lotwise.sources.tables import DAILY_QUOTES
from tests.awkward import write_edge_case_tables
from tests.builders import (
    MONDAY,
    day,
    make_export_rows,
    make_df,
    make_quote,
    quotes_from_returns,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.faults import FAULTS, SMALL_SHEET_LOST, inject_faults


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path):
    return sample_dir if request.param == "sample" else write_edge_case_tables(tmp_path)


def build_return_matrix(data_dir, min_returns):
    returns = run_sql(
        f"WITH {DAILY_RETURNS_CTES} SELECT * FROM daily_returns", data_dir
    ).to_pandas()
    matrix = returns.pivot(index="symbol", columns="trade_date", values="daily_return")
    return matrix[matrix.count(axis=1) >= min_returns].fillna(0)


def make_quotes_df(spark, returns_by_symbol):
    quotes = [
        row
        for symbol, returns in returns_by_symbol.items()
        for row in quotes_from_returns(symbol, returns)
    ]
    return make_df(spark, "daily_quotes", quotes)


def test_factors_match_correlation_matrix_eigenvectors(spark, data_dir):
    matrix = build_return_matrix(data_dir, 60)
    matrix = matrix[matrix.nunique(axis=1) > 1]
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(matrix))
    result = (
        models.return_factors(spark, data_dir)
        .toPandas()
        .set_index(["factor", "symbol"])
    )
    assert len(result) == 3 * len(matrix)
    for factor in (1, 2, 3):
        loadings = eigenvectors[:, -factor] * math.sqrt(eigenvalues[-factor])
        loadings *= np.sign(loadings[np.abs(loadings).argmax()])
        np.testing.assert_allclose(
            result.loc[factor].loading[matrix.index], loadings, atol=1e-9
        )
        np.testing.assert_allclose(
            result.loc[factor].variance_share, eigenvalues[-factor] / len(matrix)
        )


def test_factor_count_does_not_exceed_symbol_count(spark):
    quotes = make_quotes_df(
        spark, {"A": [0.01, -0.01] * 35, "STILL": [0.0] * 70, "NEW": [0.02] * 10}
    )
    assert collect_sorted_rows(compute_factor_loadings(quotes)) == [("A", 1, 1.0, 1.0)]
    assert compute_factor_loadings(quotes.where("symbol <> 'A'")).isEmpty()


def test_finds_correlated_pairs_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIZE", 4)
    rng = np.random.default_rng(3)
    sector_returns = rng.normal(0, 0.01, (6, 80)).repeat(20, axis=0)
    matrix = sector_returns + rng.normal(0, 0.0033, sector_returns.shape)
    matrix = np.vstack([matrix, matrix[[0] * 10], -matrix[0]])
    symbols = [f"S{i:03d}" for i in range(len(matrix))]
    corr = np.corrcoef(matrix)
    expected = {
        (symbols[a], symbols[b]): corr[a, b]
        for a, b in zip(*np.nonzero(np.triu(corr, 1) >= 0.9))
    }

    actual = find_correlated_symbols(
        make_quotes_df(spark, dict(zip(symbols, matrix)))
    ).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.99 * len(expected) > 300
    assert [row.correlation for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual], abs=1e-9
    )


def test_risk_parity_equalizes_risk_contributions(spark, data_dir):
    matrix = build_return_matrix(data_dir, 20)
    matrix = matrix[matrix.any(axis=1)]
    holdings = run_sql(
        "SELECT DISTINCT portfolio_id, ticker FROM positions WHERE ticker IS NOT NULL",
        data_dir,
    ).to_pandas()
    result = models.risk_parity_weights(spark, data_dir).toPandas()
    eligible = holdings[(holdings.ticker + ".SA").isin(matrix.index)]
    assert sorted(zip(result.portfolio_id, result.ticker)) == sorted(
        zip(eligible.portfolio_id, eligible.ticker)
    )
    for _, portfolio in result.groupby("portfolio_id"):
        returns = matrix.loc[portfolio.ticker + ".SA"].to_numpy()
        weights = portfolio.weight.to_numpy()
        risk_matrix = returns @ returns.T * (np.eye(len(returns)) + 1) / 2
        contributions = weights * (risk_matrix @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(contributions, contributions[0], rtol=1e-8)


def test_models_return_finite_values_for_extreme_prices(spark):
    noise = np.random.default_rng(4).normal(0, 0.01, (2, 70))
    quotes = quotes_from_returns("A.SA", noise[0]) + quotes_from_returns(
        "B.SA", noise[1]
    )
    quotes[10]["adj_close"], quotes[20]["adj_close"] = 1e-200, 1e-320
    quotes = make_df(spark, "daily_quotes", quotes)
    positions = make_df(spark, "positions", [(1, "A"), (1, "B")])
    for result in (
        risk_parity_weights(positions, quotes),
        compute_factor_loadings(quotes),
        forecast_volatility(quotes, MONDAY),
    ):
        values = result.toPandas().select_dtypes("float").to_numpy()
        assert len(values) and np.isfinite(values).all()


def test_distributed_risk_parity_matches_single_task_weights(spark, sample_dir):
    positions, quotes = load_positions_and_quotes(spark, sample_dir)
    merged = positions.withColumn(
        "portfolio_id", floor(log2(pmod("portfolio_id", lit(4096)) + 1))
    )
    assert_same_rows(
        risk_parity_weights(merged, quotes, tickers_per_task=40),
        risk_parity_weights(merged, quotes),
    )


def test_segments_converge_near_best_kmeans_restart(spark, data_dir):
    predicates = {
        "stock": "= 'Acoes'",
        "fii": "= 'FII'",
        "bdr": "= 'BDR'",
        "etf": "= 'ETF'",
    }
    predicates["other"] = "NOT IN ('Acoes', 'FII', 'BDR', 'ETF')"
    share_exprs = ", ".join(
        f"sum(if(asset_type {predicate}, quantity * price, 0)) / sum(quantity * price) AS {asset_type}_share"
        for asset_type, predicate in predicates.items()
    )
    allocation_sql = f"""
        WITH {CLOSES_CTES} SELECT portfolio_id, {share_exprs} FROM positions JOIN prices ON symbol = ticker || '.SA'
        WHERE isfinite(quantity) AND quantity > 0 GROUP BY portfolio_id"""
    result = models.portfolio_segments(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("segment"), run_sql(allocation_sql, data_dir))
    points = result.to_pandas().filter(like="_share").to_numpy()
    segments = result["segment"].to_numpy() - 1

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    best_inertia = math.inf
    for seed in range(30):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(25):
            centroids = compute_centroids(squared_distances(centroids).argmin(axis=1))
        best_inertia = min(best_inertia, squared_distances(centroids).min(axis=1).sum())

    assert set(segments) == set(range(5))
    assert (
        squared_distances(compute_centroids(segments)).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert (
        (points - compute_centroids(segments)[segments]) ** 2
    ).sum() <= 1.2 * best_inertia


@pytest.mark.parametrize("distinct", [1, 3, 5, 7])
def test_uses_max_possible_segments_with_rare_allocations(spark, distinct):
    shares = [1.0] * 300 + [1 - 0.05**step for step in range(distinct - 1)]
    allocations = spark.createDataFrame(
        [(n, x, 1 - x) for n, x in enumerate(shares)],
        "portfolio_id long, a double, b double",
    )
    assert portfolio_segments(allocations).select("segment").distinct().count() == min(
        distinct, 5
    )


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, data_dir):
    quoted_holdings_sql = """
        SELECT portfolio_id, list(DISTINCT ticker ORDER BY ticker) FROM positions
        WHERE ticker || '.SA' IN (SELECT symbol FROM daily_quotes) GROUP BY ALL"""
    train = dict(zip(*run_sql(quoted_holdings_sql, data_dir).to_pydict().values()))
    held_out = {
        portfolio_id: held.pop(portfolio_id % len(held))
        for portfolio_id, held in train.items()
        if len(held) >= 5
    }
    holder_counts = Counter(ticker for held in train.values() for ticker in held)
    by_popularity = sorted(
        holder_counts, key=lambda ticker: (-holder_counts[ticker], ticker)
    )

    result = (
        models.ticker_recommendations(spark, data_dir).toPandas().sort_values("rank")
    )
    recommendations = dict(list(result.groupby("portfolio_id")))
    baseline_hits = 0
    for portfolio_id, held in train.items():
        candidates = [ticker for ticker in by_popularity if ticker not in held]
        rows = recommendations[portfolio_id]
        assert list(rows["rank"]) == list(range(1, min(10, len(candidates)) + 1))
        assert (
            rows.ticker.is_unique
            and set(rows.ticker) <= set(candidates)
            and rows.score.is_monotonic_decreasing
        )
        assert list(rows.hit) == list(rows.ticker == held_out.get(portfolio_id))
        baseline_hits += held_out.get(portfolio_id) in candidates[:10]
    assert np.isfinite(result.score).all()
    assert len(held_out) < 1000 or result.hit.sum() > 1.5 * baseline_hits


@pytest.mark.parametrize("tile_size, large", [(4, 30), (256, 300)])
def test_affinities_count_all_pairs_when_portfolios_exceed_tile_size(
    spark, monkeypatch, tile_size, large
):
    monkeypatch.setattr(tiles, "TILE_SIZE", tile_size)
    monkeypatch.setattr(co_holding, "TILE_SIZE", tile_size)
    is_held = (
        np.random.default_rng(0).random((30, large))
        < np.array([0.95] * 4 + [0.05] * 26)[:, None]
    )
    pair_counts = is_held.T.astype(int) @ is_held
    holder_counts = is_held.sum(axis=0)
    affinity = (
        pair_counts - np.outer(holder_counts, holder_counts / is_held.any(axis=1).sum())
    ) / (holder_counts[:, None] + PRIOR_HOLDERS)
    ticker, candidate = np.nonzero(
        (pair_counts > 1) & (affinity >= MIN_AFFINITY) & ~np.eye(large, dtype=bool)
    )
    expected = pa.table(
        {
            "ticker": ticker,
            "candidate": candidate,
            "affinity": affinity[ticker, candidate],
        }
    )

    holdings = spark.createDataFrame(
        np.argwhere(is_held).tolist(), "portfolio_id BIGINT, ticker BIGINT"
    )
    assert_same_rows(compute_affinities(holdings).drop("popularity"), expected)
    assert expected.num_rows > large**2 / 2


def test_forecast_beats_previous_week_baseline(spark, data_dir):
    weekly_moves_sql = f"""
        WITH {DAILY_RETURNS_CTES},
        moves AS (
            SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start, avg(abs(daily_return)) * 100 AS pct
            FROM daily_returns GROUP BY ALL HAVING count(*) >= 3
        )
        SELECT symbol, b.week_start, a.pct AS previous_pct, b.pct AS actual_pct FROM moves a JOIN moves b USING (symbol)
        WHERE a.week_start + 7 = b.week_start AND b.week_start >= DATE '2024-05-06'"""
    result = models.volatility_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast_pct"), run_sql(weekly_moves_sql, data_dir)
    )
    rows = result.to_pandas()
    assert np.isfinite(rows.forecast_pct).all() and rows.forecast_pct.min() >= 0
    errors = [
        (rows[column] - rows.actual_pct).abs().median()
        for column in ("forecast_pct", "previous_pct")
    ]
    assert len(rows) < 1000 or errors[0] < 0.9 * errors[1]


def test_forecast_has_no_lookahead_bias(spark, sample_dir):
    quotes = DAILY_QUOTES.read(spark, sample_dir)
    week = date(2024, 5, 6)
    noise = when(col("trade_date") >= week, 1 + dayofmonth("trade_date") % 3).otherwise(
        1
    )
    perturbed = quotes.withColumn("adj_close", col("adj_close") * noise)
    before, after = (
        forecast_volatility(history, week)
        .where(col("week_start") == week)
        .select("symbol", "forecast_pct")
        for history in (quotes, perturbed)
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize("days", [10, 40])
def test_forecast_handles_short_history_and_zero_variance(spark, days):
    forecast = forecast_volatility(make_quotes_df(spark, {"A": [0.0] * days}), MONDAY)
    assert collect_sorted_rows(forecast) == [("A", MONDAY, 0.0, 0.0, 0.0)]


def test_asset_type_classifier_beats_majority_baseline(spark, data_dir):
    labels_sql = """
        SELECT ticker, first(asset_type ORDER BY lots DESC, asset_type) AS label,
               row_number() OVER (ORDER BY ticker) % 5 = 0 AS held_out
        FROM (SELECT ticker, asset_type, count(*) AS lots FROM positions GROUP BY ALL)
        WHERE asset_type IN ('Acoes', 'BDR', 'ETF', 'FII')
          AND ticker || '.SA' IN (SELECT symbol FROM daily_quotes GROUP BY ALL HAVING count(DISTINCT trade_date) >= 20)
        GROUP BY ticker"""
    result = models.asset_type_classifier(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("predicted"), run_sql(labels_sql, data_dir))
    rows = result.to_pandas()
    held_out = rows[rows.held_out]
    majority_label = rows[~rows.held_out].label.mode()[0]
    assert set(rows.predicted) <= {"Acoes", "BDR", "ETF", "FII"}
    assert (
        len(held_out) < 30
        or (held_out.predicted == held_out.label).mean()
        >= (held_out.label == majority_label).mean() + 0.3
    )


def test_injected_export_faults_are_flagged_with_correct_reasons(spark):
    def make_export(
        portfolio_id,
        export_date,
        account=None,
        first_ticker=0,
        units=100,
        sheets=("Acoes", "FII"),
    ):
        lots = {
            sheet: [(f"{sheet}{first_ticker + n}", units) for n in range(6)]
            for sheet in sheets
        }
        return [
            row
            for sheet in sheets
            for row in make_export_rows(
                portfolio_id,
                export_date,
                lots[sheet],
                sheet,
                Conta=account or str(portfolio_id),
            )
        ]

    # These faults are synthetic.
    faults = {
        1: {"account": "someone else's", "first_ticker": 6},
        2: {"sheets": ["Acoes"]},
        3: {"units": 100_000},
        4: {"units": "100,00"},
    }
    rows = [
        row
        for portfolio_id in range(30)
        for days_ago in (90, 60, 30)
        for row in make_export(portfolio_id, day(-days_ago), units=200 - days_ago)
    ]
    rows += [
        row
        for portfolio_id in range(30)
        for row in make_export(
            portfolio_id, MONDAY, **faults.get(portfolio_id, {"first_ticker": 1})
        )
    ]
    quotes = [
        make_quote(f"{sheet}{n}.SA", MONDAY, 10)
        for sheet in ("Acoes", "FII")
        for n in range(12)
    ]
    scored = score_export_anomalies(
        make_df(spark, "sheet_rows", rows), make_df(spark, "daily_quotes", quotes)
    ).collect()
    assert len(scored) == 120
    assert {
        (row.portfolio_id, row.export_date): set(row.reasons)
        for row in scored
        if row.suspect
    } == {
        (1, MONDAY): {"new_accounts", "new_tickers"},
        (2, MONDAY): {"lost_sheets", "lost_rows", "row_count"},
        (3, MONDAY): {"value"},
        (4, MONDAY): {"unreadable_rows", "value"},
    }


def test_normal_exports_are_rarely_flagged(spark, sample_dir):
    scored = models.unusual_exports(spark, sample_dir).toPandas()
    assert (
        len(scored)
        == run_sql(
            "SELECT DISTINCT portfolio_id, export_date FROM sheet_rows", sample_dir
        ).num_rows
    )
    assert 0 < scored.suspect.mean() < 0.06


def test_detects_faults_injected_into_sample_with_few_false_positives(
    spark, sample_dir
):
    rows, injected = inject_faults(
        run_sql("FROM sheet_rows", sample_dir).to_pylist(), share=0.6, seed=1
    )
    scored = score_export_anomalies(
        make_df(spark, "sheet_rows", rows), DAILY_QUOTES.read(spark, sample_dir)
    ).toPandas()
    fault_labels = [
        injected.get(export_key, "none")
        for export_key in zip(scored.portfolio_id, scored.export_date)
    ]
    flag_rates = scored.suspect.groupby(fault_labels).mean()
    assert (
        set(flag_rates.index) == {"none", SMALL_SHEET_LOST, *FAULTS}
        and flag_rates["none"] < 0.03
    )
    assert (
        flag_rates["swapped"] == 1
        and flag_rates["one sheet lost"] >= 0.9
        and flag_rates[["one sheet left", "cut"]].min() >= 0.7
    )
