"""Compute risk parity weights, at which all tickers in a portfolio contribute equally to its risk.

The risk matrix is the Gram matrix of daily returns with its off-diagonal entries halved, which keeps the problem
well posed even for a short history. With the L2-normalised series as the rows of U, and y as each weight times
the norm of its series, the condition is

    y * (y + U @ U.T @ y) / 2 == 1.

Small portfolios are solved with Newton's method in batches of thousands. A portfolio too large for one task is
solved across tasks by iterating on the only vector that couples them: the portfolio returns, `U.T @ y`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exists,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from lotwise.models.series import (
    l2_norms,
    build_return_series,
    to_lists,
    to_matrix,
    normalise_rows,
)
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.holdings import distinct_tickers
from lotwise.operators.market import Market
from lotwise.workspace import materialize

MIN_RETURNS = 20
TICKERS_PER_TASK = 2048
CONVERGENCE_TOLERANCE = 1e-11
MAX_ITERATIONS = 200

WEIGHTS_SCHEMA = "portfolio_id BIGINT, ticker STRING, weight DOUBLE"
SEARCH_STATE_SCHEMA = "portfolio_id BIGINT, trial ARRAY<DOUBLE>, best ARRAY<DOUBLE>, best_error DOUBLE, scale DOUBLE"


def risk_parity_weights(
    positions: DataFrame, quotes: DataFrame, tickers_per_task: int = TICKERS_PER_TASK
) -> DataFrame:
    """Return `portfolio_id, ticker, weight` for held tickers with enough returns, excluding all-zero series."""
    has_nonzero_return = exists("series", lambda daily_return: daily_return != 0)
    market = Market(
        map_symbols_to_tickers(
            build_return_series(quotes, MIN_RETURNS).filter(has_nonzero_return)
        )
    )
    holdings = materialize(
        distinct_tickers(positions).join(
            market.rows.select("ticker"), "ticker", "left_semi"
        )
    )
    large_portfolios = materialize(
        holdings.groupBy("portfolio_id")
        .agg(ceil(count("*") / tickers_per_task).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    if large_portfolios.isEmpty():
        return _solve_within_partitions(holdings, market)
    blocks = holdings.join(large_portfolios, "portfolio_id").withColumn(
        "block", pmod(xxhash64("ticker"), "blocks")
    )
    small_portfolio_holdings = holdings.join(
        large_portfolios, "portfolio_id", "left_anti"
    )
    return _solve_within_partitions(small_portfolio_holdings, market).union(
        _solve_across_partitions(materialize(market.join(blocks)), large_portfolios)
    )


def _solve_within_partitions(holdings: DataFrame, market: Market) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_portfolio(batches):
            series = to_matrix(rows["series"])
            weights = np.empty(len(rows))
            offsets = np.flatnonzero(rows["place"].to_numpy() == 1)
            sizes = np.diff(offsets, append=len(rows))
            for size in np.unique(sizes):
                row_indices = offsets[sizes == size, None] + np.arange(size)
                weights[row_indices] = _solve_equal_risk_weights(series[row_indices])
            yield rows.select(["portfolio_id", "ticker"]).append_column(
                "weight", pa.array(weights)
            )

    lookup = market.lookup_for(holdings)
    partitioned = lookup.attach(holdings).repartition(lookup.partitions, "portfolio_id")
    # The window sorts the holdings before the broadcast join widens the rows, so Spark eliminates the sort below.
    numbered = partitioned.withColumn(
        "place", row_number().over(Window.partitionBy("portfolio_id").orderBy("ticker"))
    )
    return (
        lookup.complete(numbered)
        .sortWithinPartitions("portfolio_id", "ticker")
        .mapInArrow(solve_partition, WEIGHTS_SCHEMA)
    )


def _rebatch_by_portfolio(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no portfolio spans multiple batches. The input must be sorted by portfolio."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        ids = rows["portfolio_id"].to_numpy()
        split_index = np.searchsorted(ids, ids[-1])
        if split_index:
            yield rows.slice(0, split_index)
        pending = rows.slice(split_index)
    if pending is not None:
        yield pending


def _solve_equal_risk_weights(series: np.ndarray) -> np.ndarray:
    """Solve a batch of equal-sized portfolios, given an array of shape (portfolios, tickers, days).

    Uses damped Newton steps as in Spinu, "An algorithm for computing risk parity weights" (2013).
    """
    norms = l2_norms(series)
    identity = np.eye(series.shape[1])
    unit_series = series / norms[..., None]
    risk_matrix = (unit_series @ unit_series.transpose(0, 2, 1) + identity) / 2
    y = np.ones_like(risk_matrix[:, :, :1]) * np.sqrt(
        len(identity) / risk_matrix.sum(axis=(1, 2), keepdims=True)
    )
    for _ in range(MAX_ITERATIONS):
        step = np.linalg.solve(risk_matrix + identity / y**2, risk_matrix @ y - 1 / y)
        max_relative_step = np.abs(step / y).max(axis=1, keepdims=True)
        y -= step / (1 + max_relative_step)
        if max_relative_step.max() < CONVERGENCE_TOLERANCE:
            weights = y[:, :, 0] / norms
            return weights / weights.sum(axis=1, keepdims=True)
    raise ArithmeticError("Risk parity weights did not converge")


def _solve_across_partitions(blocks: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Solve for weights by iterating on portfolio returns. Given a `trial` estimate, each y has a closed form."""
    null_vector = lit(None).cast("array<double>")
    active_states = portfolios.select(
        "portfolio_id", null_vector.alias("trial"), null_vector.alias("best")
    ).withColumn("best_error", lit(np.inf))
    converged_states = None
    for _ in range(MAX_ITERATIONS):
        sums = (
            _apply_per_block(
                blocks,
                active_states,
                _compute_block_sums,
                "portfolio_id BIGINT, sums ARRAY<DOUBLE>",
            )
            .groupBy("portfolio_id")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        )
        updated_states = materialize(
            active_states.join(sums, "portfolio_id").mapInArrow(
                _advance_searches, SEARCH_STATE_SCHEMA
            )
        )
        newly_converged = updated_states.filter("scale IS NOT NULL")
        active_states = updated_states.filter("scale IS NULL")
        converged_states = (
            newly_converged
            if converged_states is None
            else converged_states.union(newly_converged)
        )
        if active_states.isEmpty():
            return _apply_per_block(
                blocks, converged_states, _compute_block_weights, WEIGHTS_SCHEMA
            )
    raise ArithmeticError("Risk parity weights did not converge")


def _apply_per_block(
    blocks: DataFrame, searches: DataFrame, func, schema: str
) -> DataFrame:
    """Apply `func` to each block of the portfolios in `searches`, cogrouped with the portfolio's search state."""
    block_key = ["portfolio_id", "block"]
    rows = blocks.join(
        broadcast(searches.select("portfolio_id")), "portfolio_id", "left_semi"
    )
    states = blocks.select(block_key).distinct().join(searches, "portfolio_id")
    # Both sides share the same lineage, so re-alias the columns to avoid ambiguous references.
    return (
        rows.groupBy(block_key)
        .cogroup(states.toDF(*states.columns).groupBy(block_key))
        .applyInArrow(func, schema)
    )


def _evaluate_trial(
    rows: pa.Table, state: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's unit-norm series, its y for the current trial, and its unnormalised weights."""
    series = to_matrix(rows["series"])
    unit_series = normalise_rows(series)
    projections = (
        unit_series @ state["trial"] if state["trial"] else np.zeros(len(unit_series))
    )
    y = np.sqrt(2) * np.exp(-np.arcsinh(projections / np.sqrt(8)))
    return unit_series, y, y / l2_norms(series)


def _compute_block_sums(rows: pa.Table, searches: pa.Table) -> pa.Table:
    """Compute a block's partial sums of the weights, portfolio returns and their negated Jacobian at the trial."""
    unit_series, y, weights = _evaluate_trial(rows, searches.to_pylist()[0])
    neg_jacobian = unit_series.T * (y**2 / (y**2 + 2)) @ unit_series
    sums = np.concatenate([[weights.sum()], unit_series.T @ y, neg_jacobian.ravel()])
    return pa.table(
        {"portfolio_id": searches["portfolio_id"], "sums": to_lists(sums[None])}
    )


def _compute_block_weights(rows: pa.Table, searches: pa.Table) -> pa.Table:
    (state,) = searches.to_pylist()
    weights = _evaluate_trial(rows, state)[2] / state["scale"]
    return rows.select(["portfolio_id", "ticker"]).append_column(
        "weight", pa.array(weights)
    )


def _advance_searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take a Newton step if the trial reduced the error, otherwise backtrack halfway. Set `scale` on convergence."""
    vector_type = pa.list_(pa.float64())
    schema = pa.schema(
        {
            "portfolio_id": pa.int64(),
            "trial": vector_type,
            "best": vector_type,
            "best_error": pa.float64(),
            "scale": pa.float64(),
        }
    )
    for batch in batches:
        states = batch.drop_columns("sums").to_pylist()
        for state, sums in zip(states, to_matrix(batch["sums"])):
            num_days = int(np.sqrt(len(sums)))
            portfolio_returns = sums[1 : num_days + 1]
            neg_jacobian = sums[num_days + 1 :].reshape(num_days, num_days)
            trial = np.array(state["trial"] or np.zeros(num_days))
            error = np.linalg.norm(portfolio_returns - trial)
            step = np.linalg.solve(
                np.eye(num_days) + neg_jacobian, portfolio_returns - trial
            )
            if np.linalg.norm(step) <= CONVERGENCE_TOLERANCE * (
                1 + np.linalg.norm(trial)
            ):
                state["scale"] = sums[0]
            elif error < state["best_error"]:
                state.update(best=trial, best_error=error, trial=trial + step)
            else:
                state["trial"] = (trial + state["best"]) / 2
        yield pa.RecordBatch.from_pylist(states, schema)
