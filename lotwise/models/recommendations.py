"""Recommend tickers for each portfolio using item-based collaborative filtering.

A candidate's score is its popularity (the share of portfolios holding it) plus its affinity with each held
ticker (how much more often that ticker's holders hold it). Weak affinities are treated as noise and set to
zero, leaving a sparse model that Spark joins to the holdings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
)

from lotwise.functions.numbers import TOLERANCE
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.co_holding import find_co_held_tickers
from lotwise.operators.holdings import count_holders, count_tickers, distinct_tickers
from lotwise.operators.market import Market
from lotwise.operators.ranking import add_row_number_by_key, add_global_row_number
from lotwise.operators.skew import join_lookup
from lotwise.session import compute_num_partitions
from lotwise.workspace import materialize

NUM_RECOMMENDATIONS = 10
MIN_TICKERS_FOR_HOLDOUT = 5

# Smoothing pseudo-count of average holders added to every ticker, which shrinks affinities based on few holders.
PRIOR_HOLDERS = 20
MIN_AFFINITY = 0.08

# Limits partition size, because each task aggregates the score contributions of its holdings in memory.
HOLDINGS_PER_TASK = 100_000

# Fixed-point scale. Affinities are summed as integers so that summation order cannot affect ties.
AFFINITY_STEPS = 2**40


def split_leave_one_out(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each portfolio's quoted tickers, holding one out as `is_hidden` if it has five or more."""
    quoted_tickers = map_symbols_to_tickers(quotes.select("symbol").distinct())
    holdings = materialize(
        distinct_tickers(positions).join(quoted_tickers, "ticker", "left_semi")
    )
    numbered = join_lookup(
        add_row_number_by_key(holdings, "portfolio_id", ["ticker"]),
        count_tickers(holdings),
        "portfolio_id",
    )
    is_holdout = (col("size") >= MIN_TICKERS_FOR_HOLDOUT) & (
        col("place") - 1 == pmod("portfolio_id", "size")
    )
    return numbered.select("portfolio_id", "ticker", is_holdout.alias("is_hidden"))


def recommend_and_evaluate(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Generate recommendations from the training split; `hit` flags those that match the holdout ticker."""
    holdings = materialize(split_leave_one_out(positions, quotes))
    recommendations = recommend(
        holdings.filter("NOT is_hidden").select("portfolio_id", "ticker")
    )
    # A portfolio has at most one holdout ticker. Joining on portfolio_id alone avoids reshuffling the recommendations.
    holdout = holdings.filter("is_hidden").select(
        "portfolio_id", col("ticker").alias("hidden")
    )
    return recommendations.join(holdout, "portfolio_id", "left").select(
        "portfolio_id",
        "rank",
        "ticker",
        "score",
        col("ticker").eqNullSafe(col("hidden")).alias("hit"),
    )


def recommend(holdings: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top `n` tickers that each portfolio does not hold, given distinct `portfolio_id, ticker` pairs.

    A ticker with no affinity is scored on popularity alone. For an exact result, it is therefore enough to score
    the tickers with an affinity and the `n` most popular ones that the portfolio does not hold.
    """
    portfolio_sizes = materialize(count_tickers(holdings))
    num_portfolios = portfolio_sizes.agg(count("*")).scalar()
    tickers = materialize(
        count_holders(holdings).withColumn(
            "popularity", col("holders") / num_portfolios
        )
    )

    num_partitions = compute_num_partitions(
        holdings.sparkSession, holdings.count(), HOLDINGS_PER_TASK
    )
    ranked = add_global_row_number(tickers, desc("holders"), "ticker")
    tickers_by_rank = Market(
        ranked.select("place", col("ticker").alias("candidate"), "popularity"), "place"
    )
    candidate_ranks = portfolio_sizes.select(
        "portfolio_id", explode(sequence(lit(1), col("size") + n)).alias("place")
    )
    popular = tickers_by_rank.join_by_portfolio(
        candidate_ranks, ["place"], tasks=num_partitions
    )

    # Pair each ticker with itself so that the same aggregation can flag it as already held.
    self_pairs = tickers.select(
        "ticker", col("ticker").alias("candidate"), "popularity", lit(0.0)
    )
    related = Market(compute_affinities(holdings).union(self_pairs)).join_by_portfolio(
        holdings, tasks=num_partitions
    )

    group_key = ["portfolio_id", "candidate"]
    contributions = related.select(
        *group_key,
        "popularity",
        "affinity",
        (col("candidate") == col("ticker")).alias("is_held"),
    )
    total_affinity = (
        F.sum(rint(col("affinity") * AFFINITY_STEPS).cast("long")) / AFFINITY_STEPS
    )
    score_desc_window = Window.partitionBy("portfolio_id").orderBy(
        desc("score"), "candidate"
    )
    return (
        contributions.union(
            popular.select(*group_key, "popularity", lit(0.0), lit(False))
        )
        .groupBy(group_key)
        .agg(
            (F.max("popularity") + total_affinity).alias("score"),
            bool_or("is_held").alias("is_held"),
        )
        .filter("NOT is_held")
        .withColumn("rank", row_number().over(score_desc_window))
        .filter(col("rank") <= n)
        .select("portfolio_id", "rank", col("candidate").alias("ticker"), "score")
    )


def compute_affinities(holdings: DataFrame) -> DataFrame:
    """Return `ticker, candidate, popularity, affinity` where holding the ticker makes the candidate more likely.

    Co-occurrence counts are exact, regardless of portfolio size, for every pair held by at least two portfolios
    and with enough support to reach `MIN_AFFINITY`.
    """
    symmetric_pairs = expr(
        "stack(2, ticker_a, holders_a, ticker_b, holders_b, ticker_b, holders_b, ticker_a, holders_a)"
    )
    num_portfolios = holdings.agg(count_distinct("portfolio_id")).scalar()
    excess_count = col("together") - col("holders") * col("popularity")
    min_support = ceil(MIN_AFFINITY * (col("holders") + PRIOR_HOLDERS) - TOLERANCE)
    return (
        find_co_held_tickers(holdings, min_together=2, needed=min_support)
        .select(
            symmetric_pairs.alias(
                "ticker", "holders", "candidate", "candidate_holders"
            ),
            "together",
        )
        .withColumn("popularity", col("candidate_holders") / num_portfolios)
        .select(
            "ticker",
            "candidate",
            "popularity",
            (excess_count / (col("holders") + PRIOR_HOLDERS)).alias("affinity"),
        )
        .filter(col("affinity") >= MIN_AFFINITY)
    )
