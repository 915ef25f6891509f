"""Performance metrics from weekly portfolio returns. Each portfolio's window partition has one row per week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    product,
    stddev_samp,
    struct,
    var_samp,
    when,
)

from lotwise.functions.numbers import TOLERANCE, finite, or_zero, ratio
from lotwise.functions.text import INDICES
from lotwise.operators.bars import pivot_indices
from lotwise.operators.calendar import broadcast_calendar
from lotwise.operators.ranking import add_running_totals
from lotwise.operators.valuation import REPORT_KEY
from lotwise.workspace import materialize

MIN_RISK_WEEKS = 3
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Maximum rank error of the approximate percentiles, as a fraction of the portfolio count.
QUANTILE_ERROR = 0.001


def compute_growth_against_indices(
    returns: DataFrame, index_bars: DataFrame
) -> DataFrame:
    """Compute the cumulative growth factor of each portfolio and each index over the portfolio's own weeks."""
    index_returns = pivot_indices(index_bars, ["week_start"], "return_pct")
    return returns.join(broadcast_calendar(index_returns), "week_start", "left").select(
        *REPORT_KEY,
        compound_returns("return_pct").alias("growth"),
        *(compound_returns(index).alias(f"{index}_growth") for index in INDICES),
    )


def compute_portfolio_drawdowns(returns: DataFrame) -> DataFrame:
    """Compute each portfolio's maximum drawdown and worst weekly return."""
    return (
        returns.withColumn("growth", compound_returns("return_pct"))
        .withColumn(
            "peak", greatest(F.max("growth").over(_cumulative_weeks_window()), lit(1.0))
        )
        .groupBy("portfolio_id")
        .agg(
            count("*").cast("int").alias("weeks"),
            F.max(100 * (1 - col("growth") / col("peak"))).alias("max_drawdown_pct"),
            F.max("peak").alias("peak_growth"),
            max_by("growth", "week_start").alias("final_growth"),
            F.min("return_pct").alias("worst_week_pct"),
        )
    )


def compute_index_beating_streaks(
    returns: DataFrame, index_bars: DataFrame
) -> DataFrame:
    """Count the weeks each portfolio outperformed each index, and find its longest streak of consecutive wins."""
    group_cols = ["portfolio_id", "index_symbol"]
    beats_index = col("return_pct") - col("index_pct") > TOLERANCE
    # Gaps and islands: shifting each week back by the running win count gives all wins in a streak the same date.
    cumulative_wins = (
        count_if(beats_index).over(_cumulative_weeks_window("index_symbol")).cast("int")
    )
    streaks = (
        _join_index_returns(returns, index_bars)
        .withColumn(
            "streak", when(beats_index, date_sub("week_start", 7 * cumulative_wins))
        )
        .groupBy(*group_cols, "streak")
        .agg(
            count("*").alias("weeks"),
            count_if(beats_index).alias("wins"),
            F.min(when(beats_index, col("week_start"))).alias("start"),
        )
    )
    return streaks.groupBy(group_cols).agg(
        F.sum("weeks").cast("int").alias("weeks"),
        F.sum("wins").cast("int").alias("wins"),
        F.max("wins").cast("int").alias("longest_streak"),
        min_by("start", struct(-col("wins"), "start")).alias("streak_start"),
    )


def compute_risk_against_indices(
    returns: DataFrame, index_bars: DataFrame
) -> DataFrame:
    """Compute weekly volatility, excess return, tracking error and beta for each portfolio against each index."""
    excess_return = col("return_pct") - col("index_pct")
    return (
        _join_index_returns(returns, index_bars)
        .groupBy("portfolio_id", "index_symbol")
        .agg(
            count("*").cast("int").alias("weeks"),
            finite(stddev_samp("return_pct")).alias("volatility_pct"),
            finite(avg(excess_return)).alias("excess_pct"),
            finite(stddev_samp(excess_return)).alias("tracking_error_pct"),
            ratio(covar_samp("return_pct", "index_pct"), var_samp("index_pct")).alias(
                "beta"
            ),
        )
        .filter(col("weeks") >= MIN_RISK_WEEKS)
    )


def compute_portfolio_peer_ranks(returns: DataFrame) -> DataFrame:
    """Compute each portfolio's exact rank and decile among all portfolios per week. Ties share a rank.

    Each portfolio is exploded into two rows: a counted row at its return and a probe row at its return plus
    `TOLERANCE`. In descending order, the running count at the probe row is the number of portfolios ranked ahead.
    """
    returns = materialize(returns.select(*REPORT_KEY, "return_pct"))
    sort_value = col("return_pct") + (1 - col("competes")) * TOLERANCE
    exploded = returns.withColumn("competes", explode(lit([0, 1]))).withColumn(
        "level", sort_value
    )
    order_cols = [desc("level"), "competes", "portfolio_id"]
    running_counts = add_running_totals(
        exploded, ["week_start"], order_cols, {"ahead": "competes"}
    )
    peer_counts = returns.groupBy("week_start").agg(count("*").alias("peers"))
    return (
        running_counts.filter(col("competes") == 0)
        .join(broadcast_calendar(peer_counts), "week_start")
        .select(
            *REPORT_KEY,
            "return_pct",
            (col("ahead") + 1).alias("rank"),
            "peers",
            expr("int(10 * ahead div peers + 1)").alias("decile"),
        )
    )


def approx_return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate the percentiles of each week's portfolio returns, using sketches that merge across tasks."""
    fractions = [percentile / 100 for percentile in percentiles]
    weekly_quantiles = returns.groupBy("week_start").agg(
        count("*").alias("portfolios"),
        percentile_approx("return_pct", fractions, int(1 / QUANTILE_ERROR)).alias(
            "quantiles"
        ),
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return weekly_quantiles.select(
        "*", percentile_entries.alias("percentile", "return_pct")
    ).select("week_start", "percentile", "portfolios", "return_pct")


def compound_returns(return_col: str, *partition_cols: str) -> Column:
    """Compound weekly percentage returns into a cumulative growth factor per portfolio and `partition_cols`."""
    return finite(
        product(1 + or_zero(return_col) / 100).over(
            _cumulative_weeks_window(*partition_cols)
        )
    )


def _join_index_returns(returns: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Join portfolio returns to non-null index returns, giving one row per portfolio, week and index."""
    index_returns = index_bars.select(
        "week_start",
        col("symbol").alias("index_symbol"),
        col("return_pct").alias("index_pct"),
    )
    return returns.join(
        broadcast_calendar(index_returns.filter(col("index_pct").isNotNull())),
        "week_start",
    )


def _cumulative_weeks_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy("portfolio_id", *partition_cols).orderBy("week_start")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
