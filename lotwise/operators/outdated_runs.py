"""Detect stale report runs: a quote for their window and holdings arrived within a week after the request.

Popular tickers have many holders and many messages, so runs are never joined directly to messages. Instead, each
message emits counter deltas at the bounds of the interval of request times it invalidates, and each run looks up the
running total as of its request time. Each holding uses the cheaper of two strategies:

* look up the portfolio's runs on the ticker's timeline;
* aggregate the ticker's deltas onto the portfolio's timeline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    timestamp_diff,
    when,
)

from lotwise.functions.dates import WINDOW_DAYS, run_dates_covering
from lotwise.functions.numbers import or_zero
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.ranking import add_running_totals
from lotwise.operators.requests import REQUEST_KEY, add_run_date
from lotwise.operators.skew import join_lookup
from lotwise.workspace import materialize

# Times are microseconds since the start of the run date.
MICROS_PER_DAY = 24 * 3600 * 1_000_000

# A quote that arrives more than this long after a request does not invalidate its report.
HORIZON_MICROS = 7 * MICROS_PER_DAY

# Up to this many requests per portfolio and day, lookups on the ticker's timeline are cheap enough.
REQUEST_COUNT_THRESHOLD = 32

WINDOW_KEY = ["ticker", "run_date"]
RUN_KEY = ["run_id", *REQUEST_KEY]

# Messages are counted separately by quote age: the days from the trade date to the run date.
AGE_COLUMNS = {f"aged_{days}": days for days in range(1, WINDOW_DAYS + 1)}
COUNTER_COLUMNS = [*AGE_COLUMNS, "symbols"]


def outdated_runs(
    runs: DataFrame,
    messages: DataFrame,
    holdings: DataFrame,
    few_requests: int = REQUEST_COUNT_THRESHOLD,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each stale run with its counts of invalidating `messages` and `symbols`, and their `first_trade_date`.

    `holdings` contains the distinct `portfolio_id, ticker` pairs. Runs and messages are deduplicated. If `earlier` holds
    the `safe_periods` of previous messages, symbols already counted for a run are excluded, so the results are additive.
    """
    runs = (
        add_run_date(runs)
        .select(*RUN_KEY, _micros_since_run_date("requested_at").alias("at"))
        .distinct()
    )
    deltas = materialize(
        _compute_counter_deltas(_build_invalidation_intervals(messages), earlier)
    )
    requested_holdings = join_lookup(
        holdings,
        runs.groupBy(REQUEST_KEY).agg(count("*").alias("requests")),
        "portfolio_id",
    )
    affected_holdings = materialize(
        join_lookup(
            requested_holdings,
            deltas.groupBy(WINDOW_KEY).agg(count("*").alias("marks")),
            WINDOW_KEY,
        )
    )

    is_hot = col("requests") > greatest("marks", lit(few_requests))
    counts = _lookup_counters_as_of(
        deltas, affected_holdings.filter(~is_hot).join(runs, REQUEST_KEY), WINDOW_KEY
    )
    hot_holdings = affected_holdings.filter(is_hot)
    if not hot_holdings.isEmpty():
        hot_runs = join_lookup(
            runs, hot_holdings.select(REQUEST_KEY).distinct(), REQUEST_KEY, "left_semi"
        )
        counts = counts.union(
            _lookup_counters_as_of(
                _sum_counters(
                    deltas.join(hot_holdings, WINDOW_KEY), *REQUEST_KEY, "at"
                ),
                hot_runs,
                REQUEST_KEY,
            )
        )

    max_age = greatest(
        *(when(col(age_col) > 0, days) for age_col, days in AGE_COLUMNS.items())
    )
    return (
        _sum_counters(counts, *RUN_KEY)
        .withColumns(
            {
                "messages": expr(" + ".join(AGE_COLUMNS)),
                "first_trade_date": date_sub("run_date", max_age),
            }
        )
        .filter(col("messages") > 0)
        .select("run_id", "portfolio_id", "messages", "symbols", "first_trade_date")
    )


def safe_periods(messages: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return the request times not invalidated by these or `earlier` messages, per affected `ticker, run_date`.

    They form a single interval, `[safe_from, safe_until)`, because every invalidation interval touches one end of the day.
    """
    periods = _compute_safe_periods(_build_invalidation_intervals(messages))
    return (
        periods if earlier is None else _intersect_periods(periods.unionByName(earlier))
    )


def _build_invalidation_intervals(messages: DataFrame) -> DataFrame:
    """Return one row per message and affected run date, with the invalidated request times as `[since, until)`."""
    received_micros = _micros_since_run_date("received_at")
    return (
        map_symbols_to_tickers(
            messages.select(
                "message_id", "received_at", "symbol", "trade_date"
            ).distinct()
        )
        .withColumn("run_date", explode(run_dates_covering("trade_date")))
        .withColumns(
            {
                "since": greatest(received_micros - HORIZON_MICROS, lit(0)),
                "until": least(received_micros, lit(MICROS_PER_DAY)),
            }
        )
        .filter(col("received_at").isNotNull() & (col("since") < col("until")))
    )


def _compute_safe_periods(intervals: DataFrame) -> DataFrame:
    bounds = (
        "if(since = 0, until, 0) AS safe_from",
        f"if(since = 0, {MICROS_PER_DAY}, since) AS safe_until",
    )
    return _intersect_periods(intervals.selectExpr(*WINDOW_KEY, *bounds))


def _intersect_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy(WINDOW_KEY).agg(
        F.max("safe_from").alias("safe_from"), F.min("safe_until").alias("safe_until")
    )


def _compute_counter_deltas(
    intervals: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Compute the counter deltas per ticker, run date and time of day (`at`)."""
    age = datediff("run_date", "trade_date")
    message_deltas = intervals.selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (at, step)"
    ).select(
        *WINDOW_KEY,
        "at",
        *(
            when(age == days, col("step")).alias(name)
            for name, days in AGE_COLUMNS.items()
        ),
    )
    periods = _compute_safe_periods(intervals)
    previous_periods = (periods.limit(0) if earlier is None else earlier).select(
        *WINDOW_KEY, "safe_from", "safe_until"
    )
    # Count the ticker only for requests that were in its previous safe period but are not in the new one.
    stack_args = "was_from, 1, greatest(was_from, was_until), -1, safe_from, -1, greatest(safe_from, safe_until), 1"
    symbol_deltas = (
        periods.join(
            previous_periods.toDF(*WINDOW_KEY, "was_from", "was_until"),
            WINDOW_KEY,
            "left",
        )
        .fillna({"was_from": 0, "was_until": MICROS_PER_DAY})
        .withColumn("safe_from", greatest("safe_from", "was_from"))
        .withColumn("safe_until", least("safe_until", "was_until"))
        .selectExpr(*WINDOW_KEY, f"stack(4, {stack_args}) AS (at, symbols)")
    )
    return _sum_counters(
        message_deltas.unionByName(symbol_deltas, allowMissingColumns=True).filter(
            col("at") < MICROS_PER_DAY
        ),
        *WINDOW_KEY,
        "at",
    )


def _lookup_counters_as_of(
    deltas: DataFrame, runs: DataFrame, timeline_key: list[str]
) -> DataFrame:
    """Return the running counter totals within `timeline_key` as of the request time of each row in `runs`."""
    events = deltas.unionByName(
        runs.drop("requests", "marks"), allowMissingColumns=True
    ).fillna(0, COUNTER_COLUMNS)
    totals = {f"total_{counter}": counter for counter in COUNTER_COLUMNS}
    return (
        add_running_totals(
            materialize(events), timeline_key, ["at", asc_nulls_first("run_id")], totals
        )
        .filter(col("run_id").isNotNull())
        .select(
            *RUN_KEY, *(col(total).alias(counter) for total, counter in totals.items())
        )
    )


def _sum_counters(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(or_zero(F.sum(counter)).alias(counter) for counter in COUNTER_COLUMNS)
    )


def _micros_since_run_date(timestamp_col: str) -> Column:
    return timestamp_diff(
        "MICROSECOND", col("run_date").cast("timestamp_ntz"), timestamp_col
    )
