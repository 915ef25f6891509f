"""Turn report requests into jobs, and compute and render their results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from lotwise.functions.dates import report_window, run_dates_covering, sunday_of
from lotwise.functions.display import format_period
from lotwise.functions.text import INDICES, is_non_empty
from lotwise.operators.bars import (
    build_index_bars,
    pivot_indices,
    scan_held_quotes,
    weekly_bars,
)
from lotwise.operators.calendar import broadcast_calendar
from lotwise.operators.holdings import merge_lots
from lotwise.operators.market import Market
from lotwise.operators.rendering import render_report
from lotwise.operators.reports import PricedHoldings, build_report_lines
from lotwise.operators.valuation import (
    position_value,
    aggregate_returns,
    build_weekly_market,
)

REQUEST_KEY = ["portfolio_id", "run_date"]


def add_run_date(runs: DataFrame) -> DataFrame:
    """Add `run_date`, the date the report was requested."""
    return runs.withColumn("run_date", col("requested_at").cast("date"))


def deduplicate_requests(runs: DataFrame) -> DataFrame:
    """Keep the earliest request per portfolio and run date, breaking ties by the smallest `run_id`."""
    first_request = F.min(struct("requested_at", "run_id", "sender")).alias("first")
    return (
        add_run_date(runs)
        .groupBy(REQUEST_KEY)
        .agg(first_request)
        .select(*REQUEST_KEY, "first.*")
    )


def run_queue(runs: DataFrame, recipients: DataFrame) -> DataFrame:
    """Build one job per portfolio and run date, with its recipient and the earliest request's id and sender."""
    first_request = F.min(struct("requested_at", "run_id", "sender")).alias("first")
    jobs = (
        add_run_date(runs)
        .distinct()
        .groupBy(REQUEST_KEY)
        .agg(first_request, count("*").alias("requests"))
    )
    start, end = report_window("run_date")
    error_status = when(~is_non_empty("recipient"), "no_recipient").when(
        ~is_non_empty("first.sender"), "no_sender"
    )
    return jobs.join(recipients, "portfolio_id", "left").select(
        *REQUEST_KEY,
        "first.run_id",
        "requests",
        start.alias("period_start"),
        end.alias("period_end"),
        "first.sender",
        "recipient",
        error_status.otherwise("ready").alias("status"),
    )


def compute_requested_run_returns(
    runs: DataFrame, positions: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compute portfolio and index returns over each request's five-day window, split by week.

    Bars are built and each portfolio is valued once per run date, regardless of the number of requests.
    """
    run_week_keys = ["run_date", "week_start"]
    runs = add_run_date(runs).select("run_id", *REQUEST_KEY)
    run_quotes = _expand_quotes_by_run_date(quotes, runs)
    market = build_weekly_market(weekly_bars(run_quotes, by=["run_date"]), "run_date")
    holdings = merge_lots(positions).join(
        runs.select(REQUEST_KEY).distinct(), "portfolio_id"
    )
    valued_holdings = position_value(market.join(holdings, ["ticker", "run_date"]))
    index_returns = pivot_indices(
        build_index_bars(run_quotes, by=["run_date"]), run_week_keys, "return_pct"
    )
    return (
        runs.distinct()
        .join(
            aggregate_returns(valued_holdings, [*REQUEST_KEY, "week_start"]),
            REQUEST_KEY,
        )
        .join(broadcast_calendar(index_returns), run_week_keys, "left")
        .select(
            "run_id",
            "week_start",
            "portfolio_id",
            format_period(*report_window("run_date")).alias("period"),
            "return_pct",
            *(col(index).alias(f"{index}_pct") for index in INDICES),
        )
    )


def render_requested_reports(
    jobs: DataFrame, holdings: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Render a report for each `run_queue` job and each week of its window in which a holding has a bar.

    `holdings` are lots merged by asset type. Only requested portfolios are shuffled, and bars are built once per run
    date, for their symbols only. The heading shows the report window clipped to the week, Monday to Sunday.
    """
    delivery_cols = ["run_id", "sender", "recipient"]
    extra_keys = ["run_date"]
    job_lookup = Market(jobs.select(*REQUEST_KEY, *delivery_cols), "portfolio_id")
    requested_holdings = job_lookup.join(holdings, ["portfolio_id"])

    start, end = report_window("run_date")
    date_bounds = (
        lit(bound).cast("date")
        for bound in job_lookup.rows.agg(F.min(start), F.max(end)).first()
    )
    quotes = quotes.filter(col("trade_date").between(*date_bounds))
    bars = weekly_bars(
        _expand_quotes_by_run_date(
            scan_held_quotes(quotes, requested_holdings), job_lookup.rows
        ),
        extra_keys,
    )
    priced_holdings = PricedHoldings.of(
        requested_holdings,
        build_weekly_market(bars, "dividends", *extra_keys),
        ["ticker", *extra_keys],
    )
    lines = build_report_lines(
        priced_holdings,
        build_index_bars(
            _expand_quotes_by_run_date(quotes, job_lookup.rows), extra_keys
        ),
        delivery_cols,
        extra_keys,
    )
    heading = format_period(
        greatest("week_start", start), least(sunday_of("week_start"), end)
    )
    return render_report(lines, heading, [*extra_keys, *delivery_cols])


def _expand_quotes_by_run_date(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Explode each quote into one row per requested `run_date` whose window contains its trade date."""
    run_dates = broadcast_calendar(runs.select("run_date").distinct())
    return quotes.withColumn(
        "run_date", explode(run_dates_covering("trade_date"))
    ).join(run_dates, "run_date", "semi")
