"""Portfolio value, income and returns over periods other than the standard report week."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    signum,
    sort_array,
    stack,
    struct,
    trunc,
    when,
    year,
)

from lotwise.functions.numbers import or_zero
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.exports import get_holdings_by_export
from lotwise.operators.holdings import aggregate_known_holdings
from lotwise.operators.market import TICKER_WEEK, Market
from lotwise.operators.prices import payments, get_prices_as_of, trading_days
from lotwise.operators.valuation import (
    REPORT_KEY,
    position_value,
    aggregate_returns,
    build_weekly_market,
)

# The weekly IRR is searched for within +/- MAX_WEEKLY_RATE, provided the net future values at the two bounds
# have opposite signs and are more than a cent from zero.
MAX_WEEKLY_RATE = 0.2
MIN_BALANCE = 0.01
BISECTION_ITERATIONS = 32


def compute_point_in_time_returns(lots: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute weekly returns from each portfolio's latest export as of the start of the week."""
    market = build_weekly_market(bars)
    effective_holdings = market.in_weeks(
        get_holdings_by_export(lots), col("export_date"), date_sub("next_date", 1)
    )
    valued_holdings = position_value(market.join(effective_holdings, TICKER_WEEK))
    returns = aggregate_returns(valued_holdings, [*REPORT_KEY, "export_date"])
    return returns.select(*REPORT_KEY, "export_date", "total_value", "return_pct")


def compute_daily_portfolio_values(
    positions: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compute each portfolio's value on every trading day, forward-filling missing closes."""
    return (
        Market(get_prices_as_of(quotes, trading_days(quotes)))
        .join_by_portfolio(aggregate_known_holdings(positions))
        .groupBy("portfolio_id", col("day").alias("trade_date"))
        .agg(
            F.sum(col("quantity") * col("price")).alias("total_value"),
            F.sum("lots").alias("priced_lots"),
            F.sum(when(col("is_stale"), col("lots")).otherwise(0)).alias("stale_lots"),
        )
    )


def compute_dividend_income(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each portfolio's monthly dividend income with a calendar year-to-date total."""
    monthly_dividends = (
        payments(quotes)
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(F.sum("dividends").alias("dividends"))
    )
    ytd_window = Window.partitionBy("portfolio_id", year("month_start")).orderBy(
        "month_start"
    )
    return (
        Market(map_symbols_to_tickers(monthly_dividends))
        .join_by_portfolio(aggregate_known_holdings(positions))
        .groupBy("portfolio_id", "month_start")
        .agg(
            F.sum(col("quantity") * col("dividends")).alias("income"),
            count("*").alias("payers"),
        )
        .withColumn("year_to_date", F.sum("income").over(ytd_window))
    )


def compute_money_weighted_returns(
    lots: DataFrame, quotes: DataFrame, end: date
) -> DataFrame:
    """Compute each portfolio's weekly internal rate of return (IRR) to `end` from the cash flows its exports imply.

    Each holding is treated as bought on its export date and sold on the next export date, or valued on `end`.
    Unchanged positions cancel out, leaving the net cash flow for each date.
    """
    lots = lots.filter(col("export_date") <= end)
    end_date = lit(end)
    prices = Market(
        get_prices_as_of(quotes, lots.select(explode(array("export_date", end_date))))
    )
    trades = get_holdings_by_export(lots).select(
        "portfolio_id",
        "ticker",
        stack(
            lit(2),
            *(col("export_date"), col("quantity"), lit(False)),
            *(
                coalesce("next_date", end_date),
                -col("quantity"),
                col("next_date").isNull(),
            ),
        ).alias("day", "units", "is_final"),
    )
    cash, is_final = col("cash"), col("is_final")
    portfolio_cash_flows = (
        prices.join(trades, ["ticker", "day"])
        .groupBy("portfolio_id", "day", "is_final")
        .agg(or_zero(F.sum(col("units") * col("price"))).alias("cash"))
        .withColumn("weeks", datediff(end_date, "day") / 7)
        .groupBy("portfolio_id")
        .agg(
            F.sum(when(~is_final, cash)).alias("paid_in"),
            F.sum(when(is_final, -cash)).alias("final_value"),
            sort_array(collect_list(struct("weeks", "cash"))).alias("flows"),
        )
    )
    return (
        lots.select("portfolio_id")
        .distinct()
        .join(portfolio_cash_flows, "portfolio_id", "left")
        .select(
            "portfolio_id",
            or_zero("paid_in").alias("paid_in"),
            or_zero("final_value").alias("final_value"),
            _solve_irr(col("flows")).alias("weekly_rate"),
        )
    )


def _solve_irr(cash_flows: Column) -> Column:
    """Use bisection to find the rate at which the cash flows, at most one per day, have zero net future value."""

    def net_future_value(rate: Column) -> Column:
        return aggregate(
            cash_flows,
            lit(0.0),
            lambda acc, flow: acc + flow.cash * F.pow(1 + rate, flow.weeks),
        )

    def bisect_step(state: Column, iteration: Column) -> Column:
        direction = -state.slope * signum(net_future_value(state.rate))
        return state.withField(
            "rate", state.rate + direction * MAX_WEEKLY_RATE * F.pow(0.5, iteration)
        )

    lower_bound_value = net_future_value(lit(-MAX_WEEKLY_RATE))
    upper_bound_value = net_future_value(lit(MAX_WEEKLY_RATE))
    initial_state = struct(
        lit(0.0).alias("rate"), signum(upper_bound_value).alias("slope")
    )
    root = aggregate(
        sequence(lit(1), lit(BISECTION_ITERATIONS)), initial_state, bisect_step
    ).rate
    return when(
        (least(lower_bound_value, upper_bound_value) < -MIN_BALANCE)
        & (greatest(lower_bound_value, upper_bound_value) > MIN_BALANCE),
        root,
    )
