"""Monthly statements that attribute a portfolio's change in value to trades and market movements.

A portfolio holds the amounts in its latest export, and a change between two exports is treated as a trade on the later
export date. Each amount is joined to one row of market data per month in which it is held, never one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    dayofmonth,
    element_at,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
)

from lotwise.functions.numbers import TOLERANCE, or_zero
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.exports import get_amounts_by_export
from lotwise.operators.market import Market
from lotwise.operators.prices import get_first_and_last_prices, has_valid_measure

TICKER_MONTH = ["ticker", "month_start"]
SUM_COLUMNS = ["purchases", "sales", "closing_value", "dividend_cash"]
MAX_MONTH_DAYS = 31


def monthly_statements(
    lots: DataFrame,
    quotes: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build one statement per portfolio and month.

    Each has `opening_value`, `purchases`, `sales`, `market_gain`, `closing_value` and `dividend_cash`.

    Covers every month with a quote or export, from the portfolio's first export onwards. `start` and `end` limit the
    output to an inclusive range of months without changing any values. A day's price is the forward-filled close,
    falling back to the ticker's first close; tickers without one are ignored. Short positions count as negative.
    Dividends are paid on the amount held the previous day and are excluded from the market gain.
    """
    months = _get_month_range(lots, quotes, start, end)
    amounts = _expand_amounts_by_month(lots, months)
    priced = _build_monthly_market(quotes, months).join(amounts, TICKER_MONTH)
    portfolio_months = (
        lots.groupBy("portfolio_id")
        .agg(_truncate_to_month(F.min("export_date")).alias("first_month"))
        .withColumn("month_start", explode(months))
        .filter(col("month_start") >= col("first_month"))
    )
    month_window = Window.partitionBy("portfolio_id").orderBy("month_start")
    opening, purchases, sales, closing = terms = [
        col(name) for name in ("opening_value", *SUM_COLUMNS[:3])
    ]
    gain = closing - opening - purchases + sales
    is_rounding_error = F.abs(gain) < TOLERANCE * greatest(*map(F.abs, terms))
    return (
        _compute_monthly_contributions(priced)
        .unionByName(portfolio_months, allowMissingColumns=True)
        .groupBy("portfolio_id", "month_start")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in SUM_COLUMNS))
        .withColumn(
            "opening_value", lag("closing_value", default=0.0).over(month_window)
        )
        .withColumn("market_gain", when(is_rounding_error, 0.0).otherwise(gain))
        .filter(col("month_start") >= start.replace(day=1) if start else lit(True))
        .select(
            "portfolio_id",
            "month_start",
            opening,
            purchases,
            sales,
            "market_gain",
            closing,
            "dividend_cash",
        )
    )


def _get_month_range(
    lots: DataFrame, quotes: DataFrame, start: date | None, end: date | None
) -> Column:
    """Return the months to report, plus the preceding one, which provides the opening value."""
    days = lots.select(col("export_date").alias("day")).union(
        quotes.select("trade_date")
    )
    months = sorted(
        month
        for (month,) in days.select(_truncate_to_month("day")).distinct().collect()
        if month <= (end or month)
    )
    start_index = sum(month < start.replace(day=1) for month in months) if start else 0
    return lit(months[max(start_index - 1, 0) :]).cast("array<date>")


def _expand_amounts_by_month(lots: DataFrame, months: Column) -> DataFrame:
    """Explode each exported amount to one row per month until the next export.

    Adds the `change` since the previous export, and `is_gone` to flag tickers missing from the next one.
    """
    export_window = Window.partitionBy("portfolio_id", "ticker").orderBy("export_date")
    previous_quantity = when(
        lag("export_date").over(export_window) == col("previous_date"),
        lag("quantity").over(export_window),
    )
    is_gone = ~lead("export_date").over(export_window).eqNullSafe(col("next_date"))
    active_months = F.filter(
        months,
        lambda month: month.between(
            _truncate_to_month("export_date"), coalesce("next_date", month)
        ),
    )
    return (
        get_amounts_by_export(lots)
        .withColumns(
            {"change": col("quantity") - or_zero(previous_quantity), "is_gone": is_gone}
        )
        .withColumn("month_start", explode(active_months))
    )


def _build_monthly_market(quotes: DataFrame, months: Column) -> Market:
    """Build a market with arrays of daily `prices` and `dividends` for each priced ticker and month."""
    day = dayofmonth("trade_date")

    def collect_by_day(measure: str) -> Column:
        return map_from_entries(
            collect_set(when(has_valid_measure(measure), struct(day, measure)))
        ).alias(measure)

    def forward_fill(prices: Column, day: Column) -> Column:
        return array_append(
            prices, coalesce(try_element_at("close", day), element_at(prices, -1))
        )

    last_close = max_by("close", when(has_valid_measure("close"), day)).alias(
        "last_close"
    )
    quotes_by_month = quotes.groupBy(
        "symbol", _truncate_to_month("trade_date").alias("month_start")
    )
    ticker_months = get_first_and_last_prices(quotes).select(
        "ticker", "first_price", explode(months).alias("month_start")
    )
    prior_months_window = (
        Window.partitionBy("ticker")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = sequence(lit(1), lit(MAX_MONTH_DAYS))
    return Market(
        ticker_months.join(
            map_symbols_to_tickers(
                quotes_by_month.agg(
                    last_close, collect_by_day("close"), collect_by_day("dividends")
                )
            ),
            TICKER_MONTH,
            "full",
        )
        .withColumn(
            "carried",
            coalesce(
                last("last_close", ignorenulls=True).over(prior_months_window),
                "first_price",
            ),
        )
        .filter(col("first_price").isNotNull())
        .select(
            *TICKER_MONTH,
            F.slice(
                aggregate(days, array("carried"), forward_fill), 2, MAX_MONTH_DAYS
            ).alias("prices"),
            transform(
                days, lambda day: or_zero(try_element_at("dividends", day))
            ).alias("dividends"),
        )
    )


def _compute_monthly_contributions(priced: DataFrame) -> DataFrame:
    """Compute each amount's contribution to the monthly totals."""
    quantity = col("quantity")
    month = col("month_start")
    first_day, last_day = (
        when(_truncate_to_month(date_column) == month, dayofmonth(date_column))
        for date_column in ("export_date", "next_date")
    )
    entry_value = col("change") * try_element_at("prices", first_day)
    exit_value = when(col("is_gone"), -quantity * try_element_at("prices", last_day))
    days_held = coalesce(last_day, lit(MAX_MONTH_DAYS)) - or_zero(first_day)
    dividends_paid = F.slice("dividends", or_zero(first_day) + 1, days_held)
    zero = lit(0.0)
    return priced.select(
        "portfolio_id",
        month,
        (greatest(entry_value, zero) + greatest(exit_value, zero)).alias("purchases"),
        (greatest(-entry_value, zero) + greatest(-exit_value, zero)).alias("sales"),
        when(last_day.isNull(), quantity * element_at("prices", -1)).alias(
            "closing_value"
        ),
        (
            quantity
            * aggregate(dividends_paid, zero, lambda total, dividend: total + dividend)
        ).alias("dividend_cash"),
    )


def _truncate_to_month(date_column: Column | str) -> Column:
    return trunc(date_column, "month")
