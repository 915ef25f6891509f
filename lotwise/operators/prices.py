"""Daily prices and returns. Quotes are deduplicated first, so a symbol's window has at most one row per day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    least,
    max_by,
    min_by,
    sequence,
    unix_date,
)

from lotwise.functions.dates import is_weekday
from lotwise.functions.numbers import finite, is_positive
from lotwise.functions.text import LOCAL_INDEX
from lotwise.operators.bars import map_symbols_to_tickers
from lotwise.operators.calendar import broadcast_calendar


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def has_valid_measure(measure_col: str) -> Column:
    """Check that a quote falls on a weekday and has a finite, positive `measure_col`."""
    return is_weekday("trade_date") & is_positive(measure_col)


def priced_days(quotes: DataFrame, price_col: str, *extra_cols: str) -> DataFrame:
    """Return the distinct weekday quotes with a valid `price_col`."""
    return (
        quotes.filter(has_valid_measure(price_col))
        .select("symbol", "trade_date", price_col, *extra_cols)
        .distinct()
    )


def payments(quotes: DataFrame) -> DataFrame:
    """Return the distinct weekday quotes that pay a dividend, regardless of their prices."""
    return priced_days(quotes, "dividends")


def latest_prices(quotes: DataFrame, price_col: str = "close") -> DataFrame:
    """Return each ticker's latest valid `price_col` as `price`, regardless of its age."""
    latest_price = max_by(price_col, "trade_date").alias("price")
    return map_symbols_to_tickers(
        quotes.filter(has_valid_measure(price_col)).groupBy("symbol").agg(latest_price)
    )


def get_first_and_last_prices(quotes: DataFrame) -> DataFrame:
    """Return each ticker's earliest and latest valid close as `first_price` and `last_price`."""
    price_aggs = min_by("close", "trade_date").alias("first_price"), max_by(
        "close", "trade_date"
    ).alias("last_price")
    return map_symbols_to_tickers(
        quotes.filter(has_valid_measure("close")).groupBy("symbol").agg(*price_aggs)
    )


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Return valid adjusted closes with `daily_return`, the fractional change from the previous one (null for the first)."""
    prices = priced_days(quotes, "adj_close").withColumn(
        "previous", lag("adj_close").over(symbol_date_window())
    )
    return prices.withColumn(
        "daily_return", finite(col("adj_close") / col("previous") - 1)
    ).drop("previous")


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Return `symbol, trade_date, daily_return`, excluding null returns such as a symbol's first priced day."""
    return (
        compute_daily_returns(quotes)
        .filter(col("daily_return").isNotNull())
        .drop("adj_close")
    )


def trading_days(quotes: DataFrame) -> DataFrame:
    """Return the trading calendar: the weekdays on which the local index is quoted, about 250 rows per year."""
    return (
        quotes.filter((col("symbol") == LOCAL_INDEX) & is_weekday("trade_date"))
        .select("trade_date")
        .distinct()
    )


def get_prices_as_of(quotes: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Look up each ticker's latest close on or before each date in the single-column `as_of_dates`.

    Returns `ticker, day, price, is_stale`. Each close is forward-filled until the next one, which turns
    the as-of join into an equi-join. Only the distinct dates are broadcast.
    """
    as_of_dates = as_of_dates.toDF("day").distinct()
    closes = priced_days(quotes, "close").withColumn(
        "last_day", as_of_dates.agg(F.max("day")).scalar()
    )
    valid_until = least(
        date_sub(lead("trade_date").over(symbol_date_window()), 1), "last_day"
    )
    forward_filled = (
        closes.filter(col("trade_date") <= col("last_day"))
        .withColumn("valid_until", valid_until)
        .withColumn(
            "day", explode(sequence(unix_date("trade_date"), unix_date("valid_until")))
        )
        .withColumn("day", date_from_unix_date("day"))
        .join(broadcast_calendar(as_of_dates), "day", "left_semi")
    )
    is_stale = col("trade_date") < col("day")
    return map_symbols_to_tickers(forward_filled).select(
        "ticker", "day", col("close").alias("price"), is_stale.alias("is_stale")
    )
