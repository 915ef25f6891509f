"""Resample daily quotes into weekly bars: adjusted open and close, total dividends and return per symbol."""

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, try_divide, when

from lotwise.functions.dates import WEEKDAYS, is_weekday, report_window, monday_of
from lotwise.functions.numbers import finite, or_zero, percent_change
from lotwise.functions.text import INDICES, MARKET_SUFFIX, to_symbol, to_ticker
from lotwise.operators.skew import join_lookup

BAR_KEY = ["symbol", "week_start"]
BAR_MEASURES = ["open", "close", "dividends", "return_pct"]


def filter_quotes_to_window(quotes: DataFrame, run_date: date) -> DataFrame:
    """Filter quotes to the reporting window for `run_date`. The predicate is pushed down to the scan."""
    return quotes.filter(col("trade_date").between(*report_window(lit(run_date))))


def scan_quotes(
    quotes: DataFrame,
    symbols: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return quotes for `symbols` in an inclusive date range, replacing NaN and infinity with null."""
    distinct_symbols = symbols.select("symbol").distinct()
    return null_non_finite(
        join_lookup(
            filter_quotes_by_date(quotes, start, end),
            distinct_symbols,
            "symbol",
            "left_semi",
        )
    )


def scan_held_quotes(quotes: DataFrame, lots: DataFrame) -> DataFrame:
    """Run `scan_quotes` for the symbols of the tickers in `lots`."""
    return scan_quotes(quotes, lots.select(to_symbol("ticker").alias("symbol")))


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all double columns."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def scan_benchmark_quotes(
    quotes: DataFrame,
    start: date | None = None,
    end: date | None = None,
    symbols: Iterable[str] = INDICES.values(),
) -> DataFrame:
    """Return benchmark index quotes in an inclusive date range. Either bound may be None."""
    return filter_quotes_by_date(quotes, start, end).filter(
        col("symbol").isin(*symbols)
    )


def resample_weekly(
    quotes: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate weekday quotes into unadjusted bars: first open, last `close` and `adj_close`, and total dividends.

    Rows with the same symbol and date must be exact duplicates. Dividends are aggregated separately per weekday, so
    duplicates count once without a deduplication shuffle. `by` adds grouping columns and `also` adds aggregates.
    """
    weekday_quotes = quotes.filter(is_weekday("trade_date")).withColumns(
        {
            "week_start": monday_of("trade_date"),
            "weekday": F.weekday("trade_date"),
            "dividends": finite("dividends"),
        }
    )
    weekday = col("weekday")
    dividends = col("dividends")
    daily_dividends = [
        or_zero(F.max(when(weekday == day, dividends))) for day in range(WEEKDAYS)
    ]
    return weekday_quotes.groupBy(*BAR_KEY, *by).agg(
        finite(min_by("open", "trade_date")).alias("open"),
        finite(max_by("close", "trade_date")).alias("close"),
        finite(max_by("adj_close", "trade_date")).alias("adj_close"),
        reduce(operator.add, daily_dividends).alias("dividends"),
        expr("bit_count(bit_or(shiftleft(1, weekday)))").alias("days"),
        *also,
    )


def sum_weekly_dividends(quotes: DataFrame) -> DataFrame:
    """Return total dividends per unit for each symbol and week, or 0 if none were paid."""
    return resample_weekly(quotes).select(*BAR_KEY, "dividends")


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Scale open and close to the adjusted close. Dividing first keeps a flat week's return exactly 0."""
    adjusted_open = finite(try_divide("open", "close") * col("adj_close"))
    return bars.withColumns({"open": adjusted_open, "close": col("adj_close")}).drop(
        "adj_close"
    )


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null open or close. Missing data for one symbol does not affect other symbols."""
    return bars.filter(col("open").isNotNull() & col("close").isNotNull())


def add_weekly_return(bars: DataFrame) -> DataFrame:
    """Add the open-to-close return as `return_pct`, ignoring dividends and the previous week."""
    return bars.withColumn("return_pct", percent_change("open", "close"))


def weekly_bars(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build complete, adjusted bars with columns `symbol, week_start, open, close, dividends, days, return_pct`."""
    return add_weekly_return(
        drop_incomplete_bars(adjust_prices(resample_weekly(quotes, by)))
    )


def build_index_bars(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build weekly bars for the benchmark indices. With two rows per week, the result is safe to broadcast."""
    return weekly_bars(scan_benchmark_quotes(quotes), by)


def pivot_indices(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Pivot each index's `measure` into the `bvsp` and `dji` columns, with one row per date in `by`."""
    index_columns = (
        F.max(when(col("symbol") == symbol, col(measure))).alias(name)
        for name, symbol in INDICES.items()
    )
    return df.groupBy(*by).agg(*index_columns)


def map_symbols_to_tickers(df: DataFrame) -> DataFrame:
    """Filter to exchange-listed symbols and replace `symbol` with `ticker`, the join key for holdings."""
    listed = df.filter(col("symbol").endswith(MARKET_SUFFIX))
    return listed.withColumn("ticker", to_ticker("symbol")).drop("symbol")


def get_quoted_weeks(quotes: DataFrame) -> DataFrame:
    """Return the distinct weeks with a weekday quote, i.e. the weeks covered by a run over these quotes."""
    return (
        quotes.filter(is_weekday("trade_date"))
        .select(monday_of("trade_date").alias("week_start"))
        .distinct()
    )


def filter_quotes_by_date(
    quotes: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter quotes to an inclusive date range with optional bounds. The predicate is pushed down to the scan."""
    if start:
        quotes = quotes.filter(col("trade_date") >= start)
    return quotes.filter(col("trade_date") <= end) if end else quotes
