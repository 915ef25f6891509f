"""Data quality checks for daily quotes: rule violations, gaps, spikes and incorrect dividend adjustments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    median,
    product,
    try_divide,
    when,
)

from lotwise.functions.dates import is_weekday
from lotwise.functions.numbers import finite
from lotwise.functions.text import MARKET_SUFFIX
from lotwise.operators.calendar import build_day_index
from lotwise.operators.prices import (
    symbol_date_window,
    daily_returns,
    priced_days,
    trading_days,
)

DUPLICATE_RULE = "repeated"

SPIKE_MIN_RETURNS = 20
SPIKE_MIN_SPREAD = 1e-9
SPIKE_SCORE_THRESHOLD = 10

ADJUSTMENT_TOLERANCE = 0.001


def check_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate and validate quotes, adding the row count `copies`, the violated `rules` and an `is_clean` flag.

    Duplicates are reported as a violation but do not affect `is_clean`.
    """
    prices = [finite(price_col) for price_col in ("open", "close", "adj_close")]
    traded_prices = prices[:2]
    rules = {
        "missing_price": prices[0].isNull() | prices[1].isNull() | prices[2].isNull(),
        "non_positive_price": least(*prices) <= 0,
        "outside_range": (least(*traded_prices) < finite("low"))
        | (greatest(*traded_prices) > finite("high")),
        "negative_dividend": finite("dividends") < 0,
        "weekend": ~is_weekday("trade_date"),
        DUPLICATE_RULE: col("copies") > 1,
    }
    key_cols = ["symbol", "trade_date"]
    measures = (
        first(column).alias(column)
        for column in quotes.columns
        if column not in key_cols
    )
    return (
        quotes.groupBy(key_cols)
        .agg(*measures, count("*").alias("copies"))
        .withColumn(
            "rules",
            array_compact(
                array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
            ),
        )
        .withColumn("is_clean", array_size(array_remove("rules", DUPLICATE_RULE)) == 0)
    )


def explode_rule_violations(checked_quotes: DataFrame) -> DataFrame:
    """Return one row per checked quote and violated rule."""
    return checked_quotes.select(
        "symbol", "trade_date", explode("rules").alias("rule"), "copies"
    )


def find_quote_gaps(quotes: DataFrame) -> DataFrame:
    """Find ranges of consecutive trading days without a valid close, after each listed symbol's first priced day.

    Gaps are derived from the distance between priced days, which avoids a cross join of symbols and days.
    """
    calendar = build_day_index(trading_days(quotes))
    closes = priced_days(
        quotes.filter(col("symbol").endswith(MARKET_SUFFIX)), "close"
    ).join(calendar, "trade_date")
    next_priced_day = lead("day_no").over(symbol_date_window())
    gaps = closes.select(
        "symbol",
        (col("day_no") + 1).alias("first"),
        (coalesce(next_priced_day, "day_count") - 1).alias("last"),
        next_priced_day.isNull().alias("ongoing"),
    ).filter(col("first") <= col("last"))
    date_lookup = calendar.select("day_no", "trade_date")
    return (
        gaps.join(date_lookup.toDF("first", "gap_start"), "first")
        .join(date_lookup.toDF("last", "gap_end"), "last")
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            (col("last") - col("first") + 1).alias("days"),
            "ongoing",
        )
    )


def detect_price_spikes(
    quotes: DataFrame, threshold: float = SPIKE_SCORE_THRESHOLD
) -> DataFrame:
    """Find daily returns more than `threshold` median absolute deviations from the symbol's median."""
    symbol_window = Window.partitionBy("symbol")
    return (
        daily_returns(quotes)
        .withColumns(
            {
                "returns": count("*").over(symbol_window),
                "distance": col("daily_return")
                - median("daily_return").over(symbol_window),
            }
        )
        .filter(col("returns") >= SPIKE_MIN_RETURNS)
        .withColumn("spread", median(F.abs("distance")).over(symbol_window))
        .filter(col("spread") >= SPIKE_MIN_SPREAD)
        .select(
            "symbol",
            "trade_date",
            "daily_return",
            try_divide("distance", "spread").alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def rebuild_adjusted_close(quotes: DataFrame) -> DataFrame:
    """Adjust each close for all later dividends and flag mismatches with the provider's adjusted close."""
    dividends = col("dividends")
    previous_close = col("previous_close")
    date_desc_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    later_days_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    dividend_factor = when(
        (dividends > 0) & (dividends < previous_close), 1 - dividends / previous_close
    )
    rebuilt_close = col("rebuilt_close")
    is_mismatch = (
        F.abs(finite("adj_close") - rebuilt_close)
        > ADJUSTMENT_TOLERANCE * rebuilt_close
    )
    return (
        priced_days(quotes, "close", "adj_close", "dividends")
        .withColumn("previous_close", lead("close").over(date_desc_window))
        .withColumn(
            "factor",
            coalesce(product(dividend_factor).over(later_days_window), lit(1.0)),
        )
        .withColumn("rebuilt_close", col("close") * col("factor"))
        .select(
            "symbol",
            "trade_date",
            "factor",
            rebuilt_close,
            coalesce(is_mismatch, lit(True)).alias("mismatch"),
        )
    )
