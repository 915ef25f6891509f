"""Deduplicate the provider's update messages and compute the resulting changes to quotes, bars and returns."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from lotwise.functions.dates import is_weekday, monday_of
from lotwise.functions.numbers import TOLERANCE, finite, or_zero, percent_change, ratio
from lotwise.operators.bars import (
    BAR_KEY,
    BAR_MEASURES,
    map_symbols_to_tickers,
    null_non_finite,
    weekly_bars,
)
from lotwise.operators.calendar import collect_distinct_weeks
from lotwise.operators.market import Market
from lotwise.operators.prices import symbol_date_window, has_valid_measure
from lotwise.operators.skew import join_lookup
from lotwise.operators.valuation import REPORT_KEY
from lotwise.workspace import materialize

QUOTE_KEY = ["symbol", "trade_date"]

# Ordering columns that determine the latest message for a quote.
VERSION_COLUMNS = ["received_at", "message_id"]

# Half a unit in the last decimal place shown in a report.
RESTATEMENT_THRESHOLD_PCT = 0.005

# The version of the quotes a bar belongs to: before the messages are merged, after, or both.
OLD, NEW, BOTH = range(3)


def has_quote_key() -> Column:
    """Check that a message has a non-null symbol and trade date."""
    return col("symbol").isNotNull() & col("trade_date").isNotNull()


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each quote, using partial aggregation before the shuffle."""
    payload = struct(
        *(column for column in messages.columns if column not in QUOTE_KEY)
    )
    return (
        messages.filter(has_quote_key())
        .groupBy(QUOTE_KEY)
        .agg(max_by(payload, struct(*VERSION_COLUMNS)).alias("winner"))
        .select(*QUOTE_KEY, "winner.*")
    )


def get_quote_updates(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each quote's latest message and its upsert `action`, unless `history` has the same or a newer version.

    `history` has one row per quote, with the version of its source message, if any. The action is
    `inserted`, `updated`, or `kept` if the message matches the stored values.
    """
    measures = struct(
        *(
            column
            for column in messages.columns
            if column not in QUOTE_KEY + VERSION_COLUMNS
        )
    )
    stored = history.select(
        *QUOTE_KEY,
        measures.alias("stored"),
        struct(*VERSION_COLUMNS).alias("stored_version"),
    )
    is_new = col("stored").isNull()
    action = (
        when(is_new, "inserted")
        .when(measures == col("stored"), "kept")
        .otherwise("updated")
    )
    return (
        null_non_finite(get_latest_messages(messages))
        .join(stored, QUOTE_KEY, "left")
        .filter(is_new | (struct(*VERSION_COLUMNS) > col("stored_version")))
        .select(*messages.columns, action.alias("action"))
    )


def get_affected_bar_keys(messages: DataFrame) -> DataFrame:
    """Return the distinct `symbol, week_start` keys of the bars that the messages can change."""
    return (
        messages.filter(has_quote_key() & is_weekday("trade_date"))
        .select("symbol", monday_of("trade_date").alias("week_start"))
        .distinct()
    )


def filter_quotes_by_bar_keys(quotes: DataFrame, bar_keys: DataFrame) -> DataFrame:
    """Filter quotes to the symbols and weeks in `bar_keys`."""
    quotes_with_week = quotes.withColumn("week_start", monday_of("trade_date"))
    return join_lookup(quotes_with_week, bar_keys, BAR_KEY, "left_semi").drop(
        "week_start"
    )


def upsert_quotes(quotes: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Upsert the latest messages into `quotes` by symbol and trade date."""
    return quotes.join(latest_messages, QUOTE_KEY, "left_anti").unionByName(
        latest_messages, allowMissingColumns=True
    )


def rebuild_affected_bars(quotes: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Rebuild the bars affected by the latest messages from the upserted quotes."""
    return weekly_bars(
        upsert_quotes(
            filter_quotes_by_bar_keys(quotes, get_affected_bar_keys(latest_messages)),
            latest_messages,
        )
    )


def diff_bars(old_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the bars that were `inserted`, `updated` or `deleted`, with their new measures."""
    compare_cols = ["open", "close", "dividends"]
    old_values = old_bars.select(*BAR_KEY, struct(*compare_cols).alias("old"))
    has_changed = reduce(
        operator.or_,
        (F.abs(col(name) - col(f"old.{name}")) > TOLERANCE for name in compare_cols),
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("open").isNull(), "deleted")
        .when(has_changed, "updated")
    )
    return (
        new_bars.join(old_values, BAR_KEY, "full")
        .select(*BAR_KEY, action.alias("action"), *BAR_MEASURES)
        .filter(col("action").isNotNull())
    )


def restate_portfolio_returns(
    positions: DataFrame, quotes: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return old and new portfolio returns where merging the messages changes them by more than the threshold.

    Holdings are joined once, and only to weeks with a message. Unchanged bars are shared by both versions.
    """
    latest_messages = materialize(get_latest_messages(messages))
    affected_keys = get_affected_bar_keys(latest_messages)
    quotes = quotes.filter(
        monday_of("trade_date").isin(collect_distinct_weeks(affected_keys))
    )
    measures = struct("return_pct", "close")
    versions = (
        weekly_bars(quotes)
        .select(*BAR_KEY, measures.alias("old"))
        .join(affected_keys.withColumn("is_touched", lit(True)), BAR_KEY, "left")
        .join(
            rebuild_affected_bars(quotes, latest_messages).select(
                *BAR_KEY, measures.alias("new")
            ),
            BAR_KEY,
            "full",
        )
        .withColumn(
            "new", coalesce("new", when(col("is_touched").isNull(), col("old")))
        )
    )
    has_changed = ~col("old").eqNullSafe(col("new"))
    stacked_versions = stack(
        lit(2),
        "old",
        when(has_changed, OLD).otherwise(BOTH),
        when(has_changed, col("new")),
        lit(NEW),
    )
    bars = versions.select(*BAR_KEY, stacked_versions.alias("bar", "version")).filter(
        col("bar").isNotNull()
    )
    market = Market(
        map_symbols_to_tickers(bars).select(
            "ticker", "week_start", col("version").cast("byte"), "bar.*"
        )
    )
    return_aggs = _return_for_version(OLD).alias("old_pct"), _return_for_version(
        NEW
    ).alias("new_pct")
    returns = market.per_portfolio(
        positions, lambda holdings: holdings.groupBy(REPORT_KEY).agg(*return_aggs)
    )
    return returns.filter(
        F.abs(col("new_pct") - col("old_pct")) > RESTATEMENT_THRESHOLD_PCT
    )


def get_latest_closes(latest_messages: DataFrame) -> DataFrame:
    """Return each symbol's latest valid close in `latest_messages` and its change from the previous one."""
    return (
        latest_messages.filter(has_valid_measure("close"))
        .withColumns(
            {
                "previous_close": lag("close").over(symbol_date_window()),
                "previous_date": lag("trade_date").over(symbol_date_window()),
                "next_date": lead("trade_date").over(symbol_date_window()),
            }
        )
        .filter(col("next_date").isNull())
        .select(*QUOTE_KEY, "close", "message_id", "previous_date", "previous_close")
        .withColumn("change_pct", percent_change("previous_close", "close"))
    )


def _return_for_version(version: int) -> Column:
    """Aggregate the portfolio return for one version of the bars; null if no holding has a bar in that version."""
    close = when(col("version").isin(version, BOTH), col("close"))
    market_value = finite(col("quantity") * close)
    weighted_return = finite(col("return_pct") * market_value)
    return when(
        count(close) > 0, or_zero(ratio(F.sum(weighted_return), F.sum(market_value)))
    )
