"""Consolidate weekly bars from daily quotes and potentially conflicting archived downloads into one history."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, weekday, when

from lotwise.functions.numbers import TOLERANCE
from lotwise.operators.bars import BAR_KEY, add_weekly_return
from lotwise.operators.skew import join_lookup

SOURCE_QUOTES = "quotes"
SOURCE_PANEL = "panel"

VALUE_COLUMNS = ["open", "close", "dividends"]


def bar_candidates(panel_bars: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return downloaded bars that start on a Monday and have no missing values, with their `fetched_at` timestamp."""
    complete_bars = panel_bars.filter(weekday("week_start") == 0).dropna(
        subset=VALUE_COLUMNS
    )
    with_fetched_at = complete_bars.join(
        downloads.select("download_id", "fetched_at"), "download_id"
    )
    return with_fetched_at.select(*BAR_KEY, "download_id", "fetched_at", *VALUE_COLUMNS)


def consolidate_bars(candidates: DataFrame, quoted_bars: DataFrame) -> DataFrame:
    """Select one bar per symbol and week, counting its `downloads` and those that disagree with it (`conflicts`).

    Bars from daily quotes take precedence. Downloads are ranked by positive prices first, then latest fetch time,
    then highest id. All values come from the selected bar. Identical downloads are combined before the first shuffle,
    so shuffle size depends on a symbol's distinct versions rather than on how many portfolios fetch it.
    """
    latest_download = F.max(struct("fetched_at", "download_id")).alias("latest")
    download_versions = candidates.groupBy(*BAR_KEY, *VALUE_COLUMNS).agg(
        count("*").alias("downloads"), latest_download
    )
    quote_versions = quoted_bars.select(
        *BAR_KEY, *VALUE_COLUMNS, lit(0).alias("downloads")
    )
    versions = download_versions.unionByName(quote_versions, allowMissingColumns=True)

    is_quoted = col("latest").isNull()
    has_positive_prices = (col("open") > 0) & (col("close") > 0)
    precedence = struct(
        is_quoted.alias("is_quoted"),
        has_positive_prices.alias("is_plausible"),
        "latest",
        *VALUE_COLUMNS,
    )
    selected_bars = versions.groupBy(BAR_KEY).agg(F.max(precedence).alias("winner"))

    is_conflict = reduce(
        operator.or_,
        (
            F.abs(col(name) - col(f"winner.{name}")) > TOLERANCE
            for name in VALUE_COLUMNS
        ),
    )
    conflict_count = F.sum(when(is_conflict, col("downloads")).otherwise(0))
    bars_with_counts = (
        join_lookup(versions, selected_bars, BAR_KEY)
        .groupBy(*BAR_KEY, "winner")
        .agg(F.sum("downloads").alias("downloads"), conflict_count.alias("conflicts"))
        .select(*BAR_KEY, "winner.*", "downloads", "conflicts")
    )
    source = when(col("is_quoted"), SOURCE_QUOTES).otherwise(SOURCE_PANEL)
    return add_weekly_return(bars_with_counts).select(
        *BAR_KEY,
        source.alias("source"),
        "latest.download_id",
        *VALUE_COLUMNS,
        "return_pct",
        "downloads",
        "conflicts",
    )
