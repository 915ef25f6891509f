"""Pre-run checks for symbols to download, unpriced holdings and undeliverable reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    when,
)

from lotwise.functions.numbers import or_zero
from lotwise.functions.text import (
    INDICES,
    is_deliverable,
    is_non_empty,
    tidy_ticker,
    to_symbol,
    to_ticker,
)
from lotwise.operators.bars import (
    adjust_prices,
    map_symbols_to_tickers,
    resample_weekly,
)
from lotwise.operators.holdings import filter_lots_with_ticker, merge_lots
from lotwise.operators.skew import join_lookup

# The exchange lists odd lots under the ticker with an F after its final digit.
ODD_LOT_SUFFIX_PATTERN = r"(?<=[0-9])F\z"


def held_symbols(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build one download list for all portfolios: held symbols and indices, each with its last quote date."""
    portfolio_symbols = (
        merge_lots(positions)
        .groupBy(to_symbol("ticker").alias("symbol"))
        .agg(F.sum("lots").alias("lots"), count("*").alias("portfolios"))
        .withColumn("with_dividends", lit(True))
    )
    index_symbols = explode(lit(list(INDICES.values())))
    indices = positions.sparkSession.range(1, numPartitions=1).select(
        index_symbols, lit(0), lit(0), lit(False)
    )
    last_quote_dates = quotes.groupBy("symbol").agg(
        F.max("trade_date").alias("last_quoted")
    )
    return portfolio_symbols.union(indices).join(last_quote_dates, "symbol", "left")


def unpriced_holdings(
    positions: DataFrame,
    week_quotes: DataFrame,
    all_quotes: DataFrame,
    ticker_changes: DataFrame,
) -> DataFrame:
    """Return holdings with no complete bar in `week_quotes`, with a `reason` computed once per ticker."""
    match_flag = lit(True)
    traded_tickers = (
        map_symbols_to_tickers(adjust_prices(resample_weekly(week_quotes)))
        .groupBy("ticker")
        .agg((count("open") > 0).alias("has_bar"))
    )
    quoted_tickers = map_symbols_to_tickers(all_quotes.select("symbol").distinct())
    retired_tickers = ticker_changes.select(
        col("old_ticker").alias("ticker")
    ).distinct()
    reason = (
        when(~col("has_bar"), "incomplete_bar")
        .when(col("is_quoted"), "not_traded")
        .when(col("is_retired"), "retired")
        .when(col("is_misspelt"), "misspelt")
        .otherwise("unknown")
    )
    ticker_reasons = (
        filter_lots_with_ticker(positions)
        .select("ticker")
        .distinct()
        .join(traded_tickers, "ticker", "left")
        .filter(~col("has_bar").eqNullSafe(True))
        .join(quoted_tickers.withColumn("is_quoted", match_flag), "ticker", "left")
        .join(retired_tickers.withColumn("is_retired", match_flag), "ticker", "left")
        .withColumn("tidied", tidy_ticker("ticker"))
        .join(
            quoted_tickers.select(
                col("ticker").alias("tidied"), match_flag.alias("is_misspelt")
            ),
            "tidied",
            "left",
        )
        .select("ticker", reason.alias("reason"))
    )
    return join_lookup(merge_lots(positions), ticker_reasons, "ticker").select(
        "portfolio_id", "ticker", "lots", "reason"
    )


def suggest_ticker_repairs(
    positions: DataFrame, quotes: DataFrame, resolved_changes: DataFrame
) -> DataFrame:
    """Suggest a quoted replacement for each held ticker with no quotes, with the number of lots affected.

    Three repairs are applied cumulatively, in order: `spelling` (whitespace, case, provider suffix), `odd_lot` and
    `renamed`. The first that matches a quoted ticker is returned. These are only suggestions: reports still match
    tickers exactly, so the holdings themselves must be corrected.
    """
    quoted_tickers = map_symbols_to_tickers(quotes.select("symbol").distinct())
    ticker_renames = resolved_changes.select(
        col("old_ticker").alias("odd_lot"), col("final_ticker").alias("renamed")
    )
    repairs = ["spelling", "odd_lot", "renamed"]
    candidates = (
        merge_lots(positions)
        .groupBy("ticker")
        .agg(F.sum("lots").alias("lots"), count("*").alias("portfolios"))
        .join(quoted_tickers, "ticker", "left_anti")
        .withColumn("spelling", to_ticker(tidy_ticker("ticker")))
        .withColumn("odd_lot", regexp_replace("spelling", ODD_LOT_SUFFIX_PATTERN, ""))
        .join(ticker_renames, "odd_lot", "left")
        .select(
            "ticker",
            "lots",
            "portfolios",
            posexplode(array(repairs)).alias("attempt", "quoted_ticker"),
        )
    )
    return (
        join_lookup(candidates, quoted_tickers.toDF("quoted_ticker"), "quoted_ticker")
        .groupBy("ticker", "lots", "portfolios")
        .agg(
            min_by("quoted_ticker", "attempt").alias("quoted_ticker"),
            get(lit(repairs), F.min("attempt")).alias("repair"),
        )
        .select("ticker", "quoted_ticker", "repair", "lots", "portfolios")
    )


def find_undeliverable_portfolios(
    positions: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Return portfolios from either table whose report cannot be delivered, with the first failed check."""
    holding_counts = positions.groupBy("portfolio_id").agg(
        count("*").alias("lots"), count("ticker").alias("tickers")
    )
    problem = (
        when(or_zero("tickers") == 0, "no_holdings")
        .when(~is_non_empty("recipient"), "no_recipient")
        .when(~is_deliverable("recipient"), "bad_address")
    )
    return (
        holding_counts.join(recipients, "portfolio_id", "full")
        .select(
            "portfolio_id",
            problem.alias("problem"),
            "recipient",
            or_zero("lots").alias("lots"),
        )
        .filter(col("problem").isNotNull())
    )
