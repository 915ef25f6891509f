"""Detect anomalous portfolio exports, such as another person's file or a file with missing sheets.

Each export is scored on signals that compare it with the portfolio's earlier exports. A baseline for each signal
is learned from all portfolios and then adjusted to each portfolio's history, so that a frequent trader is allowed
more change than a buy-and-hold investor.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    least,
    lit,
    ln,
    log10,
    min_by,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from lotwise.functions.numbers import or_zero
from lotwise.operators.exports import (
    EXPORT_KEY,
    build_export_calendar,
    extract_typed_lots,
)
from lotwise.operators.holdings import merge_lots
from lotwise.operators.prices import latest_prices
from lotwise.workspace import materialize

# An export is flagged when any signal reaches this multiple of its baseline.
ANOMALY_THRESHOLD = 2.5

# A signal's global baseline is this quantile across all portfolios, which makes it robust to anomalous exports.
BASELINE_QUANTILE = 0.95

# Lower bound on the baseline. Without it, any change in a normally stable signal would be flagged.
MIN_BASELINE = 0.1

# These signals are negative log10 probabilities and need no learned baseline. Fixed baselines ensure that a fault
# affecting 10% of exports at once is still flagged.
BASELINE_IMPROBABILITY = {"lost_sheets": 0.28, "lost_rows": 0.62}

# The global baseline has the same weight as this many of the portfolio's own exports.
PRIOR_EXPORTS = 6

# Pseudo-count added to the denominator of row shares, because shares from very few rows are unreliable.
PRIOR_ROWS = 1

# Share of unreadable rows tolerated in a first export, since totals and bonds have no ticker.
FIRST_UNREADABLE = 0.5


def score_export_anomalies(
    sheet_rows: DataFrame, quotes: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each export's anomaly `score`, `suspect` flag and `reasons`, with the highest-scoring reason first."""
    signals = materialize(compute_export_signals(sheet_rows, quotes))
    fixed_baselines = (
        when(col("signal") == signal, baseline)
        for signal, baseline in BASELINE_IMPROBABILITY.items()
    )
    global_baseline = coalesce(
        *fixed_baselines,
        greatest(percentile_approx("size", BASELINE_QUANTILE), lit(MIN_BASELINE)),
    )
    signal_baselines = broadcast(
        signals.groupBy("signal").agg(global_baseline.alias("common"))
    )

    history_window = Window.partitionBy("portfolio_id", "signal").orderBy("export_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    # Earlier exports can raise the baseline. Cap their ratio at the threshold so that anomalies do not inflate it.
    excess = least(greatest(col("size") / col("common"), lit(1.0)), lit(threshold)) - 1
    portfolio_adjustment = or_zero(F.sum(excess).over(history_window)) / (
        PRIOR_EXPORTS + count("*").over(history_window)
    )
    baseline = col("common") * (1 + portfolio_adjustment)
    flagged_signals = collect_list(
        when(col("score") >= threshold, struct("score", "signal"))
    )
    return (
        signals.join(signal_baselines, "signal")
        .withColumn("score", col("size") / baseline)
        .groupBy(EXPORT_KEY)
        .agg(
            F.max("score").alias("score"),
            sort_array(flagged_signals, asc=False)["signal"].alias("reasons"),
        )
        .select(
            *EXPORT_KEY,
            "score",
            (col("score") >= threshold).alias("suspect"),
            "reasons",
        )
    )


def compute_export_signals(sheet_rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per export and `signal`, with a `size` of 0 if the export matches the earlier ones.

    `new_tickers` and `new_accounts` are the shares of rows with a value not seen before in the portfolio.
    `lost_sheets` and `lost_rows` measure how unlikely the missing sheets and the drop in row count are at the global
    sale rate. A sheet with only one holding does not count, since a single sale removes it.
    `row_count` and `value` are absolute log10 changes. Both exports are valued at the same prices to exclude market
    moves. `unreadable_rows` is the increase in the share of rows without a ticker or quantity, and is the only
    signal computed for a first export.
    """
    lots = materialize(extract_typed_lots(sheet_rows, "account_no", "status"))
    calendar = build_export_calendar(lots)
    unreadable_count = count_if(col("status") != "ok").alias("unreadable")
    exports = lots.groupBy(EXPORT_KEY).agg(count("*").alias("rows"), unreadable_count)
    valuations = (
        merge_lots(lots, "export_date")
        .join(latest_prices(quotes), "ticker")
        .groupBy(EXPORT_KEY)
        .agg(F.sum(F.abs("quantity") * col("price")).alias("worth"))
    )
    sheet_diffs = materialize(_compare_with_previous_sheets(lots, calendar))
    sale_rate = _estimate_sale_rate(sheet_diffs)
    missing_sheet_stats = (
        sheet_diffs.filter("is_missing AND gone > 0")
        .groupBy(EXPORT_KEY)
        .agg(F.sum(col("gone") - 1).alias("lost"))
    )
    for metrics in (
        valuations,
        _count_first_seen(lots, "ticker"),
        _count_first_seen(lots, "account_no"),
        missing_sheet_stats,
    ):
        exports = exports.join(metrics, EXPORT_KEY, "left")

    def get_previous(column: str) -> Column:
        return lag(column).over(
            Window.partitionBy("portfolio_id").orderBy("export_date")
        )

    def abs_log_change(column: str) -> Column:
        return F.abs(log10((col(column) + 1) / (get_previous(column) + 1)))

    row_count = col("rows") + PRIOR_ROWS
    previous_row_count = get_previous("rows") + PRIOR_ROWS
    # Chernoff bound on the probability that normal sales remove this many rows.
    expected_sales = sale_rate * previous_row_count
    row_drop = greatest(previous_row_count - row_count, expected_sales)
    change_signals = {
        "new_tickers": col("new_ticker") / row_count,
        "new_accounts": col("new_account_no") / row_count,
        "lost_sheets": col("lost") * -math.log10(sale_rate),
        "lost_rows": (
            row_drop * ln(row_drop / expected_sales) - row_drop + expected_sales
        )
        / math.log(10),
        "row_count": abs_log_change("rows"),
        "value": abs_log_change("worth"),
    }
    previous_unreadable_share = coalesce(
        get_previous("unreadable") / previous_row_count, lit(FIRST_UNREADABLE)
    )
    wide_signals = exports.fillna(0).select(
        *EXPORT_KEY,
        greatest(
            col("unreadable") / row_count - previous_unreadable_share, lit(0.0)
        ).alias("unreadable_rows"),
        *(
            when(get_previous("rows").isNotNull(), size).alias(signal)
            for signal, size in change_signals.items()
        ),
    )
    return wide_signals.unpivot(EXPORT_KEY, None, "signal", "size").dropna()


def _count_first_seen(lots: DataFrame, column: str) -> DataFrame:
    """Count the rows per export whose `column` value appears in no earlier export of the portfolio."""
    return (
        lots.dropna(subset=column)
        .groupBy(*EXPORT_KEY, column)
        .count()
        .groupBy("portfolio_id", column)
        .agg(
            F.min("export_date").alias("export_date"),
            min_by("count", "export_date").alias("count"),
        )
        .groupBy(EXPORT_KEY)
        .agg(F.sum("count").alias(f"new_{column}"))
    )


def _estimate_sale_rate(sheet_diffs: DataFrame) -> float:
    """Estimate the share of holdings sold between consecutive exports.

    Exports that lost more than half of their holdings may be faulty and are excluded.
    """
    num_removed, num_holdings = (
        or_zero(F.sum(column)) for column in ("gone", "holdings")
    )
    exports = sheet_diffs.groupBy(EXPORT_KEY).agg(
        num_removed.alias("gone"), num_holdings.alias("holdings")
    )
    return (
        exports.filter(2 * col("gone") <= col("holdings"))
        .agg((num_removed + 1) / (num_holdings + 2))
        .first()[0]
    )


def _compare_with_previous_sheets(lots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each export with the previous one, returning `holdings`, `gone` and `is_missing` per previous sheet.

    `gone` counts removed holdings, excluding tickers that moved to another sheet. Bonds have no ticker, so they
    count as removed only when their sheet is missing.
    """
    sheet_key = [*EXPORT_KEY, "asset_type"]
    holding_id = coalesce(
        "ticker", when(col("quantity").isNotNull(), col("row_no").cast("string"))
    )
    expected = (
        lots.select(*sheet_key, "ticker", holding_id.alias("holding"))
        .dropna(subset="holding")
        .distinct()
        .join(calendar.dropna(subset="next_date"), EXPORT_KEY)
        .withColumn("export_date", col("next_date"))
    )
    for column in ("ticker", "asset_type"):
        present = lots.select(
            *EXPORT_KEY, column, lit(True).alias(f"has_{column}")
        ).distinct()
        expected = expected.join(present, [*EXPORT_KEY, column], "left")
    is_sheet_missing = isnull("has_asset_type")
    is_removed = when(isnull("ticker"), is_sheet_missing).otherwise(
        isnull("has_ticker")
    )
    return expected.groupBy(*sheet_key, is_sheet_missing.alias("is_missing")).agg(
        count("*").alias("holdings"), count_if(is_removed).alias("gone")
    )
