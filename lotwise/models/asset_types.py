"""Classify a ticker's asset type from its trading and dividend history, without using the ticker name."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from lotwise.functions.numbers import finite, is_positive, or_zero, ratio
from lotwise.functions.text import INDICES
from lotwise.operators.bars import (
    map_symbols_to_tickers,
    pivot_indices,
    scan_benchmark_quotes,
)
from lotwise.operators.calendar import broadcast_calendar
from lotwise.operators.prices import daily_returns
from lotwise.operators.ranking import add_global_row_number
from lotwise.workspace import materialize

# Sheet names used as class labels, in tie-breaking order.
LABELS = ["Acoes", "BDR", "ETF", "FII"]

MIN_QUOTED_DAYS = 20
HOLD_OUT_EVERY = 5

# Clip daily returns to this magnitude so that a misplaced decimal point cannot determine a symbol's type.
MAX_MOVE = 0.1


def classify_asset_types(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each ticker's most frequent type as `label` and the type `predicted` by logistic regression.

    Every fifth ticker is `held_out` from training, so those rows can be used to measure accuracy.
    """
    tickers = materialize(
        _get_majority_labels(positions).join(build_trading_features(quotes), "ticker")
    )
    examples = materialize(
        add_global_row_number(tickers, "ticker").withColumn(
            "held_out", col("place") % HOLD_OUT_EVERY == 0
        )
    )
    if examples.isEmpty():
        predictions = examples.withColumn("prediction", col("label"))
    else:
        classifier = LogisticRegression(family="multinomial", regParam=0.01, maxIter=30)
        predictions = classifier.fit(examples.filter("NOT held_out")).transform(
            examples
        )
    return predictions.select(
        "ticker",
        _index_to_label("label").alias("label"),
        "held_out",
        _index_to_label("prediction").alias("predicted"),
    )


def build_trading_features(quotes: DataFrame) -> DataFrame:
    """Return `ticker, features`: dividend frequency and yield, price, volume, volatility and index correlations."""
    close, dividends = (
        when(is_positive(name), col(name)) for name in ("close", "dividends")
    )
    quote_stats = (
        quotes.select("symbol", "trade_date", "close", "volume", "dividends")
        .distinct()
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            (count(dividends) / count("*")).alias("payment_rate"),
            avg(ratio(dividends, close)).alias("payment_size"),
            avg(log(close)).alias("price_level"),
            avg(log1p("volume")).alias("volume_level"),
        )
        .filter(col("days") >= MIN_QUOTED_DAYS)
        .drop("days")
    )
    clipped_return = col("move")
    index_returns = pivot_indices(
        daily_returns(scan_benchmark_quotes(quotes)), ["trade_date"], "daily_return"
    )
    return_stats = (
        daily_returns(quotes)
        .withColumn(
            "move", greatest(least("daily_return", lit(MAX_MOVE)), lit(-MAX_MOVE))
        )
        .join(broadcast_calendar(index_returns), "trade_date", "left")
        .groupBy("symbol")
        .agg(
            avg(F.abs(clipped_return)).alias("mean_move"),
            *(_safe_corr("move", index).alias(index) for index in INDICES),
        )
        .withColumn("home_bias", col("bvsp") - col("dji"))
    )
    ticker_stats = map_symbols_to_tickers(
        quote_stats.join(return_stats, "symbol", "left")
    )
    feature_cols = (
        or_zero(finite(column)) for column in ticker_stats.columns if column != "ticker"
    )
    return ticker_stats.select(
        "ticker", array_to_vector(array(*feature_cols)).alias("features")
    )


def _get_majority_labels(positions: DataFrame) -> DataFrame:
    """Return the most frequent asset type among each ticker's lots, as an index into `LABELS`."""
    votes = array(*(count_if(col("asset_type") == label) for label in LABELS))
    label_counts = (
        positions.filter(col("asset_type").isin(LABELS))
        .groupBy("ticker")
        .agg(votes.alias("votes"))
    )
    return label_counts.select(
        "ticker", (array_position("votes", array_max("votes")) - 1).alias("label")
    )


def _safe_corr(x: str, y: str) -> Column:
    """Compute the correlation like `corr`, but return null instead of raising for a constant series."""
    return ratio(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))


def _index_to_label(index_col: str) -> Column:
    return get(lit(LABELS), col(index_col).cast("int"))
