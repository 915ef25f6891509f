"""Forecast each symbol's volatility one week ahead.

A single linear model for all symbols regresses weekly volatility on that of the previous week, the previous month
and the full history (Corsi's heterogeneous autoregression, 2009). It is fitted in log space, so misplaced decimal
points do not dominate the fit, and it forecasts typical rather than mean volatility.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    unix_date,
)

from lotwise.functions.dates import friday_of, monday_of
from lotwise.operators.bars import BAR_KEY
from lotwise.operators.prices import daily_returns
from lotwise.workspace import materialize

MIN_RETURNS_PER_WEEK = 3

# Offset, in percent, that avoids log(0) when a price is unchanged for a whole week.
FLOOR_PCT = 0.05
RIDGE = 1e-3


def forecast_volatility(quotes: DataFrame, first_forecast_week: date) -> DataFrame:
    """Return forecast and actual volatility for each week from the given Monday on, training on earlier weeks.

    Volatility is the mean absolute daily return, in percent. If there is no training data, the forecast falls back
    to the symbol's long-run level.
    """
    weekly_features = materialize(_build_weekly_features(quotes))
    training_weeks = weekly_features.filter(
        friday_of("week_start") < first_forecast_week
    )
    forecast_weeks = weekly_features.filter(col("week_start") >= first_forecast_week)
    if training_weeks.isEmpty():
        predictions = forecast_weeks.withColumn("prediction", col("usual_level"))
    else:
        predictions = (
            LinearRegression(labelCol="level", solver="normal", regParam=RIDGE)
            .fit(training_weeks)
            .transform(forecast_weeks)
        )
    forecast = greatest(exp("prediction") - FLOOR_PCT, lit(0.0))
    return predictions.select(
        *BAR_KEY, "previous_pct", "actual_pct", forecast.alias("forecast_pct")
    )


def _build_weekly_features(quotes: DataFrame) -> DataFrame:
    """Compute weekly volatility and strictly lagged features, dropping rows with no value for the previous week."""
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    week_window, month_window, expanding_window = (
        symbol_window.rangeBetween(start, -1)
        for start in (-7, -28, Window.unboundedPreceding)
    )
    return (
        daily_returns(quotes)
        .groupBy("symbol", monday_of("trade_date").alias("week_start"))
        .agg(
            (avg(F.abs("daily_return")) * 100).alias("actual_pct"),
            count("*").alias("returns"),
        )
        .filter(col("returns") >= MIN_RETURNS_PER_WEEK)
        .withColumns(
            {
                "level": log(col("actual_pct") + FLOOR_PCT),
                "day": unix_date("week_start"),
            }
        )
        .withColumns(
            {
                "previous_pct": F.max("actual_pct").over(week_window),
                "weekly_level": avg("level").over(week_window),
                "monthly_level": avg("level").over(month_window),
                "usual_level": avg("level").over(expanding_window),
            }
        )
        .filter(col("previous_pct").isNotNull())
        .withColumn(
            "features",
            array_to_vector(array("weekly_level", "monthly_level", "usual_level")),
        )
    )
