"""Query plans for the machine learning, statistical and optimization models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwise.models import (
    asset_types,
    correlation,
    factors,
    recommendations,
    risk_parity,
    segments,
    volatility,
)
from lotwise.models import unusual_exports as anomalies
from lotwise.plans.inputs import load_positions_and_quotes
from lotwise.sources.tables import DAILY_QUOTES, POSITIONS, SHEET_ROWS

FIRST_FORECAST_WEEK = date(2024, 5, 6)


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of symbols with highly correlated daily returns."""
    return correlation.find_correlated_symbols(DAILY_QUOTES.read(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from daily returns and compute each symbol's loadings."""
    return factors.compute_factor_loadings(DAILY_QUOTES.read(spark, data_dir))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that give each ticker in a portfolio an equal risk contribution."""
    return risk_parity.risk_parity_weights(*load_positions_and_quotes(spark, data_dir))


def portfolio_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster portfolios into five segments by asset type mix."""
    return segments.portfolio_segments(
        segments.compute_asset_mix(*load_positions_and_quotes(spark, data_dir))
    )


def ticker_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new tickers per portfolio and evaluate them against one held-out holding each."""
    return recommendations.recommend_and_evaluate(
        *load_positions_and_quotes(spark, data_dir)
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Return forecast and realized volatility per symbol and week."""
    return volatility.forecast_volatility(
        DAILY_QUOTES.read(spark, data_dir), first_week
    )


def asset_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's asset type from prices and dividends, alongside the investor-provided label."""
    quotes = DAILY_QUOTES.read(spark, data_dir, "volume")
    return asset_types.classify_asset_types(POSITIONS.read(spark, data_dir), quotes)


def unusual_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each export relative to the portfolio's earlier exports."""
    return anomalies.score_export_anomalies(
        SHEET_ROWS.read(spark, data_dir), DAILY_QUOTES.read(spark, data_dir)
    )
