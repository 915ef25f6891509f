"""Per-symbol statistics: volatility, dividend yield and index sensitivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    floor,
    last,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from lotwise.functions.numbers import is_positive, or_zero, percent_of
from lotwise.functions.text import MARKET_SUFFIX
from lotwise.operators.bars import (
    BAR_KEY,
    adjust_prices,
    drop_incomplete_bars,
    pivot_indices,
    resample_weekly,
    scan_benchmark_quotes,
)
from lotwise.operators.calendar import broadcast_calendar
from lotwise.operators.prices import symbol_date_window, daily_returns

VOLATILITY_DAYS = 20
EWMA_DECAY = 0.94

# EWMA_DECAY ** -EWMA_BLOCK_DAYS is about 1e110: far from overflow, while its inverse is negligible.
EWMA_BLOCK_DAYS = 4096

TRAILING_WEEKS = 13
MIN_FIT_DAYS = 30

# A variance or determinant below this relative tolerance is treated as floating-point noise.
SINGULARITY_TOLERANCE = 1e-12


def compute_rolling_volatility(quotes: DataFrame) -> DataFrame:
    """Compute daily returns with their 20-day rolling and exponentially weighted (EWMA) volatility.

    The EWMA variance is a recurrence. Dividing it by `EWMA_DECAY ** day` gives a running sum, which a window can
    compute. The day index resets every `EWMA_BLOCK_DAYS` rows (one `era`) to keep the divisor in floating-point range.
    """
    rolling_stddev = stddev_samp("daily_return").over(
        symbol_date_window().rowsBetween(1 - VOLATILITY_DAYS, Window.currentRow)
    )
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    block_window = Window.partitionBy("symbol", "era").orderBy("trade_date")
    day_index = col("day")
    decay_factor = F.pow(EWMA_DECAY, "day_of_era")
    weighted_square = when(day_index == 0, 1.0).otherwise(1 - EWMA_DECAY) * F.pow(
        "daily_return", 2
    )
    prev_block_variance = last(
        when(col("day_of_era") == EWMA_BLOCK_DAYS - 1, col("within_era")),
        ignorenulls=True,
    )
    return (
        daily_returns(quotes)
        .withColumns(
            {
                "day": row_number().over(symbol_date_window()) - 1,
                "deviation": rolling_stddev,
            }
        )
        .withColumns(
            {
                "era": floor(day_index / EWMA_BLOCK_DAYS),
                "day_of_era": day_index % EWMA_BLOCK_DAYS,
            }
        )
        .withColumn(
            "within_era",
            decay_factor * F.sum(weighted_square / decay_factor).over(block_window),
        )
        .withColumn(
            "variance",
            col("within_era")
            + EWMA_DECAY
            * decay_factor
            * or_zero(prev_block_variance.over(preceding_window)),
        )
        .select(
            "symbol",
            "trade_date",
            "daily_return",
            when(day_index >= VOLATILITY_DAYS - 1, col("deviation")).alias(
                "window_volatility"
            ),
            sqrt("variance").alias("fading_volatility"),
        )
    )


def compute_trailing_dividend_yield(
    quotes: DataFrame, lookback_weeks: int = TRAILING_WEEKS
) -> DataFrame:
    """Compute each bar's dividend yield on its close over the trailing calendar weeks, including the current one."""
    cleaned_quotes = quotes.withColumn(
        "dividends", when(is_positive("dividends"), col("dividends"))
    )
    payment_aggs = [
        expr("bit_count(bit_or(if(dividends > 0, shiftleft(1, weekday), 0)))").alias(
            "payments"
        ),
        F.max(when(col("dividends") > 0, col("trade_date"))).alias("last_paid"),
    ]
    trailing_window = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rangeBetween(-7 * (lookback_weeks - 1), Window.currentRow)
    )
    trailing_totals = (
        adjust_prices(resample_weekly(cleaned_quotes, also=payment_aggs))
        .withColumn("day", unix_date("week_start"))
        .withColumns(
            {
                "payments": F.sum("payments").over(trailing_window).cast("int"),
                "dividends": F.sum("dividends").over(trailing_window),
                "last_paid": F.max("last_paid").over(trailing_window),
            }
        )
    )
    return (
        drop_incomplete_bars(trailing_totals)
        .filter(col("payments") > 0)
        .select(
            *BAR_KEY,
            "payments",
            "dividends",
            "last_paid",
            percent_of("dividends", "close").alias("yield_pct"),
        )
    )


def compute_index_sensitivity(quotes: DataFrame) -> DataFrame:
    """Regress each listed symbol's daily returns on those of the two indices using ordinary least squares.

    The fit is solved in closed form from means and covariances. Its columns are null if there is no unique solution.
    """
    index_returns = pivot_indices(
        daily_returns(scan_benchmark_quotes(quotes)), ["trade_date"], "daily_return"
    )
    series_cols = {"y": "daily_return", "b": "bvsp", "d": "dji"}
    covariance_pairs = ["yy", "yb", "yd", "bb", "bd", "dd"]
    moments = (
        daily_returns(quotes.filter(col("symbol").endswith(MARKET_SUFFIX)))
        .join(broadcast_calendar(index_returns.dropna()), "trade_date")
        .groupBy("symbol")
        .agg(
            count("*").cast("int").alias("days"),
            *(avg(column).alias(name) for name, column in series_cols.items()),
            *(
                covar_pop(series_cols[pair[0]], series_cols[pair[1]]).alias(pair)
                for pair in covariance_pairs
            ),
        )
        .filter(col("days") >= MIN_FIT_DAYS)
    )
    mean_y, mean_b, mean_d, var_y, cov_yb, cov_yd, var_b, cov_bd, var_d, num_days = map(
        col, [*series_cols, *covariance_pairs, "days"]
    )
    determinant = var_b * var_d - cov_bd * cov_bd
    is_nonsingular = (
        (var_b > SINGULARITY_TOLERANCE * mean_b * mean_b)
        & (var_d > SINGULARITY_TOLERANCE * mean_d * mean_d)
        & (determinant > SINGULARITY_TOLERANCE * var_b * var_d)
    )
    betas = {
        "beta_bvsp": when(
            is_nonsingular, try_divide(cov_yb * var_d - cov_yd * cov_bd, determinant)
        ),
        "beta_dji": when(
            is_nonsingular, try_divide(cov_yd * var_b - cov_yb * cov_bd, determinant)
        ),
    }
    beta_b, beta_d = map(col, betas)
    residual_variance = F.abs(var_y - beta_b * cov_yb - beta_d * cov_yd)
    return moments.withColumns(betas).select(
        "symbol",
        "days",
        (mean_y - beta_b * mean_b - beta_d * mean_d).alias("alpha"),
        *betas,
        sqrt(try_divide(residual_variance * num_days, num_days - 3)).alias(
            "residual_volatility"
        ),
    )
