"""Calendar tables, whose size depends only on the date range and not on the number of portfolios or symbols.

Fifty years is about 2,600 weeks or 18,000 days, so these tables are safe to broadcast or collect without a size check.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    broadcast,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
)


def broadcast_calendar(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with a fixed number of narrow rows per date."""
    return broadcast(df)


def collect_distinct_weeks(df: DataFrame) -> list[date]:
    """Collect the distinct `week_start` values for use in a partition-pruning filter."""
    return [row.week_start for row in df.select("week_start").distinct().collect()]


def create_weeks_df(spark: SparkSession, weeks: list[date]) -> DataFrame:
    """Create a DataFrame with a `week_start` column from the given Mondays."""
    return spark.range(1).select(
        explode(lit(weeks).cast("array<date>")).alias("week_start")
    )


def build_day_index(df: DataFrame) -> DataFrame:
    """Return each distinct `trade_date` with its zero-based `day_no` and the total `day_count`."""
    dates = (
        df.select("trade_date")
        .distinct()
        .agg(sort_array(collect_list("trade_date")).alias("dates"))
    )
    indexed_dates = posexplode("dates").alias("day_no", "trade_date")
    return broadcast_calendar(
        dates.select(indexed_dates, array_size("dates").alias("day_count"))
    )
