"""Finalized weekly bars, each emitted once when the feed's watermark passes the close of its week."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    date_add,
    element_at,
    lit,
    make_interval,
    max_by,
    session_window,
    struct,
    timestamp_micros,
    weekday,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotwise.functions.dates import WEEKDAYS, epoch_micros, is_weekday, monday_of
from lotwise.functions.numbers import or_zero
from lotwise.operators.bars import (
    BAR_KEY,
    BAR_MEASURES,
    adjust_prices,
    drop_incomplete_bars,
    null_non_finite,
    add_weekly_return,
)
from lotwise.operators.quote_feed import VERSION_COLUMNS, has_quote_key
from lotwise.sources.tables import QUOTE_FEED
from lotwise.streaming.base import StreamJob

# A week closes at midnight this many days after its Monday, allowing a one-day grace period after Sunday.
CLOSES_AFTER_DAYS = 8

# Lets each task pre-aggregate its messages per symbol before the shuffle.
MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def closed_week_bars(messages: DataFrame) -> DataFrame:
    """Aggregate a message stream ordered by receipt time into weekly bars, for append output mode.

    Bars are grouped by trade date but finalized by receipt time, so each message opens a session window from
    its receipt to the close of its week. A bar's windows overlap and merge into one, which Spark emits and
    evicts from state when the watermark reaches the close. A late or invalid message gets a zero-length window:
    it contributes to no bar but still advances the watermark.
    """
    received_micros = epoch_micros("received_at")
    cutoff_micros = epoch_micros(
        date_add("week_start", CLOSES_AFTER_DAYS).cast("timestamp_ntz")
    )
    is_eligible = (
        has_quote_key()
        & is_weekday("trade_date")
        & (col("event_time") < timestamp_micros(cutoff_micros))
    )
    gap_seconds = (
        when(is_eligible, cutoff_micros - received_micros)
        .otherwise(0)
        .cast("decimal(18, 0)")
        / 1_000_000
    )
    quote = struct("open", "close", "adj_close", "dividends")
    latest_quotes = (
        max_by(quote, when(weekday("trade_date") == day, struct(*VERSION_COLUMNS)))
        for day in range(WEEKDAYS)
    )
    weekly_quotes = (
        null_non_finite(messages)
        .withColumns(
            {
                "week_start": monday_of("trade_date"),
                "event_time": timestamp_micros(received_micros),
            }
        )
        .withWatermark("event_time", "0 seconds")
        .groupBy(
            *BAR_KEY, session_window("event_time", make_interval(secs=gap_seconds))
        )
        .agg(array_compact(array(*latest_quotes)).alias("days"))
    )
    first_quote = element_at("days", 1)
    last_quote = element_at("days", -1)
    bars = weekly_quotes.select(
        *BAR_KEY,
        first_quote.open.alias("open"),
        last_quote.close.alias("close"),
        last_quote.adj_close.alias("adj_close"),
        aggregate(
            "days", lit(0.0), lambda acc, day: acc + or_zero(day.dividends)
        ).alias("dividends"),
    )
    return add_weekly_return(drop_incomplete_bars(adjust_prices(bars))).select(
        *BAR_KEY, *BAR_MEASURES
    )


class ClosedWeekBars(StreamJob):
    """Append each finalized weekly bar to a plain Parquet table exactly once. Only open weeks are kept in state."""

    NAME = "closed_week_bars"
    STREAMED = (QUOTE_FEED,)
    COLUMNS = "symbol STRING, week_start DATE, open DOUBLE, close DOUBLE, dividends DOUBLE, return_pct DOUBLE"

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.COLUMNS).parquet(f"{self.folder}/table")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # A query copies the session config on start, so the caller's setting can be restored immediately.
        original_value = self.spark.conf.get(MERGE_BEFORE_SHUFFLE, None)
        self.spark.conf.set(MERGE_BEFORE_SHUFFLE, original_value or "true")
        try:
            return super().start(stream_df, every)
        finally:
            if original_value is None:
                self.spark.conf.unset(MERGE_BEFORE_SHUFFLE)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            closed_week_bars(stream_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/table")
        )
