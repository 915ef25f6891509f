"""Health metrics for the quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, hour, lit

from lotwise.functions.numbers import is_positive
from lotwise.operators.quote_feed import has_quote_key
from lotwise.sources.tables import QUOTE_FEED
from lotwise.streaming.base import UpsertJob, look_up, read_pruned_by_keys
from lotwise.workspace import materialize

# A message is late if it arrives more than this many days after its trade date.
GRACE_DAYS = 1

HOUR_KEY = ["received_date", "received_hour"]
MESSAGE_KEY = [*HOUR_KEY, "message_id"]
SEEN_COLUMNS = "received_date DATE, received_hour INT, message_id BIGINT"


class FeedHealth(UpsertJob):
    """Count deliveries and distinct, invalid and late messages per hour of receipt."""

    NAME = "feed_health"
    STREAMED = (QUOTE_FEED,)
    KEY = tuple(HOUR_KEY)
    COLUMNS = (
        "received_date DATE, received_hour INT, deliveries BIGINT, messages BIGINT, broken BIGINT, late BIGINT, "
        "max_delay_days INT, batch_id BIGINT"
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.seen = self._state("seen", SEEN_COLUMNS, *MESSAGE_KEY)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the hourly counts. Rows store the batch ID so that a replay is not double-counted."""
        incoming = materialize(_deduplicate_deliveries(batch_df))
        existing_counts = look_up(self.table, incoming.select(HOUR_KEY))
        if existing_counts.filter(col("batch_id") == batch_id).isEmpty():
            seen_messages = read_pruned_by_keys(
                self.seen, incoming.select(MESSAGE_KEY)
            ).withColumn("was_seen", lit(True))
            counts = existing_counts.drop("batch_id").unionByName(
                _compute_count_increments(
                    incoming.join(seen_messages, MESSAGE_KEY, "left")
                )
            )
            sum_exprs = (
                F.sum(col_name).alias(col_name)
                for col_name in ("deliveries", "messages", "broken", "late")
            )
            hourly_counts = counts.groupBy(HOUR_KEY).agg(
                *sum_exprs, F.max("max_delay_days").alias("max_delay_days")
            )
            self.table.upsert(hourly_counts.withColumn("batch_id", lit(batch_id)))
        self.seen.upsert(incoming)


def _deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Return one row per message with its `is_broken` flag, delay in days and delivery count."""
    received_date = col("received_at").cast("date")
    is_valid = (has_quote_key() & is_positive("close")).eqNullSafe(True)
    return messages.groupBy(
        received_date.alias("received_date"),
        hour("received_at").alias("received_hour"),
        "message_id",
        (~is_valid).alias("is_broken"),
        datediff(received_date, "trade_date").alias("delay"),
    ).agg(count("*").alias("deliveries"))


def _compute_count_increments(deliveries: DataFrame) -> DataFrame:
    """Compute hourly count increments. Previously seen messages only increase the delivery count."""
    is_new = col("was_seen").isNull()
    return deliveries.groupBy(HOUR_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        count_if(is_new).alias("messages"),
        count_if(is_new & col("is_broken")).alias("broken"),
        count_if(is_new & (col("delay") > GRACE_DAYS)).alias("late"),
        F.max("delay").alias("max_delay_days"),
    )
