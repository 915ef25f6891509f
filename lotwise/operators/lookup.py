"""Lookup joins that add wide rows, such as a ticker's history, to holdings that are shuffled before using them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
)

from lotwise.functions.numbers import or_zero
from lotwise.session import compute_num_partitions
from lotwise.workspace import materialize

# Holder counts are estimated by sampling one in this many portfolios. They affect the query plan, never the result.
SAMPLE_EVERY = 8

# Keys are ranked into this many buckets per doubling of holder count, so the driver collects a few thousand at most.
STEPS_PER_DOUBLING = 32

JOINED_BYTES_PER_TASK = 64 * 1024 * 1024


class SplitLookup:
    """A lookup table with one row per `key`, split into a broadcast part and a shuffle-joined part.

    The keys most frequent in `holdings` are broadcast, up to `broadcast_limit` bytes as estimated by `row_bytes`.

    Call `attach` before shuffling the holdings and `complete` afterwards; together they form an inner join. Only
    holdings with rare keys then carry a wide row through the shuffle, which should use `partitions` partitions.
    That count is derived from `joined_bytes`, to account for rows that expand after they are joined.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        key: str,
        row_bytes: Column,
        holdings: DataFrame,
        broadcast_limit: int,
        joined_bytes: Column | None = None,
    ):
        holder_count = or_zero("_holders")
        joined_bytes = row_bytes if joined_bytes is None else joined_bytes
        # Break ties between equally frequent keys by hash, so that the broadcast limit can be fully used.
        tie_break = SAMPLE_EVERY * (pmod(xxhash64(key), lit(1024)) + 1) / 1024
        bucket = floor(STEPS_PER_DOUBLING * log2(holder_count + tie_break))
        ranked = materialize(
            lookup_df.join(_estimate_holders(holdings, key), key, "left").withColumn(
                "_step", bucket
            )
        )
        bucket_sizes = (
            ranked.groupBy("_step")
            .agg(F.sum(row_bytes), F.sum(holder_count.cast("double") * joined_bytes))
            .collect()
        )

        remaining_bytes = broadcast_limit
        broadcast_buckets = []
        for bucket_id, bucket_bytes, _ in sorted(bucket_sizes, reverse=True):
            remaining_bytes -= bucket_bytes
            if remaining_bytes >= 0:
                broadcast_buckets.append(bucket_id)
        is_popular = (
            col("_step") >= broadcast_buckets[-1] if broadcast_buckets else lit(False)
        )

        self.key = key
        self.rows = ranked.select(lookup_df.columns)
        self.popular = (
            ranked.filter(is_popular).select(lookup_df.columns)
            if broadcast_buckets
            else None
        )
        self.rare = (
            None
            if broadcast_buckets and remaining_bytes >= 0
            else ranked.filter(~is_popular).select(lookup_df.columns)
        )
        self.partitions = compute_num_partitions(
            lookup_df.sparkSession,
            sum(output_bytes for *_, output_bytes in bucket_sizes),
            JOINED_BYTES_PER_TASK,
        )

    def attach(self, holdings: DataFrame) -> DataFrame:
        """Join the lookup rows for rare keys. Popular keys are deferred until `complete`."""
        if self.rare is None:
            return holdings
        if self.popular is None:
            return self._join_rare(holdings)
        deferred = holdings.join(
            broadcast(self.popular.select(self.key)), self.key, "left_semi"
        )
        return self._join_rare(holdings).unionByName(deferred, allowMissingColumns=True)

    def complete(self, attached: DataFrame) -> DataFrame:
        """Broadcast join the lookup rows for popular keys, without shuffling the holdings."""
        if self.popular is None:
            return attached
        if self.rare is None:
            return attached.join(broadcast(self.popular), self.key)
        aliases = {
            column: f"_popular_{column}"
            for column in self.rows.columns
            if column != self.key
        }
        joined = attached.join(
            broadcast(self.popular.withColumnsRenamed(aliases)), self.key, "left"
        )
        return joined.withColumns(
            {name: coalesce(name, alias) for name, alias in aliases.items()}
        ).drop(*aliases.values())

    def join(self, holdings: DataFrame) -> DataFrame:
        """Inner join in one step. Only holdings with rare keys are shuffled, unless already partitioned by key."""
        if self.popular is None:
            return self._join_rare(holdings)
        joined = holdings.join(broadcast(self.popular), self.key)
        return (
            joined
            if self.rare is None
            else joined.unionByName(self._join_rare(holdings))
        )

    def _join_rare(self, holdings: DataFrame) -> DataFrame:
        if self.popular is not None:
            holdings = holdings.join(
                broadcast(self.popular.select(self.key)), self.key, "left_anti"
            )
        return holdings.join(self.rare.hint("merge"), self.key)


def _estimate_holders(holdings: DataFrame, key: str) -> DataFrame:
    """Estimate the number of holders per key from a sample of portfolios.

    The portfolio filter is pushed down through the lot aggregation to the scan, so only the sample is shuffled.
    """
    sample_every = SAMPLE_EVERY if "portfolio_id" in holdings.columns else 1
    sample = (
        holdings.filter(xxhash64("portfolio_id") % sample_every == 0)
        if sample_every > 1
        else holdings
    )
    return sample.groupBy(key).agg((count("*") * sample_every).alias("_holders"))
