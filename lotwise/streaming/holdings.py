"""Static holdings for streaming jobs, bucketed so that each micro-batch reads only the data it needs."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, pmod, xxhash64

from lotwise.operators.market import Market
from lotwise.sinks import files
from lotwise.streaming.base import MAX_FILTER_NUMBERS, near

LOTS_PER_BUCKET = 10_000_000


class BucketedHoldings:
    """One Parquet copy of the holdings per column in `keys`, partitioned by its hash bucket and sorted by its value.

    `build_holdings` derives holdings from positions. Copies are versioned by a checksum of the positions, so a restart
    scans the positions once and writes nothing unless they have changed. Old versions are left for a retention job.
    """

    def __init__(
        self,
        base_dir: str,
        positions: DataFrame,
        build_holdings: Callable[[DataFrame], DataFrame],
        *keys: str,
    ):
        row_hash = xxhash64(*positions.columns, *map(isnull, positions.columns))
        lot_count, checksum = positions.agg(
            count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
        ).first()
        self._buckets = min(
            max(math.ceil(lot_count / LOTS_PER_BUCKET), 1), MAX_FILTER_NUMBERS
        )
        version_dir = f"{base_dir}/holdings/{lot_count}-{int(checksum or 0) % 2**64:016x}-{self._buckets}"
        self._copies = {}
        holdings = build_holdings(positions)
        for key in keys:
            self._copies[key] = holdings = self._copy(
                holdings, key, f"{version_dir}/by_{key}"
            )

    def near(self, lookup_keys: DataFrame, key: str) -> DataFrame:
        """Read a superset of the holdings matching `lookup_keys` on `key`, pruning buckets and Parquet pages."""
        filter_keys = (
            lookup_keys.select(key)
            if self._buckets == 1
            else lookup_keys.select(key, self._bucket(key).alias("bucket"))
        )
        return self._copies[key].filter(near(filter_keys)).drop("bucket")

    def join(self, market: Market) -> DataFrame:
        """Join the holdings to `market` on its join key."""
        return market.join(self.near(market.rows, market.key), [market.key])

    def _bucket(self, key: str) -> Column:
        return pmod(F.hash(col(key).cast("string")), lit(self._buckets))

    def _copy(self, holdings: DataFrame, key: str, copy_dir: str) -> DataFrame:
        """Get or create the copy for `key`. Range partitioning splits skewed buckets across multiple files."""
        spark = holdings.sparkSession
        holdings = holdings.withColumn("bucket", self._bucket(key))
        committed_dirs = files.list_folders_with_marker(spark, f"{copy_dir}/[0-9]*")
        if not committed_dirs:
            sort_cols = dict.fromkeys(["bucket", key, "portfolio_id", "ticker"])
            committed_dirs.append(
                f"{copy_dir}/{files.next_folder_number(spark, copy_dir):04d}"
            )
            sorted_holdings = holdings.repartitionByRange(
                *sort_cols
            ).sortWithinPartitions(*sort_cols)
            files.writer_with_success_marker(sorted_holdings).partitionBy(
                "bucket"
            ).parquet(committed_dirs[-1])
        return spark.read.schema(holdings.schema).parquet(committed_dirs[-1])
