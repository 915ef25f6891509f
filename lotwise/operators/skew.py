"""Helpers for data skew, where a hot key such as a popular ticker or a very large portfolio may hold most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, xxhash64

from lotwise.session import get_shuffle_partitions

# Keys with fewer rows than this fit comfortably in one task and are never treated as hot.
MIN_HOT_ROWS = 20_000

# Target number of sampled rows for the smallest hot key, enough to estimate its size to within about 10%.
SAMPLED_HOT_ROWS = 300


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup aggregated by the join key, letting adaptive query execution (AQE) split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is already partitioned
    by its key and would be joined without one, so a rebalance hint is used to discard that partitioning.
    """
    return df.join(
        lookup.hint("rebalance"),
        join_keys if isinstance(join_keys, str) else list(join_keys),
        how,
    )


def find_hot_keys(df: DataFrame, key: str, sample_by: Sequence[str] = ()) -> list:
    """Return the values of `key` that would each fill a shuffle partition. The partition count bounds their number.

    If the `sample_by` columns distinguish a key's rows, counts are estimated from a hash-based sample. The filter is
    pushed down to the scan through any grouping on these columns, so upstream stages shuffle only the sample.
    """
    sample_interval = _get_sample_interval() if sample_by else 1
    sample_df = (
        df.filter(xxhash64(key, *sample_by) % sample_interval == 0)
        if sample_interval > 1
        else df
    )
    return _find_hot_keys_in_sample(
        sample_df, key, sample_interval, get_shuffle_partitions(df.sparkSession)
    )


def split_hot_keys(
    df: DataFrame, key: str, num_partitions: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular rows and rows of hot keys that would each fill a partition (None if there are none).

    Counts are estimated from a random row-level sample, so a hot key is detected even if all its rows are identical.
    """
    sample_interval = _get_sample_interval()
    hot_keys = _find_hot_keys_in_sample(
        df.select(key).sample(1 / sample_interval, seed=0),
        key,
        sample_interval,
        num_partitions,
    )
    is_hot = col(key).isin(hot_keys).eqNullSafe(True)
    return (df.filter(~is_hot), df.filter(is_hot)) if hot_keys else (df, None)


def join_with_hot_key_broadcast(
    df: DataFrame, lookup: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Inner join `df` to `lookup`, using a broadcast join for hot keys and a sort-merge join for the rest.

    Use this when rows fan out downstream, which AQE cannot predict from the input size.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    hot_keys = find_hot_keys(df, key)
    is_hot = col(key).isin(hot_keys)
    regular_joined = (
        df.filter(~is_hot)
        .repartition(num_partitions, key)
        .join(lookup.filter(~is_hot).hint("merge"), key)
    )
    return (
        regular_joined.union(
            df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key)
        )
        if hot_keys
        else regular_joined
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if its input splits would occupy at most half of the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def _get_sample_interval() -> int:
    return max(MIN_HOT_ROWS // SAMPLED_HOT_ROWS, 1)


def _find_hot_keys_in_sample(
    sample_df: DataFrame, key: str, every: int, num_partitions: int
) -> list:
    estimated_counts = sample_df.groupBy(key).agg((count("*") * every).alias("count"))
    avg_partition_rows = estimated_counts.agg(F.sum("count")).scalar() / num_partitions
    return [
        row[key]
        for row in estimated_counts.filter(
            col("count") > greatest(avg_partition_rows, lit(MIN_HOT_ROWS))
        ).collect()
    ]
