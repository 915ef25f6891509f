"""Weighted rendezvous hashing: assign each record to the shard with the highest hash score for its key.

A score depends only on the key and the shard, so adding or removing a shard moves records only to or from that shard.
Each shard receives records in proportion to its weight. The implementation uses only built-in Spark expressions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zip_with,
)

from lotwise.llm.batches import PassthroughColumns
from lotwise.operators.ranking import add_running_totals

Shards = int | Mapping[int, float]


def shard_of(key: Column, shards: Shards) -> Column:
    """Return the shard id for a key. `shards` is a count of equally weighted shards or a mapping of id to weight.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is a valid key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive and finite."
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return struct((ln(uniform) / weight).alias("bid"), shard.alias("shard"))

    scores = zip_with(
        lit(list(weights)),
        lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving a pseudorandom order, then by the tie-breaker columns in `ties`. Rows that
    still tie get consecutive slots. Numbering uses range partitioning, so no single task has to process an entire
    shard or hot key. Computing the range boundaries means `df` is scanned twice.
    """
    passthrough = PassthroughColumns(df)
    key_col = col(passthrough.alias(key))
    sharded = passthrough.rows.withColumns(
        {
            "shard": shard_of(key_col, shards),
            "one": lit(1),
            "origin": spark_partition_id(),
        }
    )
    order_by = [
        xxhash64(key_col.cast("string")),
        key_col,
        *map(passthrough.alias, ties),
        "origin",
    ]
    numbered = add_running_totals(sharded, ["shard"], order_by, {"place": "one"})
    return passthrough.restore(
        numbered.withColumn("slot", col("place") - 1), "shard", "slot"
    )


def find_moved_records(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned by a change of shards or weights, with `from_shard` and `to_shard` columns."""
    shard_cols = {
        "from_shard": shard_of(df[key], old_shards),
        "to_shard": shard_of(df[key], new_shards),
    }
    return df.withColumns(shard_cols).filter(col("from_shard") != col("to_shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
