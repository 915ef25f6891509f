"""Helpers for passing rows to Python tasks in size-bounded chunks and avoiding column name collisions."""

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, struct, xxhash64

from lotwise.functions.numbers import or_zero
from lotwise.session import get_shuffle_partitions

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 512 * 1024

# Estimated per-row overhead, excluding the text.
ROW_BYTES = 64

MAX_BUCKETS_PER_TASK = 16


class PassthroughColumns:
    """Temporarily renames the columns an operator does not use, so they cannot collide with its internal columns."""

    def __init__(self, df: DataFrame, *used_cols: str):
        self._names = df.columns
        self._aliases = [
            n.lower() if n.lower() in used_cols else f"_passing_{i}"
            for i, n in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._aliases)

    def alias(self, name: str) -> str:
        """Return the alias of an input column in `self.rows`."""
        return self._aliases[self._names.index(name)]

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the original column names and append `result_cols`, which replace input columns of the same name."""
        pairs = zip(self._aliases, self._names, strict=True)
        original_cols = [
            col(alias).alias(name)
            for alias, name in pairs
            if name.lower() not in result_cols
        ]
        return df.select(*original_cols, *result_cols)


class _SelfContainedPickle:
    """Unpickles to the wrapped value even where this package is not installed, unlike a plain broadcast."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def chunks(
    values: pa.Array | pa.ChunkedArray, size: int | None = None
) -> Iterator[slice]:
    """Return slices of about `size` text bytes or list items (default `CHUNK_BYTES`), never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = np.cumsum(
        lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    ) // (size or CHUNK_BYTES)
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def make_chunked_udf(
    function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `function` on one chunk of values at a time."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunks(batch):
                yield function(batch[chunk_slice])

    return arrow_udf(apply_in_chunks, returns)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def row_bytes() -> Column:
    """Estimate a document's in-memory size in bytes."""
    return or_zero(octet_length("text")).cast("long") + ROW_BYTES


def total_bytes(docs: DataFrame) -> int:
    """Estimate the total size of the documents in bytes, for choosing the number of blocks."""
    return docs.agg(or_zero(F.sum(row_bytes()))).first()[0]


def choose_num_partitions(spark: SparkSession, buckets: int) -> int:
    """Return a partition count that distributes the buckets about evenly."""
    return math.ceil(
        buckets
        / min(max(buckets // get_shuffle_partitions(spark), 1), MAX_BUCKETS_PER_TASK)
    )


def group_by_bucket(df: DataFrame, bucket_col: str, buckets: int) -> GroupedData:
    """Group rows by a bucket id below `buckets`. Buckets are partitioned round-robin, as hashing would cause skew."""
    num_partitions = choose_num_partitions(df.sparkSession, buckets)
    with_partition_id = df.withColumn(
        "task", (col(bucket_col) % num_partitions).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "task").groupBy(
        "task", bucket_col
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `row_key`, a join key that matches results to their input rows even when ids are null or duplicated."""
    return docs.withColumn(
        "row_key", struct("doc_id", xxhash64("text").alias("text_hash"))
    )
