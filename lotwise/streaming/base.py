"""Base classes for starting and resuming streaming jobs.

Most jobs must accept arbitrarily late messages, so a watermark could never evict their state. Instead of Spark's
state store, they use state tables that are deduplicated and sorted by key. Each micro-batch reads the state pruned
to its keys, recomputes the affected results, and upserts them. Every step is idempotent, so a batch that Spark
replays after a restart is neither lost nor double-counted.
"""

from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegralType

from lotwise.operators.skew import join_lookup
from lotwise.sinks.keyed_table import KeyedTable
from lotwise.sources.tables import InputTable
from lotwise.workspace import materialize

MAX_FILTER_VALUES = 256
MAX_FILTER_NUMBERS = 4096


class StreamJob(ABC):
    """A streaming job that stores its output, state and checkpoint under `<output_dir>/<NAME>`.

    Subclasses declare the output schema (`COLUMNS`), the streaming inputs (`STREAMED`), and the static inputs
    (`FIXED`), which are passed to the constructor after `output_dir`.
    """

    NAME: str
    COLUMNS: str
    STREAMED: tuple[InputTable, ...]
    FIXED: tuple[InputTable, ...] = ()

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = f"{output_dir}/{self.NAME}"

    @classmethod
    def run(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Process the files added to `data_dir` since the last run and return the result.

        If `every` is set to a trigger interval such as "1 minute", the job polls for new files until stopped. Multiple
        streaming inputs are unioned into one stream so that they share a checkpoint.
        """
        job = cls(
            spark, output_dir, *(table.read(spark, data_dir) for table in cls.FIXED)
        )
        streams = (
            table.stream(spark, data_dir, files_per_batch) for table in cls.STREAMED
        )
        job.start(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams),
            every,
        ).awaitTermination()
        return job.result()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint. Accepts any stream with the `STREAMED` tables' columns."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into a table keyed by `KEY`."""

    KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = KeyedTable(spark, f"{self.folder}/table", self.COLUMNS, self.KEY)

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. Must be idempotent, even after a partial failure."""

    def result(self) -> DataFrame:
        return self.table.read()

    def _state(self, name: str, schema: str, *key_cols: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_cols)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.merge)


def near(lookup_keys: DataFrame) -> Column:
    """Build a pruning predicate that selects a superset of the rows matching `lookup_keys`.

    Each low-cardinality column becomes an IN filter pushed down to the scan, so small batches read little data.
    """
    predicate = lit(True)
    for field in lookup_keys.schema:
        is_integral = isinstance(field.dataType, IntegralType)
        limit = MAX_FILTER_NUMBERS if is_integral else MAX_FILTER_VALUES
        values = [
            value
            for (value,) in lookup_keys.select(field.name)
            .dropna()
            .distinct()
            .take(limit + 1)
        ]
        if is_integral and 0 < len(values) <= limit:
            # A SQL string needs a single JVM call instead of one per value.
            predicate &= expr(f"{field.name} IN ({', '.join(map(str, values))})")
        elif len(values) <= limit:
            predicate &= col(field.name).isin(values)
    return predicate


def read_pruned_by_keys(table: KeyedTable, lookup_keys: DataFrame) -> DataFrame:
    """Read a superset of the rows matching `lookup_keys`, whose columns must be a subset of the table's key."""
    return table.read(near(lookup_keys) if table.exists() else None)


def look_up(table: KeyedTable, lookup_keys: DataFrame) -> DataFrame:
    """Return exactly the rows of `table` that match `lookup_keys`."""
    return join_lookup(
        read_pruned_by_keys(table, lookup_keys),
        lookup_keys.distinct(),
        lookup_keys.columns,
        "left_semi",
    )


def filter_new_rows(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Return the rows whose key is not yet in `table`, projected to the table's columns."""
    df = df.select(table.schema.names)
    key_cols = list(table.key)
    return (
        materialize(
            df.join(
                read_pruned_by_keys(table, df.select(key_cols)), key_cols, "left_anti"
            )
        )
        if table.exists()
        else df
    )
