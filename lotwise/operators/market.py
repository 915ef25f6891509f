"""Joins between holdings and market data, which fan out each holding to one row per week or day of history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from lotwise.functions.dates import mondays_between
from lotwise.functions.numbers import or_zero
from lotwise.operators import skew
from lotwise.operators.holdings import filter_lots_with_ticker, merge_lots
from lotwise.operators.lookup import SplitLookup
from lotwise.session import get_shuffle_partitions
from lotwise.workspace import materialize

TICKER_WEEK = ("ticker", "week_start")

BROADCAST_LIMIT = "spark.lotwise.marketBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Packing requires an extra shuffle, which pays off from about this many rows per ticker.
MIN_ROWS_TO_PACK = 4

WORD_BYTES = 8
HASH_ENTRY_BYTES = 64
ARRAY_HEADER_BYTES = 16

# Every value occupies one word in a row. These types take less space as array elements.
NARROW_BYTES = {ByteType: 1, DateType: 4, IntegerType: 4}


class Market:
    """Market data keyed by ticker or another `key`, materialized once and sized to choose a join strategy.

    Data up to `spark.lotwise.marketBroadcastBytes` is broadcast. Above that, or if the session has disabled
    broadcasts, `join` shuffles both sides and adaptive query execution splits the skewed partitions of popular tickers.
    The other joins pack each ticker's history into one row and broadcast the most widely held, up to the same limit.
    Spark prunes unused measures from the broadcast; list them in `unread` so that more histories fit within the limit.
    """

    def __init__(self, df: DataFrame, key: str = "ticker", unread: Sequence[str] = ()):
        self.rows = materialize(df)
        self.key = key
        self._unread = unread
        stats = (
            or_zero(F.sum(_estimate_row_bytes(df.schema))),
            count("*"),
            approx_count_distinct(key, rsd=0.15),
        )
        total_bytes, self.row_count, self.keys = self.rows.agg(*stats).first()
        self.is_small = total_bytes <= _get_broadcast_limit(df.sparkSession)
        self.is_packed = (
            not self.is_small and self.row_count >= MIN_ROWS_TO_PACK * self.keys
        )
        self._arrays = {
            measure: f"{measure}_history" for measure in df.columns if measure != key
        }
        self._histories: SplitLookup | None = None
        self._usual: dict[str, Column] = {}

    def join(
        self, lots: DataFrame, on: Sequence[str] = ("ticker",), how: str = "inner"
    ) -> DataFrame:
        """Inner or left join `lots` to the market data, which is broadcast if small to avoid shuffling `lots`."""
        return lots.join(
            broadcast(self.rows) if self.is_small else self.rows, list(on), how
        )

    def lookup_for(self, holdings: DataFrame) -> SplitLookup:
        """Build a lookup from market data with one wide row per key, broadcasting as much as the limit allows."""
        broadcast_limit = _get_broadcast_limit(holdings.sparkSession)
        return SplitLookup(
            self.rows,
            self.key,
            _estimate_row_bytes(self.rows.schema),
            holdings,
            broadcast_limit,
        )

    def in_weeks(
        self, holdings: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Explode each holding to one row per market `week_start` between two dates, for joining on `TICKER_WEEK`.

        A null date leaves that end unbounded. This avoids joining short-lived holdings to the full history.
        """
        bounds = self.rows.agg(F.min("week_start"), F.max("week_start")).first()
        earliest, latest = (lit(bound).cast("date") for bound in bounds)
        weeks = mondays_between(greatest(first_day, earliest), least(last_day, latest))
        return holdings.withColumn("week_start", explode(weeks))

    def huge_portfolios(
        self, holdings: DataFrame, on: Sequence[str] = ("ticker",)
    ) -> list:
        """Find hot portfolios that would overload a task. Skipped if the market has too few tickers to cause skew."""
        return (
            skew.find_hot_keys(holdings, "portfolio_id", sample_by=on)
            if self.keys > skew.MIN_HOT_ROWS // 4
            else []
        )

    def join_by_portfolio(
        self,
        holdings: DataFrame,
        on: Sequence[str] = ("ticker",),
        whole: bool = False,
        tasks: int | None = None,
    ) -> DataFrame:
        """Inner join holdings for downstream per-portfolio processing. Lots must already be merged per ticker.

        Holdings are repartitioned by portfolio before the join fans them out, so no later shuffle is needed. If the
        join keys include a date, they are repartitioned by portfolio and date. A small market bounds the work for the
        largest portfolio; with a large one, hot portfolios are split across partitions and their partial sums shuffled.

        Callers that have already separated hot portfolios can set `whole` to keep portfolios intact and skip hot key
        detection. Callers that know the downstream workload can set the partition count with `tasks`.
        """
        partition_keys = [
            "portfolio_id",
            *(column for column in on if column != self.key),
        ]
        if self.is_small:
            return self.join(
                holdings.repartition(
                    tasks or get_shuffle_partitions(holdings.sparkSession),
                    *partition_keys,
                ),
                on,
            )
        if list(on) != [self.key] or not self.is_packed:
            joined = self.join(holdings, on)
            return (
                joined.repartition(tasks, *partition_keys)
                if whole and tasks
                else joined
            )
        if not whole and (hot_portfolios := self.huge_portfolios(holdings, on)):
            partition_keys.append(
                when(col("portfolio_id").isin(hot_portfolios), col(self.key))
            )
        return self.join_after(
            holdings,
            lambda df, num_partitions: df.repartition(
                tasks or num_partitions, *partition_keys
            ),
        )

    def per_portfolio(
        self,
        positions: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        *by: str,
    ) -> DataFrame:
        """Merge lots per ticker and `by`, join them to the market data and apply a per-portfolio `transform`.

        With a packed market, hot portfolios are transformed separately, so only their rows are shuffled again.
        """
        if not self.is_packed:
            return transform(self.join_by_portfolio(merge_lots(positions, *by)))
        regular_df, hot_df = self.join_lots(positions, *by)
        return (
            transform(regular_df)
            if hot_df is None
            else transform(regular_df).unionByName(transform(hot_df))
        )

    def join_lots(
        self, positions: DataFrame, *by: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Merge lots per ticker and `by` and join them to a packed market, split in two as by `split_lots`.

        Lots of regular portfolios are merged after repartitioning by portfolio, which saves a shuffle.
        Lots of hot portfolios are merged first and then distributed across all partitions.
        """
        lots = filter_lots_with_ticker(positions).select(
            "portfolio_id", "ticker", *by, "quantity"
        )

        def repartition_and_merge(df: DataFrame, num_partitions: int) -> DataFrame:
            history_columns = [
                column for column in df.columns if column not in lots.columns
            ]
            return merge_lots(
                df.repartition(num_partitions, "portfolio_id"),
                *by,
                carry=history_columns,
            )

        def repartition_by_ticker(df: DataFrame, num_partitions: int) -> DataFrame:
            return df.repartition(num_partitions, "ticker", *by)

        regular_lots, hot_lots = self.split_lots(lots)
        regular_joined = self.join_after(regular_lots, repartition_and_merge)
        return regular_joined, (
            None
            if hot_lots is None
            else self.join_after(merge_lots(hot_lots, *by), repartition_by_ticker)
        )

    def split_lots(self, lots: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split lots into those of regular portfolios and those of hot ones that would overload a `join_after` task."""
        return skew.split_hot_keys(
            lots, "portfolio_id", self._histories_for(lots).partitions
        )

    def join_after(
        self, holdings: DataFrame, shuffle: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Inner join on the key, deferring the fan-out until `shuffle` has repartitioned `holdings`.

        `shuffle` receives the holdings and the partition count the result needs, and must preserve their columns.
        """
        if not self.is_packed:
            return self.join(
                shuffle(holdings, get_shuffle_partitions(holdings.sparkSession)),
                [self.key],
            )
        histories = self._histories_for(holdings)
        packed = self._with_usual_dates(
            histories.complete(
                shuffle(histories.attach(holdings), histories.partitions)
            )
        )
        # Spark cannot prune zipped arrays. Arrays read by index are pruned if their measure is unused.
        (first_measure, first_array), *other_arrays = self._arrays.items()
        indices = sequence(lit(0), array_size(first_array) - 1)
        exploded = packed.select(
            "*", inline(arrays_zip(first_array, indices)).alias(first_measure, "_place")
        )
        return self._read_at_place(exploded, [measure for measure, _ in other_arrays])

    def join_by_week(self, lot_weeks: DataFrame) -> DataFrame:
        """Inner join on the key and `week_start`, for rows that are already exploded by week.

        A large market is joined on the key alone, so rows partitioned by key in an earlier join are not reshuffled.
        """
        if self.is_packed:
            histories = self._histories_for(lot_weeks)
            weeks = self._arrays["week_start"]
            if histories.rows.filter(
                array_size(array_distinct(weeks)) < array_size(weeks)
            ).isEmpty():
                week_index = array_position(weeks, col("week_start")).cast("int") - 1
                joined = self._with_usual_dates(histories.join(lot_weeks))
                matched = joined.withColumn("_place", week_index).filter(
                    col("_place") >= 0
                )
                measures = [
                    measure for measure in self._arrays if measure != "week_start"
                ]
                columns = dict.fromkeys(
                    [self.key, "week_start", *lot_weeks.columns, *measures]
                )
                return self._read_at_place(matched, measures).select(*columns)
        return self.join(lot_weeks, [self.key, "week_start"])

    def _histories_for(self, holdings: DataFrame) -> SplitLookup:
        """Pack each key's rows into one row of arrays, and cache the resulting lookup.

        The `holdings` of the first call determine which keys are broadcast. Entries are sorted, so that date arrays are
        similar across keys and compress well in a shuffle. A history whose dates exactly match the common dates (those
        that most keys have) omits its date array.
        """
        if self._histories is None:
            measure_schema = self.rows.drop(self.key).schema
            histories = self.rows.groupBy(self.key).agg(
                sort_array(collect_list(struct(*measure_schema.names))).alias(
                    "history"
                ),
                struct(
                    *(
                        F.sum(_estimate_entry_bytes(field)).alias(field.name)
                        for field in measure_schema
                    )
                ).alias("bytes"),
                F.sum(_estimate_row_bytes(measure_schema) - HASH_ENTRY_BYTES).alias(
                    "_unpacked"
                ),
            )
            arrays = {
                measure: col("history")[measure] for measure in measure_schema.names
            }
            if isinstance(measure_schema[0].dataType, DateType):
                date_column = measure_schema[0].name
                self._usual[self._arrays[date_column]] = common_dates = (
                    self._usual_dates(date_column)
                )
                arrays[date_column] = when(
                    arrays[date_column] != common_dates, arrays[date_column]
                )
            row_bytes = _estimate_row_bytes(self.rows.select(self.key).schema)
            for measure, array in arrays.items():
                if measure not in self._unread:
                    array_bytes = when(
                        array.isNotNull(), ARRAY_HEADER_BYTES + col("bytes")[measure]
                    )
                    row_bytes += WORD_BYTES + or_zero(array_bytes)
            array_columns = (
                array.alias(self._arrays[measure]) for measure, array in arrays.items()
            )
            packed = histories.select(
                self.key, *array_columns, row_bytes.alias("_bytes"), "_unpacked"
            )
            broadcast_limit = _get_broadcast_limit(holdings.sparkSession)
            self._histories = SplitLookup(
                packed,
                self.key,
                col("_bytes"),
                holdings,
                broadcast_limit,
                col("_unpacked"),
            )
        return self._histories

    def _usual_dates(self, date_column: str) -> Column:
        """Return the sorted dates that most keys have. The number collected depends only on the history length."""
        counts = (
            self.rows.filter(col(date_column).isNotNull()).groupBy(date_column).count()
        )
        common_dates = counts.filter(2 * col("count") > self.keys).collect()
        return lit(sorted(row[date_column] for row in common_dates)).cast("array<date>")

    def _with_usual_dates(self, df: DataFrame) -> DataFrame:
        """Fill in omitted date arrays with the common dates."""
        return df.withColumns(
            {
                array: coalesce(array, common_dates)
                for array, common_dates in self._usual.items()
            }
        )

    def _read_at_place(self, df: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Replace the history arrays with the values of `measures` at index `_place`."""
        values = (
            get(self._arrays[measure], "_place").alias(measure) for measure in measures
        )
        return df.select("*", *values).drop(
            "_place", "_bytes", "_unpacked", *self._arrays.values()
        )


def _get_broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row of scalars, strings and scalar arrays in a broadcast hash table."""
    row_bytes = lit(HASH_ENTRY_BYTES + WORD_BYTES * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType):
            row_bytes += 2 * or_zero(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += WORD_BYTES * or_zero(array_size(field.name))
    return row_bytes


def _estimate_entry_bytes(field: StructField) -> Column:
    """Estimate the size in bytes of one value in a packed history."""
    narrow_bytes = NARROW_BYTES.get(type(field.dataType))
    return (
        lit(narrow_bytes)
        if narrow_bytes
        else _estimate_row_bytes(StructType([field])) - HASH_ENTRY_BYTES
    )
