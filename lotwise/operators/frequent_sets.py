"""Frequent itemset mining over portfolio tickers, using pattern growth. A basket is the set of a portfolio's tickers.

Itemsets grow from their least frequent ticker to their most frequent. Each prefix (`stem`) is paired with the suffix
(`rest`) of every basket that contains it, so the most widely held tickers have the smallest search space. Identical
suffixes are merged into one row with a `weight`. While a prefix has too many suffixes for one task, or yields too many
itemsets, Spark extends it by another ticker; a single task then mines the remainder.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from lotwise.operators.holdings import count_holders, distinct_tickers
from lotwise.operators.skew import join_lookup
from lotwise.operators.tiles import slice_after
from lotwise.session import get_shuffle_partitions
from lotwise.workspace import materialize

# An itemset is frequent if it appears in at least MIN_SUPPORT_COUNT baskets and 1 / MIN_SUPPORT_DIVISOR of all baskets.
MIN_SUPPORT_COUNT = 20
MIN_SUPPORT_DIVISOR = 500

SUFFIXES_PER_TASK = 100_000
MAX_SETS_PER_PREFIX = 50_000


def mine_frequent_ticker_sets(
    positions: DataFrame,
    min_support_count: int = MIN_SUPPORT_COUNT,
    suffixes_per_task: int = SUFFIXES_PER_TASK,
    sets_per_stem: int = MAX_SETS_PER_PREFIX,
) -> DataFrame:
    """Return all frequent sets of two or more tickers, with the count and fraction of portfolios that hold them."""
    portfolio_tickers = materialize(distinct_tickers(positions))
    basket_count = portfolio_tickers.select("portfolio_id").distinct().count()
    min_support = max(min_support_count, -(-basket_count // MIN_SUPPORT_DIVISOR))

    results = []
    pending = _build_frequent_ticker_baskets(portfolio_tickers, min_support)
    while True:
        extended = materialize(_extend_prefixes(pending))
        counts = extended.groupBy("stem").agg(
            F.sum("weight").alias("portfolios"), count("*").alias("rests")
        )
        prefixes = materialize(counts.filter(col("portfolios") >= min_support))
        mineable = prefixes.filter(col("rests") <= suffixes_per_task)
        oversized = prefixes.filter(col("rests") > suffixes_per_task)
        mined = materialize(
            _mine_supersets(
                extended.join(mineable, "stem", "left_semi"), min_support, sets_per_stem
            )
        )
        results += [prefixes.drop("rests"), mined.dropna()]
        unfinished = oversized.select("stem").union(
            mined.filter("portfolios IS NULL").select("stem")
        )
        if unfinished.isEmpty():
            break
        pending = extended.join(unfinished, "stem", "left_semi")

    return (
        reduce(DataFrame.union, results)
        .select(
            sort_array("stem").alias("tickers"),
            array_size("stem").alias("size"),
            "portfolios",
        )
        .filter(col("size") >= 2)
        .withColumn("support", try_divide("portfolios", lit(basket_count)))
    )


def _build_frequent_ticker_baskets(
    portfolio_tickers: DataFrame, min_support: int
) -> DataFrame:
    """Return each basket's frequent tickers as a suffix of the empty prefix.

    The number of frequent tickers is at most `MIN_SUPPORT_DIVISOR` times the mean basket size, which bounds the
    largest basket.
    """
    frequent_tickers = count_holders(portfolio_tickers).filter(
        col("holders") >= min_support
    )
    return (
        join_lookup(portfolio_tickers, frequent_tickers, "ticker")
        .repartition(
            get_shuffle_partitions(portfolio_tickers.sparkSession), "portfolio_id"
        )
        .groupBy("portfolio_id")
        .agg(
            sort_array(collect_list(struct("holders", "ticker")))["ticker"].alias(
                "rest"
            )
        )
        .select(
            array().cast("array<string>").alias("stem"), "rest", lit(1).alias("weight")
        )
    )


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Extend each prefix by each ticker in its suffix; the tickers that follow become the new suffix."""
    prefix = array_append("stem", col("ticker"))
    suffix = slice_after("rest", col("place"))
    return (
        df.select("*", posexplode("rest").alias("place", "ticker"))
        .groupBy(prefix.alias("stem"), suffix.alias("rest"))
        .agg(F.sum("weight").alias("weight"))
    )


def _mine_supersets(suffixes: DataFrame, min_support: int, max_sets: int) -> DataFrame:
    """Return the frequent supersets of each prefix, or the prefix with a null count if they exceed `max_sets`.

    Each ticker is represented as a bitmap of the prefix's suffixes that contain it.
    """

    def mine_prefix(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        rows_by_ticker = defaultdict(list)
        for row_index, suffix in enumerate(group["rest"].to_pylist()):
            for ticker in suffix:
                rows_by_ticker[ticker].append(row_index)
        bitmaps = [
            (ticker, _to_bitmap(row_indices))
            for ticker, row_indices in rows_by_ticker.items()
        ]
        prefix = key[0].as_py()
        itemsets = list(
            islice(
                _iter_frequent_supersets(
                    prefix,
                    bitmaps,
                    _make_support_counter(group["weight"].to_numpy()),
                    min_support,
                ),
                max_sets + 1,
            )
        )
        schema = pa.schema({"stem": pa.list_(pa.string()), "portfolios": pa.int64()})
        yield pa.RecordBatch.from_pylist(
            itemsets if len(itemsets) <= max_sets else [{"stem": prefix}], schema
        )

    by_prefix = suffixes.repartition(
        get_shuffle_partitions(suffixes.sparkSession), "stem"
    ).groupBy("stem")
    return by_prefix.applyInArrow(mine_prefix, "stem ARRAY<STRING>, portfolios BIGINT")


def _iter_frequent_supersets(
    prefix: list[str],
    bitmaps: list[tuple[str, int]],
    count_support: Callable[[int], int],
    min_support: int,
) -> Iterator[dict]:
    frequent = [
        (ticker, bitmap, support)
        for ticker, bitmap in bitmaps
        if (support := count_support(bitmap)) >= min_support
    ]
    for index, (ticker, bitmap, support) in enumerate(frequent):
        yield {"stem": [*prefix, ticker], "portfolios": support}
        intersections = [
            (other_ticker, bitmap & other_bitmap)
            for other_ticker, other_bitmap, _ in frequent[index + 1 :]
        ]
        yield from _iter_frequent_supersets(
            [*prefix, ticker], intersections, count_support, min_support
        )


def _make_support_counter(weights: np.ndarray) -> Callable[[int], int]:
    """Return a function that sums the weights of the rows in a bitmap, one bit plane of the weights at a time."""
    bit_planes = [
        (bit, _to_bitmap(np.flatnonzero(weights >> bit & 1)))
        for bit in range(int(max(weights)).bit_length())
    ]
    return lambda bitmap: sum(
        [(bitmap & plane).bit_count() << bit for bit, plane in bit_planes]
    )


def _to_bitmap(row_indices: list[int] | np.ndarray) -> int:
    return int.from_bytes(
        np.packbits(np.bincount(row_indices), bitorder="little").tobytes(), "little"
    )
