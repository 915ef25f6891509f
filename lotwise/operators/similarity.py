"""Find portfolios with nearly the same tickers using an exact Jaccard set-similarity join.

Uses the extended prefix filter of Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012).
With every set sorted by ascending ticker frequency, the first few tickers that two similar sets share must fall in
a short prefix of both. Sets are joined only on such combinations, so a universally held ticker yields no candidates.
The filter has no false negatives, and every candidate pair is then verified against the full sets.
"""

import math
from fractions import Fraction
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from lotwise.operators.copies import (
    FINGERPRINT_COLUMNS,
    expand_matches_to_duplicates,
    fingerprint_aggs,
    group_duplicates,
)
from lotwise.operators.holdings import count_holders, distinct_tickers
from lotwise.operators.ranking import add_row_number_by_key
from lotwise.operators.skew import join_lookup
from lotwise.operators.tiles import split_into_tiles, slice_after
from lotwise.session import get_shuffle_partitions
from lotwise.workspace import materialize

MIN_SIMILARITY = Fraction(4, 5)
MIN_TICKERS = 5

# Maximum fraction of unshared tickers in the smaller and the larger set of a similar pair.
SMALLER_SLACK = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
LARGER_SLACK = 1 - MIN_SIMILARITY

# (min size, max size, tickers per signature), by size of the smaller set. Small sets may hold only popular tickers
# and need wider signatures; large sets have rare tickers and would generate too many combinations.
SIGNATURE_WIDTHS = [(MIN_TICKERS, 16, 4), (17, 64, 2), (65, math.inf, 1)]

# Number of largest sets checked for size outliers. All other sets are kept.
LARGEST_SETS_TO_CHECK = 100


def find_similar_portfolios(positions: DataFrame) -> DataFrame:
    """Find all pairs of portfolios with at least five tickers each and a Jaccard similarity of at least 0.8."""
    portfolio_tickers = materialize(distinct_tickers(positions))
    fingerprints = (
        portfolio_tickers.groupBy("portfolio_id")
        .agg(*fingerprint_aggs("ticker"))
        .filter(col("size") >= MIN_TICKERS)
    )
    duplicate_groups = materialize(
        group_duplicates(fingerprints, "portfolio_id", FINGERPRINT_COLUMNS).drop(
            *FINGERPRINT_COLUMNS[1:]
        )
    )
    canonical_sets = duplicate_groups.filter(col("portfolio_id") == col("original"))

    candidates = _generate_candidate_pairs(
        _select_rarest_tickers(
            portfolio_tickers,
            _drop_size_outliers(canonical_sets.select("portfolio_id", "size")),
        )
    )
    shared_count = col("shared")
    matches = (
        candidates.join(portfolio_tickers.toDF("first", "ticker"), "first")
        .join(
            portfolio_tickers.toDF("second", "ticker"),
            ["second", "ticker"],
            "left_semi",
        )
        .groupBy("first", "second", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(
            _meets_min_share(shared_count, MIN_SIMILARITY, col("sizes") - shared_count)
        )
        .select(
            "first",
            "second",
            shared_count,
            (shared_count / (col("sizes") - shared_count)).alias("similarity"),
        )
    )
    exact_matches = canonical_sets.filter(col("copies") > 1).select(
        "portfolio_id", "original", "size", lit(1.0)
    )
    return expand_matches_to_duplicates(
        matches.union(exact_matches), duplicate_groups, "portfolio_id"
    ).select(
        col("first").alias("portfolio_a"),
        col("second").alias("portfolio_b"),
        "shared",
        "similarity",
    )


def _drop_size_outliers(ticker_sets: DataFrame) -> DataFrame:
    """Drop sets that are too large to be similar to any other, to avoid sorting them."""
    sizes = [
        row["size"]
        for row in ticker_sets.orderBy(desc("size")).take(LARGEST_SETS_TO_CHECK)
    ]
    matchable_sizes = (
        size
        for size, next_size in pairwise(sizes)
        if next_size >= MIN_SIMILARITY * size
    )
    return ticker_sets.filter(
        col("size") <= next(matchable_sizes, min(sizes, default=0))
    )


def _select_rarest_tickers(
    portfolio_tickers: DataFrame, ticker_sets: DataFrame
) -> DataFrame:
    """Build each set's prefix, `rarest`: the ticker hashes a signature can use, in ascending frequency order."""
    with_holder_counts = materialize(
        join_lookup(portfolio_tickers, count_holders(portfolio_tickers), "ticker").join(
            ticker_sets, "portfolio_id"
        )
    )
    max_width = max(width for _, _, width in SIGNATURE_WIDTHS)
    return materialize(
        add_row_number_by_key(with_holder_counts, "portfolio_id", ["holders", "ticker"])
        .filter(col("place") <= _max_unshared_tickers(LARGER_SLACK) + max_width)
        .groupBy("portfolio_id", "size")
        .agg(
            sort_array(collect_list(struct("place", xxhash64("ticker").alias("id"))))[
                "id"
            ].alias("rarest")
        )
    )


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return the distinct pairs of sets that share a signature and are close enough in size to be similar."""
    size = col("size")
    smaller_dfs, larger_dfs = [], []
    for min_size, max_size, width in SIGNATURE_WIDTHS:
        smaller_dfs.append(
            _generate_signatures(
                prefixes.filter(size.between(min_size, max_size)), width, SMALLER_SLACK
            )
        )
        larger_prefixes = prefixes.filter(
            size.between(min_size, float(max_size / MIN_SIMILARITY))
        )
        larger_dfs.append(_generate_signatures(larger_prefixes, width, LARGER_SLACK))
    smaller_signatures = materialize(reduce(DataFrame.union, smaller_dfs))
    larger_signatures = reduce(DataFrame.union, larger_dfs).withColumnRenamed(
        "set", "larger"
    )

    # Portfolios that track the same model portfolio share signatures. Tile these hot keys to spread them across tasks.
    signature_counts = smaller_signatures.groupBy("signature").count()
    tiles = split_into_tiles(
        join_lookup(smaller_signatures, signature_counts, "signature"),
        ["signature"],
        "set",
        "count",
    )
    smaller = col("smaller")
    larger = col("larger")
    return (
        join_lookup(larger_signatures, tiles, "signature")
        .repartition(get_shuffle_partitions(prefixes.sparkSession), "larger")
        .withColumn("smaller", explode("members"))
        .filter(
            (smaller < larger)
            & _meets_min_share(smaller["size"], MIN_SIMILARITY, larger["size"])
        )
        .select("smaller", "larger")
        .distinct()
        .select(
            smaller.portfolio_id, larger.portfolio_id, smaller["size"] + larger["size"]
        )
        .toDF("first", "second", "sizes")
    )


def _generate_signatures(prefixes: DataFrame, width: int, slack: Fraction) -> DataFrame:
    """Hash each combination of `width` prefix tickers that could be the first ones shared with a similar set."""
    signatures = prefixes.withColumns(
        {
            "rarest": F.slice("rarest", 1, _max_unshared_tickers(slack) + width),
            "signature": lit(width).cast("long"),
        }
    )
    for _ in range(width):
        signatures = signatures.select(
            "*", posexplode("rarest").alias("place", "id")
        ).select(
            "portfolio_id",
            "size",
            slice_after("rarest", col("place")).alias("rarest"),
            xxhash64("signature", "id").alias("signature"),
        )
    return signatures.select(struct("size", "portfolio_id").alias("set"), "signature")


def _max_unshared_tickers(slack: Fraction) -> Column:
    return expr(f"int(size * {slack.numerator} div {slack.denominator})")


def _meets_min_share(count: Column, min_share: Fraction, total: Column) -> Column:
    return count * min_share.denominator >= total * min_share.numerator
