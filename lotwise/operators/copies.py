"""Detect exact duplicates by fingerprint, without collecting a portfolio's rows in one place."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from lotwise.functions.numbers import finite
from lotwise.operators.holdings import filter_lots_with_ticker
from lotwise.operators.skew import join_lookup
from lotwise.operators.tiles import (
    split_into_tiles,
    explode_tile_pairs,
    generate_pairs_within_tiles,
)
from lotwise.workspace import materialize

FINGERPRINT_COLUMNS = ["size", "hash_1", "hash_2", "hash_3"]


def fingerprint_aggs(*columns: Column | str) -> list[Column]:
    """Return aggregates that fingerprint an unordered multiset of rows: its size and three sums of 64-bit hashes."""
    size_col, *hash_cols = FINGERPRINT_COLUMNS
    hash_sums = (
        F.sum(xxhash64(lit(name), *columns).cast("decimal(20, 0)")).alias(name)
        for name in hash_cols
    )
    return [count("*").alias(size_col), *hash_sums]


def group_duplicates(
    df: DataFrame, id_col: str, content_cols: Sequence[str]
) -> DataFrame:
    """Add the canonical (smallest) id as `original` and the group size as `copies`, grouping by `content_cols`."""
    groups = df.groupBy(*content_cols).agg(
        F.min(id_col).alias("original"), count("*").alias("copies")
    )
    return join_lookup(df, groups, content_cols)


def find_duplicate_portfolios(positions: DataFrame) -> DataFrame:
    """Return portfolios whose lots exactly match another portfolio's, ignoring broker and account."""
    fingerprints = (
        filter_lots_with_ticker(positions)
        .groupBy("portfolio_id")
        .agg(*fingerprint_aggs("ticker", "asset_type", finite("quantity")))
    )
    return (
        group_duplicates(fingerprints, "portfolio_id", FINGERPRINT_COLUMNS)
        .filter(col("copies") > 1)
        .select(
            "portfolio_id",
            col("original").alias("first_portfolio_id"),
            "copies",
            col("size").alias("lots"),
        )
    )


def expand_matches_to_duplicates(
    matches: DataFrame, duplicate_groups: DataFrame, id_col: str
) -> DataFrame:
    """Expand matches between canonical ids (`first`, `second`) to all members of their duplicate groups.

    Searching only canonical ids means duplicates add to the output size but not to the search cost. A self-match
    expands to all pairs within its group. `duplicate_groups` is the output of `group_duplicates`.
    """
    tiles = materialize(
        split_into_tiles(duplicate_groups, ["original"], id_col, "copies").select(
            "original", "tile", "members"
        )
    )
    first_tile = col("first_tile")
    second_tile = col("second_tile")
    tile_pairs = materialize(
        matches.join(tiles.toDF("first", "first_tile", "members"), "first")
        .join(tiles.toDF("second", "second_tile", "others"), "second")
        .filter((col("first") != col("second")) | (first_tile <= second_tile))
        .withColumn(
            "is_one_tile", (col("first") == col("second")) & (first_tile == second_tile)
        )
        .drop("first", "second", "first_tile", "second_tile")
    )
    intra_tile_pairs = generate_pairs_within_tiles(
        tile_pairs.filter("is_one_tile").drop("others")
    )
    return (
        explode_tile_pairs(tile_pairs.filter("NOT is_one_tile"))
        .unionByName(intra_tile_pairs)
        .drop("is_one_tile")
    )
