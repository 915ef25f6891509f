"""Split groups into tiles for the few operators that produce pairwise output.

A tile is a hash bucket of about `TILE_SIZE` members of a group. The unit of work is a pair of tiles, so memory and
time per task are independent of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from lotwise.session import get_shuffle_partitions

TILE_SIZE = 256


def split_into_tiles(
    members: DataFrame, group_cols: Sequence[str], member_col: str, size: str
) -> DataFrame:
    """Return one row per tile: `group_cols`, the zero-based `tile`, the group's number of `tiles`, and sorted `members`.

    `size` names the column that holds the member count of the row's group.
    """
    return (
        members.withColumn("tiles", ceil(col(size) / TILE_SIZE))
        .groupBy(
            *group_cols, "tiles", pmod(xxhash64(member_col), col("tiles")).alias("tile")
        )
        .agg(sort_array(collect_list(member_col)).alias("members"))
    )


def generate_pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    """Generate all member pairs within each tile as `first` and `second` in sort order, keeping the other columns."""
    return (
        _repartition_tiles(tiles, "members")
        .select("*", posexplode("members").alias("place", "first"))
        .withColumn("second", explode(slice_after("members", col("place"))))
        .drop("members", "place")
    )


def generate_pairs_between_tiles(
    tiles: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Generate all member pairs across different tiles of the same group. Single-tile groups produce no rows."""
    multi_tile_groups = tiles.filter(col("tiles") > 1)
    earlier_tile_ids = explode(sequence(lit(0), col("tile") - 1))
    later_tiles = multi_tile_groups.filter(col("tile") > 0).select(
        *group_cols, col("members").alias("others"), earlier_tile_ids.alias("tile")
    )
    return explode_tile_pairs(
        multi_tile_groups.join(later_tiles, [*group_cols, "tile"]).drop("tile", "tiles")
    )


def explode_tile_pairs(tile_pairs: DataFrame) -> DataFrame:
    """Explode `members` and `others` into their Cartesian product, as `first` and `second` in sort order."""
    return (
        _repartition_tiles(tile_pairs, "members", "others")
        .withColumn("members", explode("members"))
        .withColumn("others", explode("others"))
        .withColumns(
            {
                "first": least("members", "others"),
                "second": greatest("members", "others"),
            }
        )
        .drop("members", "others")
    )


def slice_after(array_col: str, place: Column) -> Column:
    """Return the array elements after the zero-based index `place`."""
    return F.slice(array_col, place + 2, array_size(array_col))


def _repartition_tiles(tiles: DataFrame, *array_cols: str) -> DataFrame:
    """Repartition to a fixed count to prevent AQE coalescing, since tiles are small but expensive to process."""
    return tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *array_cols)
