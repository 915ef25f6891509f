"""Rankings, top-N and bottom-N lists, and running totals over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    least,
    lit,
    row_number,
    spark_partition_id,
    stack,
)

from lotwise.functions.numbers import or_zero
from lotwise.operators.skew import find_hot_keys, join_lookup
from lotwise.workspace import materialize

TOP_N_MOVERS = 3


def return_desc_window(
    group_cols: Sequence[str], tiebreakers: Sequence[str]
) -> WindowSpec:
    """Build a window over each group, ordered by descending return (nulls last) and then by `tiebreakers`."""
    return Window.partitionBy(*group_cols).orderBy(
        desc_nulls_last("return_pct"), *tiebreakers
    )


def rank_by_return(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreakers: Sequence[str],
    split_groups: bool = False,
) -> DataFrame:
    """Add `rank`, starting at 1 for each group's highest return. With `split_groups`, each group is ranked across tasks."""
    if split_groups:
        return add_running_counts_by_return(
            df, group_cols, tiebreakers, {"rank": lit(True)}
        )
    return df.withColumn(
        "rank", row_number().over(return_desc_window(group_cols, tiebreakers))
    )


def rank_from_both_ends(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreakers: Sequence[str],
    split_groups: bool = False,
) -> DataFrame:
    """Drop rows with a null return and add `rank` and `rank_from_end` using a single sort."""
    non_null = df.filter(col("return_pct").isNotNull())
    if split_groups:
        ranked = rank_by_return(non_null, group_cols, tiebreakers, split_groups)
        ranked = join_lookup(
            ranked,
            ranked.groupBy(*group_cols).agg(count("*").alias("_size")),
            group_cols,
        )
    else:
        rank_window = return_desc_window(group_cols, tiebreakers)
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = non_null.withColumns(
            {
                "rank": row_number().over(rank_window),
                "_size": count("*").over(unbounded_window),
            }
        )
    return ranked.withColumn(
        "rank_from_end", (col("_size") - col("rank") + 1).cast("int")
    ).drop("_size")


def add_running_counts_by_return(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreakers: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add a running count of the rows matching each condition, per group in descending return order."""
    indicators = {
        f"_{name}": condition.eqNullSafe(True).cast("int")
        for name, condition in conditions.items()
    }
    order_cols = [desc_nulls_last("return_pct"), *tiebreakers]
    running_counts = add_running_totals(
        df.withColumns(indicators),
        group_cols,
        order_cols,
        {name: f"_{name}" for name in conditions},
    )
    return running_counts.select(
        *df.columns, *(col(name).cast("int") for name in conditions)
    )


def top_gainers(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreakers: Sequence[str],
    n: int = TOP_N_MOVERS,
) -> DataFrame:
    """Select the `n` highest non-null returns per group, regardless of sign. Each task shuffles only its local top `n`."""
    return rank_by_return(
        df.filter(col("return_pct").isNotNull()), group_cols, tiebreakers
    ).filter(col("rank") <= n)


def top_losers(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreakers: Sequence[str],
    n: int = TOP_N_MOVERS,
) -> DataFrame:
    """Select the `n` lowest non-null returns per group, ranked in the exact reverse of the `top_gainers` order."""
    ascending_window = Window.partitionBy(*group_cols).orderBy(
        "return_pct", *map(desc, tiebreakers)
    )
    ranked = df.filter(col("return_pct").isNotNull()).withColumn(
        "rank", row_number().over(ascending_window)
    )
    return ranked.filter(col("rank") <= n)


def get_top_movers(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreakers: Sequence[str],
    n: int = TOP_N_MOVERS,
    split_groups: bool = False,
) -> DataFrame:
    """Return the rows of `top_gainers` and `top_losers`, labelled by `side`.

    When a group fits in one task, both sides come from a single sort. With `split_groups`, each side is limited
    separately, because only then does each task that holds part of a group shuffle at most `n` of its rows.
    """
    if split_groups:
        gainers = top_gainers(df, group_cols, tiebreakers, n)
        losers = top_losers(df, group_cols, tiebreakers, n)
        return gainers.withColumn("side", lit("gainer")).union(
            losers.withColumn("side", lit("loser"))
        )
    stacked_ranks = stack(
        lit(2), "rank", lit("gainer"), "rank_from_end", lit("loser")
    ).alias("rank", "side")
    movers = rank_from_both_ends(df, group_cols, tiebreakers).filter(
        least("rank", "rank_from_end") <= n
    )
    return movers.select(*df.columns, stacked_ranks).filter(col("rank") <= n)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add cumulative sums within each group, ordered by `order_cols` and including the current row.

    `totals` maps each output column to the column it sums. A plain window would send a whole group to one task.
    Instead, rows are range-partitioned evenly, summed within each partition, and offset by the group's total
    from preceding partitions. End `order_cols` with a unique column so that ties can span partitions too.
    Sampling the range boundaries scans `df` an extra time; materialize it first if it is expensive to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_range"]

    subtotals = partitioned.groupBy(*partition_cols).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        *partition_cols,
        count("*").over(preceding_window).alias("_earlier"),
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    offsets = broadcast(offsets.filter(col("_earlier") > 0).drop("_earlier"))
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: or_zero(name) + F.sum(column).over(running_window)
        for name, column in totals.items()
    }
    return (
        partitioned.join(offsets, partition_cols, "left")
        .withColumns(running_totals)
        .drop("_range")
    )


def add_row_number_by_key(
    df: DataFrame, key_col: str, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, a 1-based row number per key. Hot keys are numbered across tasks; detecting them scans `df` twice."""
    hot_keys = find_hot_keys(df, key_col)
    is_hot = col(key_col).isin(hot_keys).eqNullSafe(True)
    numbered = df.filter(~is_hot).withColumn(
        "place", row_number().over(Window.partitionBy(key_col).orderBy(*order_cols))
    )
    if not hot_keys:
        return numbered
    hot_numbered = add_running_totals(
        df.filter(is_hot).withColumn("_one", lit(1)),
        [key_col],
        order_cols,
        {"place": "_one"},
    )
    return numbered.unionByName(hot_numbered.drop("_one"))


def add_global_row_number(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add `place`, a 1-based global row number ordered by `order_cols`, without shuffling to a single partition."""
    return add_running_totals(
        df.withColumn("_one", lit(1)), ["_one"], order_cols, {"place": "_one"}
    ).drop("_one")
