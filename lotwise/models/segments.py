"""Segment portfolios into investment styles by clustering their asset allocations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, when

from lotwise.operators.risk import current_values
from lotwise.workspace import materialize

# Maps the share column of each main asset type to its sheet name.
ASSET_TYPES = {
    "stock_share": "Acoes",
    "fii_share": "FII",
    "bdr_share": "BDR",
    "etf_share": "ETF",
}

NUM_SEGMENTS = 5
NUM_STARTS = 3

# K-means has converged once the centroids move by less than 0.1 percentage points.
CONVERGENCE_TOLERANCE = 1e-3


def compute_asset_mix(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the share of each portfolio's current long value in each main asset type and in all others combined."""
    asset_type = col("asset_type")
    conditions = {
        share_col: asset_type == name for share_col, name in ASSET_TYPES.items()
    }
    conditions["other_share"] = ~asset_type.isin(*ASSET_TYPES.values())
    share_exprs = (
        (F.sum(when(condition, col("value")).otherwise(0)) / F.sum("value")).alias(
            share_col
        )
        for share_col, condition in conditions.items()
    )
    return (
        current_values(positions, quotes, "asset_type")
        .groupBy("portfolio_id")
        .agg(*share_exprs)
    )


def portfolio_segments(
    asset_mix: DataFrame, num_segments: int = NUM_SEGMENTS, num_starts: int = NUM_STARTS
) -> DataFrame:
    """Add `segment` to the output of `compute_asset_mix`, numbered from 1 by descending stock share.

    K-means can converge to a poor local optimum, so the best of several runs is kept. If there are at most
    `num_segments` distinct mixes, each gets its own segment.
    """
    share_cols = [column for column in asset_mix.columns if column != "portfolio_id"]
    # Every iteration reads the points, so rebalance them into appropriately sized partitions and materialize them.
    points = materialize(
        asset_mix.hint("rebalance", "portfolio_id").withColumn(
            "features", array_to_vector(array(share_cols))
        )
    )
    distinct_mixes = sorted(
        points.select(share_cols).distinct().take(num_segments + 1), reverse=True
    )
    if len(distinct_mixes) <= num_segments:
        segment_mixes = lit([list(mix) for mix in distinct_mixes]).cast(
            "array<array<double>>"
        )
        return points.select(
            *asset_mix.columns,
            array_position(segment_mixes, array(share_cols))
            .cast("int")
            .alias("segment")
        )

    # One init step per segment finds rare mixes among many duplicates. The block solver fails on tiny inputs.
    k_means = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=100,
        tol=CONVERGENCE_TOLERANCE,
        solver="row",
    )
    models = (k_means.setSeed(seed).fit(points) for seed in range(num_starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    cluster_order = sorted(
        range(len(centroids)), key=centroids.__getitem__, reverse=True
    )
    segment = array_position(lit(cluster_order), col("prediction")).cast("int")
    return best_model.transform(points).select(
        *asset_mix.columns, segment.alias("segment")
    )
