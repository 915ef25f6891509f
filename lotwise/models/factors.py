"""Extract common factors from daily returns using PCA of the symbol correlation matrix.

The symbols-by-symbols matrix is never built. It has the same non-zero eigenvalues as the days-by-days Gram
matrix, whose size depends only on the length of the history. The Gram matrix is summed across tasks and
decomposed once on the driver, and executors then project each series onto its eigenvectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit, max_by, posexplode, signum

from lotwise.models.series import build_standardised_series, to_lists, to_matrix

NUM_FACTORS = 3
RESULT_SCHEMA = "symbol STRING, factor INT, loading DOUBLE, variance_share DOUBLE"


def compute_factor_loadings(
    quotes: DataFrame, num_factors: int = NUM_FACTORS
) -> DataFrame:
    """Return each symbol's loadings on the top factors, signed so a factor's largest-magnitude loading is positive."""
    series = build_standardised_series(quotes)
    num_symbols = series.count()
    if not num_symbols:
        return quotes.sparkSession.createDataFrame([], RESULT_SCHEMA)
    eigenvalues, eigenvectors = np.linalg.eigh(_compute_gram_matrix(series))
    top_indices = np.argsort(-eigenvalues)[: min(num_factors, num_symbols)]
    components = eigenvectors[:, top_indices]
    variance_shares = np.maximum(eigenvalues[top_indices], 0) / num_symbols

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = to_matrix(batch["series"]) @ components
            yield pa.record_batch(
                {"symbol": batch["symbol"], "loadings": to_lists(loadings)}
            )

    loadings = series.mapInArrow(
        project, "symbol STRING, loadings ARRAY<DOUBLE>"
    ).select("symbol", posexplode("loadings").alias("place", "loading"))
    signs = loadings.groupBy("place").agg(
        signum(max_by("loading", F.abs("loading"))).alias("sign")
    )
    # Safe to broadcast: `signs` has one row per factor.
    return loadings.join(broadcast(signs), "place").select(
        "symbol",
        (col("place") + 1).alias("factor"),
        (col("loading") * col("sign")).alias("loading"),
        get(lit(variance_shares.tolist()), "place").alias("variance_share"),
    )


def _compute_gram_matrix(series: DataFrame) -> np.ndarray:
    """Compute the days-by-days Gram matrix by summing the outer product of each series with itself."""

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            block.T @ block
            for block in (to_matrix(batch["series"]) for batch in batches)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"day": np.arange(len(total)), "products": to_lists(total)}
            )

    partial_sums = series.mapInArrow(
        compute_partial_sum, "day BIGINT, products ARRAY<DOUBLE>"
    )
    rows = dict(
        partial_sums.groupBy("day")
        .agg(Summarizer.sum(array_to_vector("products")))
        .collect()
    )
    return np.array([rows[day].toArray() for day in range(len(rows))])
