"""Build one array of daily returns per symbol. Array length depends on the history, not the number of symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from lotwise.operators.calendar import build_day_index
from lotwise.operators.prices import daily_returns
from lotwise.workspace import materialize

# Correlations from a shorter history are mostly noise.
MIN_CORRELATION_RETURNS = 60


def build_return_series(quotes: DataFrame, min_returns: int) -> DataFrame:
    """Return `symbol, series` for symbols with at least `min_returns` daily returns.

    Each series has an entry for every date on which any symbol has a return. Missing returns are filled with 0.
    """
    returns = daily_returns(quotes)
    observations = col("known")

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        previous_day = coalesce(get(observations, index - 1).day_no, lit(-1))
        return array_append(
            array_repeat(lit(0.0), entry.day_no - previous_day - 1), entry.daily_return
        )

    trailing_zeros = array_repeat(
        lit(0.0), col("day_count") - element_at(observations, -1).day_no - 1
    )
    return (
        returns.join(build_day_index(returns), "trade_date")
        .groupBy("symbol", "day_count")
        .agg(sort_array(collect_list(struct("day_no", "daily_return"))).alias("known"))
        .filter(array_size(observations) >= min_returns)
        .select(
            "symbol",
            concat(
                flatten(transform(observations, pad_preceding_gap)), trailing_zeros
            ).alias("series"),
        )
    )


def build_standardised_series(quotes: DataFrame) -> DataFrame:
    """Return the non-constant series, mean-centred and L2-normalised so that dot products equal correlations."""

    def standardise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = to_matrix(batch["series"])
            has_variance = np.ptp(series, axis=1) > 0
            centred = series[has_variance] - series[has_variance].mean(
                axis=1, keepdims=True
            )
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].filter(has_variance),
                    "series": to_lists(normalise_rows(centred)),
                }
            )

    series = build_return_series(quotes, MIN_CORRELATION_RETURNS)
    return materialize(
        series.mapInArrow(standardise, "symbol STRING, series ARRAY<DOUBLE>")
    )


def l2_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute L2 norms of non-zero vectors along the last axis, rescaling to avoid overflow from outlier prices."""
    max_abs = np.abs(matrix).max(axis=-1)
    return max_abs * np.linalg.norm(matrix / max_abs[..., None], axis=-1)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each vector along the last axis to unit L2 norm."""
    return matrix / l2_norms(matrix)[..., None]


def to_matrix(list_array: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
