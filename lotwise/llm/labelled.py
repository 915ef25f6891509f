"""Sampling and holdout splits for the classifiers' labelled training data."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)

from lotwise.workspace import materialize

FOLDS = 5


def is_held_out(fold: int = 0) -> Column:
    """Return whether `doc_id` is in the given evaluation fold (one fifth of all ids). False for null ids."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text, label` for at most `max_examples` labelled ids, sampled deterministically by hash.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels. Rows are deduplicated on text and label.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    # Prefilter to ids with a hash low enough to be sampled, so the shuffle size is independent of the label count.
    expected_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * valid_labels.agg(
        approx_count_distinct("doc_id")
    ).first()[0]
    sampled_labels = (
        valid_labels.filter(expected_rank <= 2 * max_examples + 100)
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter(col("label") == col("highest"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return materialize(
        examples.select(coalesce("text", lit("")).alias("text"), "label").distinct()
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))
