"""Compression-based quality scoring: classify a text by which class's dictionary compresses it better.

One zstandard dictionary is trained on good examples and one on bad examples. The bytes saved by the good dictionary,
normalized by text length, are mapped to a probability by a logistic regression fitted on a held-out calibration set.
Scoring broadcasts both dictionaries and requires no shuffle.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from lotwise.llm.batches import broadcast, make_chunked_udf
from lotwise.llm.labelled import sample_labelled_docs, sigmoid
from lotwise.llm.words import as_bytes

MAX_EXAMPLES = 20_000
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3

# Compress texts in independent blocks; otherwise a long text would mostly match itself instead of the dictionary.
BLOCK_BYTES = 1024

# For texts of a few kilobytes, this meets zstandard's recommended training set size of 100x the dictionary size.
DICTIONARY_EXAMPLES = 4000

# One in this many examples is held out from dictionary training for calibration.
CALIBRATION_SHARE = 3

# Text length that carries the same weight as the prior. Short texts give little signal, so they shrink toward it.
PRIOR_BYTES = 256


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier: two compression dictionaries and calibration coefficients for the `evidence` features."""

    bad_dictionary: bytes
    good_dictionary: bytes
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        dictionary_bytes: int = DICTIONARY_BYTES,
        dictionary_examples: int = DICTIONARY_EXAMPLES,
    ) -> "QualityModel":
        """Fit the model on at most `max_examples` labelled documents. With no examples, every text scores 0.5.

        A third of the examples are held out for calibration. Each dictionary is trained in a single process on the
        full texts of at most `dictionary_examples` of the rest; lower that limit if the labelled texts are very long.
        """
        examples = sample_labelled_docs(docs, labels, label_col, max_examples)
        is_calibration = pmod(xxhash64("text"), lit(CALIBRATION_SHARE)) == 0
        train_by_label = (
            examples.filter(~is_calibration & (col("label") == value))
            for value in (0, 1)
        )
        uncalibrated = cls(
            *(
                _train_dictionary(df, dictionary_bytes, dictionary_examples)
                for df in train_by_label
            )
        )

        model_bc = broadcast(docs.sparkSession, uncalibrated)
        feature_udf = make_chunked_udf(
            lambda texts: pa.array(model_bc.value.evidence(texts).tolist()),
            "ARRAY<DOUBLE>",
        )
        rows = sorted(
            examples.filter(is_calibration)
            .select(feature_udf("text"), "label")
            .collect()
        )
        features = np.array([row[0] for row in rows]).reshape(
            -1, len(uncalibrated.calibration)
        )
        return replace(
            uncalibrated,
            calibration=_fit_platt_scaling(
                features, np.array([row[1] for row in rows])
            ),
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each text is good. Null and empty texts get the calibrated prior."""
        model_bc = broadcast(docs.sparkSession, replace(self))
        score_udf = make_chunked_udf(
            lambda texts: pa.array(model_bc.value.probabilities(texts)), "DOUBLE"
        )
        return docs.withColumn(output_col, score_udf("text"))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the quality scores for a batch of texts."""
        return sigmoid((self.evidence(texts) * self.calibration).sum(axis=1))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: percent saved by the good dictionary, weight relative to the prior, intercept."""
        bad, good = self._compressors
        features = []
        for text in as_bytes(texts):
            blocks = (
                text[start : start + BLOCK_BYTES]
                for start in range(0, len(text), BLOCK_BYTES)
            )
            bytes_saved = sum(
                len(bad.compress(block)) - len(good.compress(block)) for block in blocks
            )
            features.append(
                (
                    100 * bytes_saved / (len(text) + PRIOR_BYTES),
                    len(text) / (len(text) + PRIOR_BYTES),
                    1.0,
                )
            )
        return np.array(features)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
            )
            for dictionary in (self.bad_dictionary, self.good_dictionary)
        ]


def _train_dictionary(
    examples: DataFrame, dictionary_bytes: int, max_examples: int
) -> bytes:
    """Train a dictionary on all blocks of a sample, ordered by hash so that no long text dominates any part of it."""
    block_starts = sequence(lit(1), length("data"), lit(BLOCK_BYTES))
    sample = (
        examples.orderBy(xxhash64("text"))
        .limit(max_examples)
        .select(col("text").cast("binary").alias("data"))
        .filter(length("data") > 0)
        .withColumn("start", explode(block_starts))
        .select(substring("data", "start", BLOCK_BYTES).alias("block"))
        .orderBy(xxhash64("block"))
    )
    blocks = sample.toArrow()["block"].to_pylist()
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, blocks, k=200, d=8, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the raw text as the dictionary.
        return b"".join(blocks)[-dictionary_bytes:]


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.01
) -> tuple[float, ...]:
    """Fit a logistic regression on Platt's smoothed targets, which keep the coefficients finite on separable data."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty * coefficients @ coefficients / 2

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        newton_step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + l2_penalty * weights
        )
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(8)), key=loss
        )
    return tuple(weights.tolist())
