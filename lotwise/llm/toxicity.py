"""Toxicity scoring with logistic regression on hashed unigrams, bigrams and skip-grams.

Features are extracted from shards of the labelled sample in parallel, and Spark aggregates their counts. A single
task then runs the cheap FTRL-Proximal updates in a fixed order, so the model does not depend on partitioning.

A text's score is the maximum over its passages, and weights are non-negative. Benign context therefore cannot mask
abuse, and weak signals spread over a long benign text do not accumulate. Scoring broadcasts the weights and requires
no shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from lotwise.llm.batches import broadcast, make_chunked_udf, chunks, total_bytes
from lotwise.llm.ftrl import Example, FtrlOptimiser
from lotwise.llm.labelled import sample_labelled_docs, sigmoid
from lotwise.llm.words import (
    Characters,
    HashSet,
    distinct,
    mix64,
    bounds_to_segment_ids,
)
from lotwise.workspace import materialize

MAX_EXAMPLES = 30_000
SHARD_BYTES = 8 * 1024 * 1024

# Training broadcasts 8 bytes per feature.
MAX_FEATURES = 1 << 23

# Distance 1 gives the bigrams, the others the skip-grams. The top bit of a feature's hash marks it as a pair.
PAIR_DISTANCES = (1, 2, 3)
PAIR_BIT = np.uint64(1 << 63)

# Each word appears in six pairs, so pairs are downweighted to keep them from dominating the unigram.
PAIR_VALUE = 0.25

# The minimum number of toxic examples containing a feature, and the pseudo-count used to smooth its counts.
MIN_TOXIC_EXAMPLES = 2
PRIOR_EXAMPLES = 4

PASSAGE_WORDS = 250

# Weights are rounded to multiples of this so that sums are exact and scores do not depend on the rest of the batch.
WEIGHT_STEP = 2.0**-30

EPOCHS = 6
DROPOUT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted feature hashes, their non-zero weights, the intercept and the passage length."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    passage_words: int = PASSAGE_WORDS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
        optimiser: FtrlOptimiser = FtrlOptimiser(),
        shard_bytes: int = SHARD_BYTES,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityModel":
        """Train on at most `max_examples` labelled documents. With no examples, every text scores 0.5.

        Raises `ValueError` instead of dropping features if more than `max_features` recur in the toxic examples.
        """
        examples = sample_labelled_docs(docs, labels, label_col, max_examples)
        features = _select_frequent_features(
            examples.filter(col("label") == 1), max_features
        )
        shards = examples.repartition(
            max(1, math.ceil(total_bytes(examples) / shard_bytes))
        )
        encoded = materialize(_encode_examples(shards, features))
        feature_values = _compute_log_count_ratios(encoded, features)
        coefficients = _fit_weights(encoded, feature_values, optimiser)
        weights = coefficients[:-1] * feature_values
        return cls(
            features[weights != 0], weights[weights != 0], float(coefficients[-1])
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each text's toxicity probability, the maximum over all windows of `passage_words` consecutive words.

        A feature counts once per passage in which it starts. Null texts and texts without words use only the intercept.
        """
        return docs.withColumn(output_col, self._scorer(docs)("text"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below the threshold."""
        return docs.filter(self._scorer(docs)("text") < threshold)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a batch."""
        hashes, bounds = hash_features(texts)
        matched, feature_ids = self._vocabulary.find(hashes.ravel())
        order = np.argsort(feature_ids, kind="stable")
        size = bounds[-1] + 1
        word_pos = matched[order] % max(bounds[-1], 1)
        feature_ids = feature_ids[order]
        # An occurrence counts towards passages that contain it and start after the feature's previous occurrence.
        after_previous = np.where(
            np.diff(feature_ids, prepend=-1) == 0, np.roll(word_pos, 1) + 1, 0
        )
        text_start = bounds[bounds.searchsorted(word_pos, "right") - 1]
        first_passage = np.maximum.reduce(
            [word_pos - self.passage_words + 1, after_previous, text_start]
        )
        weights = np.round(self.weights[feature_ids] / WEIGHT_STEP) * WEIGHT_STEP
        passage_scores = np.cumsum(
            np.bincount(first_passage, weights, size)
            - np.bincount(word_pos + 1, weights, size)
        )
        return sigmoid(
            self.intercept
            + np.maximum.reduceat(passage_scores, bounds[:-1]) * (np.diff(bounds) > 0)
        )

    @cached_property
    def _vocabulary(self) -> HashSet:
        return HashSet(self.features)

    def _scorer(self, docs: DataFrame) -> Callable[[str], Column]:
        model_bc = broadcast(docs.sparkSession, replace(self))
        return make_chunked_udf(
            lambda texts: pa.array(model_bc.value.probabilities(texts)), "DOUBLE"
        )


def hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of feature hashes with one column per word, and the word offsets of the texts.

    Each column holds the word's unigram hash, then the hashes of the pairs it starts (0 where there is no pair).
    """
    characters = Characters.of(texts)
    words = characters.folded_words(characters.unspaced())[0]
    hashes = np.zeros((1 + len(PAIR_DISTANCES), len(words.starts)), np.uint64)
    hashes[0] = unigrams = words.hashes()
    text_ids = bounds_to_segment_ids(words.bounds)
    for row, distance in enumerate(PAIR_DISTANCES, start=1):
        pairs = (
            mix64(
                unigrams[:-distance] * np.uint64(2 * distance + 1) + unigrams[distance:]
            )
            | PAIR_BIT
        )
        hashes[row, :-distance] = pairs * (text_ids[:-distance] == text_ids[distance:])
    hashes[0] &= ~PAIR_BIT
    return hashes, words.bounds


def _select_frequent_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Return the sorted hashes of features that occur in at least `MIN_TOXIC_EXAMPLES` of the examples."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][part] for batch in batches for part in chunks(batch["text"])
        ):
            hashes, bounds = hash_features(texts)
            per_text = [
                distinct(rows[rows != 0]) for rows in np.split(hashes.T, bounds[1:-1])
            ]
            yield pa.record_batch({"feature": np.concatenate(per_text).view(np.int64)})

    counts = (
        examples.select("text")
        .mapInArrow(extract_features, "feature BIGINT")
        .groupBy("feature")
        .count()
    )
    frequent = materialize(
        counts.filter(col("count") >= MIN_TOXIC_EXAMPLES).select("feature")
    )
    if (n_features := frequent.count()) > limit:
        raise ValueError(
            f"{n_features} features recur in the toxic examples. Raise max_features or lower max_examples."
        )
    return np.sort(frequent.toArrow()["feature"].to_numpy().view(np.uint64))


def _encode_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each example as a deterministic pseudo-random `order`, its `label` and the feature indices `present`."""
    features_bc = broadcast(examples.sparkSession, features)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = HashSet(features_bc.value)
        for chunk in (
            batch[part] for batch in batches for part in chunks(batch["text"])
        ):
            text_ids, feature_ids = _find_feature_occurrences(chunk["text"], vocabulary)
            indices = np.split(
                feature_ids.astype(np.int32),
                text_ids.searchsorted(np.arange(1, len(chunk))),
            )
            yield _with_feature_indices(chunk, indices)

    with_order = examples.withColumn("order", xxhash64("text", "label"))
    return with_order.mapInArrow(encode, "order BIGINT, label INT, present BINARY")


def _with_feature_indices(
    examples: pa.RecordBatch, indices: list[np.ndarray]
) -> pa.RecordBatch:
    return examples.select(["order", "label"]).append_column(
        "present", [row.tobytes() for row in indices]
    )


def _decode_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, int]]:
    return (
        (np.frombuffer(row["present"], np.int32), row["label"])
        for batch in batches
        for row in batch.to_pylist()
    )


def _compute_log_count_ratios(examples: DataFrame, features: np.ndarray) -> np.ndarray:
    """Compute each feature's naive Bayes log-count ratio (Wang and Manning, ACL 2012), clipped to be non-negative.

    Using the ratio as the feature value lets the model learn a rare slur from few examples.
    """
    n_features = len(features)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra column holds the number of examples per label.
        counts = np.zeros((2, n_features + 1), np.int64)
        for indices, label in _decode_examples(batches):
            counts[label, np.append(indices, n_features)] += 1
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = examples.mapInArrow(count_partition, "place BIGINT, count BIGINT")
    totals = partial_counts.groupBy(col("place").cast("int")).agg(
        F.sum("count").cast("int")
    )
    counts = _collect_dense_vector(totals, 2 * (n_features + 1)).reshape(2, -1)
    class_priors = (counts[:, -1:] + 1) / (counts[:, -1].sum() + 2)
    log_benign, log_toxic = np.log(counts[:, :-1] / class_priors + PRIOR_EXAMPLES)
    return (
        np.maximum(log_toxic - log_benign, 0)
        / 3
        * np.where(features >= PAIR_BIT, PAIR_VALUE, 1)
    )


def _fit_weights(
    examples: DataFrame, feature_values: np.ndarray, optimiser: FtrlOptimiser
) -> np.ndarray:
    """Fit the model and return one coefficient per feature value, followed by the intercept."""
    values_bc = broadcast(examples.sparkSession, feature_values)
    n_features = len(feature_values)

    def drop_zero_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_feature_indices(
                batch,
                [
                    indices[values_bc.value[indices] > 0]
                    for indices, _ in _decode_examples([batch])
                ],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower_bounds = np.append(np.zeros(n_features), -np.inf)
        weights = optimiser.fit(
            _iter_training_examples(_decode_examples(batches), values_bc.value),
            n_features + 1,
            lower_bounds,
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    ordered = (
        examples.mapInArrow(drop_zero_features, examples.schema)
        .repartition(1)
        .sortWithinPartitions("order")
    )
    return _collect_dense_vector(
        ordered.mapInArrow(train, "place BIGINT, weight DOUBLE"), n_features + 1
    )


def _iter_training_examples(
    examples: Iterable[tuple[np.ndarray, int]], feature_values: np.ndarray
) -> Iterator[Example]:
    """Yield the examples for `EPOCHS` epochs, with their feature values and an intercept term.

    Slurs tend to co-occur and would split their weight, leaving none strong enough on its own. Feature dropout is
    therefore applied to toxic examples on every pass, always retaining one of the strongest features.
    """
    rng = np.random.default_rng(0)
    examples = [
        (np.append(feature_ids, len(feature_values)), label)
        for feature_ids, label in examples
    ]
    feature_values = np.append(feature_values, 1)
    for indices, label in examples * EPOCHS:
        if label and (n_features := len(indices) - 1):
            keep_mask = np.append(rng.random(n_features) >= DROPOUT, True)
            keep_mask[
                (
                    feature_values[indices[:-1]] * rng.uniform(0.7, 1, n_features)
                ).argmax()
            ] = True
            indices = indices[keep_mask]
        yield indices, feature_values[indices], label


def _collect_dense_vector(entries: DataFrame, size: int) -> np.ndarray:
    return np.bincount(
        *(column.to_numpy() for column in entries.toArrow().columns), size
    )


def _find_feature_occurrences(
    texts: pa.Array, vocabulary: HashSet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs for features in the vocabulary."""
    hashes, bounds = hash_features(texts)
    matched, feature_ids = vocabulary.find(hashes.ravel())
    pairs = distinct(
        bounds_to_segment_ids(bounds)[matched % max(bounds[-1], 1)] << 32 | feature_ids
    )
    return pairs >> 32, pairs & 0xFFFFFFFF
