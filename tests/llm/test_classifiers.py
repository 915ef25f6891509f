import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from lotwise.llm import queries
from lotwise.llm.ftrl import FtrlOptimiser
from lotwise.llm.labelled import sample_labelled_docs, sigmoid
from lotwise.llm.quality import QualityModel
from lotwise.llm.toxicity import ToxicityModel, hash_features
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    read_sample_rows,
    words,
)

VOCABULARY = words(0, 300)
CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 0.5),
    (queries.quality_scores, "quality", 0.3),
]


def ordinary(rng, count=60):
    return " ".join(rng.choices(VOCABULARY, k=count))


def fit(spark, kind, examples, **options):
    labels = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples)],
        "doc_id BIGINT, label INT",
    )
    return kind.fit(
        documents(spark, enumerate(text for text, _ in examples)),
        labels,
        "label",
        **options,
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "query, label, threshold", CLASSIFIERS, ids=["toxicity", "quality"]
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, threshold
):
    result = query(spark, sample_dir).toArrow()
    scored = result.to_pandas()
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", label))
    assert sorted(scored.doc_id) == sorted(
        row[0] for row in read_sample_rows(sample_dir, "documents", "doc_id")
    )
    assert list(scored.held_out) == list(map(is_held_out, scored.doc_id))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= threshold)).all()
    )

    test_set = scored[scored.held_out & scored.doc_id.isin(true_labels)]
    actual = test_set.doc_id.map(true_labels)
    assert (test_set.predicted != actual).mean() <= 0.5 * min(
        actual.mean(), 1 - actual.mean()
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labels.loc[labels.doc_id.map(is_held_out), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), result)


def test_learns_toxic_unigrams_bigrams_and_skip_grams_across_shards(spark):
    # Synthetic insults: a single word, and word pairs that are toxic only when close together and in this order.
    insults = ["GRUMBLE!", "soggy turnip", "dented {} kettle"]
    benign_phrases = [
        "turnip soggy",
        "kettle {} dented",
        "dented {} {} {} kettle",
        "{}",
    ]
    rng = random.Random(1)

    def make_example():
        template = rng.choice(insults + benign_phrases)
        phrase = template.format(*rng.sample(VOCABULARY, 3))
        return f"{ordinary(rng, 20)} {phrase} {ordinary(rng, 20)}", int(
            template in insults
        )

    model = fit(
        spark, ToxicityModel, [make_example() for _ in range(2000)], shard_bytes=400_000
    )
    texts, labels = zip(*(make_example() for _ in range(300)))
    assert ((model.probabilities(pa.array(texts)) >= 0.5) == labels).mean() >= 0.97
    assert len(model.weights) < 500

    padding = ordinary(rng, 50_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([padding, f"{padding} grumble"])
    )
    assert clean_score < 0.5 <= toxic_score


def test_toxicity_scores_match_brute_force_max_over_passages(spark, sample_dir):
    model = queries.train_toxicity_model(spark, sample_dir)
    weights = dict(zip(model.features.tolist(), model.weights.tolist()))
    scores = dict(
        queries.toxicity_scores(spark, sample_dir).select("doc_id", "score").collect()
    )
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        tokens = re.findall(r"[^\W_]+", text.lower())
        # Hash each unigram and word pair in isolation, using a minimal text that starts with it.
        spans = [
            (pos, gap)
            for pos in range(len(tokens))
            for gap in range(min(4, len(tokens) - pos))
        ]
        span_texts = [
            f"{tokens[pos]} {'x ' * (gap - 1)}{tokens[pos + gap]}" for pos, gap in spans
        ]
        hashes, offsets = hash_features(pa.array(span_texts, pa.string()))
        features = [
            (pos, int(hashes[gap, offset]))
            for (pos, gap), offset in zip(spans, offsets)
        ]
        known_features = [
            (pos, feature) for pos, feature in features if feature in weights
        ]
        passages = (
            {feature for pos, feature in known_features if start <= pos < start + 250}
            for start, _ in known_features
        )
        logit = model.intercept + max(
            (sum(map(weights.get, passage)) for passage in passages), default=0
        )
        assert scores[doc_id] == pytest.approx(1 / (1 + math.exp(-logit)))


def test_weak_features_accumulate_within_but_not_across_passages():
    features = np.sort(hash_features(pa.array(["soggy turnip"]))[0][0])
    model = ToxicityModel(features, np.array([2.0, 2.0]), -3.0, passage_words=4)
    texts = ["soggy a b turnip", "soggy a b c turnip", "soggy soggy", None, "turnip"]
    texts.append("soggy a b c turnip a b c " * 9000)
    assert (
        model.probabilities(pa.array(texts)).tolist()
        == sigmoid(np.array([1.0, -1, -1, -3, -1, -1])).tolist()
    )


def test_detects_rare_slurs_regardless_of_sharding_and_padding(spark):
    # Each synthetic slur appears in only three examples, so it is absent from most shards.
    rng, slurs = random.Random(3), words(1, 80)
    examples = [
        (f"{ordinary(rng, 30)} {slur} {ordinary(rng, 30)}", 1) for slur in slurs * 3
    ]
    examples += [(ordinary(rng), 0) for _ in range(2000)]
    single_shard_model, model = (
        fit(spark, ToxicityModel, examples, shard_bytes=size) for size in (10**9, 10**5)
    )
    assert (
        np.array_equal(model.weights, single_shard_model.weights)
        and model.intercept == single_shard_model.intercept
    )
    padding = ordinary(rng, 20_000)
    unpadded_scores, padded_scores = (
        model.probabilities(pa.array([f"{slur} {suffix}" for slur in slurs]))
        for suffix in ("", padding)
    )
    assert (
        (unpadded_scores >= 0.5).mean() >= 0.95
        and (padded_scores >= unpadded_scores).all()
        and model.probabilities(pa.array([padding])) < 0.5
    )


def test_exceeding_max_features_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="max_features"):
        fit(spark, ToxicityModel, [("a b c", 1), ("a b c d", 1)], max_features=5)


def test_ftrl_matches_published_update_rule():
    rng = random.Random(4)
    rows = [
        (rng.sample(range(9), 3), [rng.uniform(-1, 2) for _ in range(3)], n % 2)
        for n in range(200)
    ]
    alpha, beta, l1, l2 = hyperparams = (0.5, 1.0, 0.7, 0.1)
    z, n = Counter(), Counter()

    def weight(i):
        return (
            0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i]))
            / ((beta + math.sqrt(n[i])) / alpha + l2)
        )

    for indices, values, label in rows * 2:
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in zip(indices, values))))
            - label
        )
        for i, x in zip(indices, values):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / alpha * weight(i)
            n[i] += (error * x) ** 2
    examples = [
        (np.array(indices), np.array(values), label) for indices, values, label in rows
    ]
    assert FtrlOptimiser(*hyperparams).fit(examples * 2, 9) == pytest.approx(
        [weight(i) for i in range(9)]
    )


def test_quality_scores_match_reference_from_compressed_sizes(
    spark, sample_dir, monkeypatch
):
    def spy_fit(*args):
        models.append(original_fit(*args))
        return models[-1]

    def compressed_size(data, compressor):
        return sum(
            len(compressor.compress(data[start : start + 1024]))
            for start in range(0, len(data), 1024)
        )

    original_fit, models = QualityModel.fit, []
    monkeypatch.setattr(QualityModel, "fit", spy_fit)
    scores = dict(
        queries.quality_scores(spark, sample_dir).select("doc_id", "score").collect()
    )
    *dictionaries, (savings_coef, length_coef, intercept) = vars(models[0]).values()
    low_quality_compressor, high_quality_compressor = (
        zstandard.ZstdCompressor(3, zstandard.ZstdCompressionDict(content))
        for content in dictionaries
    )
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        data = text.encode()
        bytes_saved = compressed_size(data, low_quality_compressor) - compressed_size(
            data, high_quality_compressor
        )
        logit = (savings_coef * 100 * bytes_saved + length_coef * len(data)) / (
            len(data) + 256
        ) + intercept
        assert scores[doc_id] == pytest.approx(1 / (1 + math.exp(-logit)))


def test_ftrl_recovers_true_weights_and_l1_zeroes_noise_features():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -2.0, *[0.0] * 200])
    features = rng.random((4000, len(true_weights))) < [0.5, 0.5, *[0.002] * 200]
    labels = rng.random(len(features)) < sigmoid(features @ true_weights)
    examples = [
        (np.flatnonzero(row), np.ones(row.sum()), label)
        for row, label in zip(features, labels)
    ]
    sparse_weights, dense_weights = (
        FtrlOptimiser(alpha=0.5, l1=l1).fit(examples, len(true_weights))
        for l1 in (3.0, 0.0)
    )
    assert sparse_weights[:2] == pytest.approx(true_weights[:2], abs=0.4)
    assert (
        np.count_nonzero(sparse_weights) < 20 and np.count_nonzero(dense_weights) > 190
    )


def test_quality_model_is_calibrated_and_separates_prose_from_junk_at_any_length(spark):
    rng = random.Random(2)

    def make_junk_text(count=60):
        return "!! | ".join(rng.choices(VOCABULARY, k=count)).upper()

    # Synthetic texts with 20% label noise, so calibrated scores should be near 0.8 or 0.2.
    examples = [
        (ordinary(rng) if n % 2 else make_junk_text(), (n + (rng.random() < 0.2)) % 2)
        for n in range(1200)
    ]
    model = fit(spark, QualityModel, examples, dictionary_bytes=4096)
    prose_scores = model.probabilities(pa.array([ordinary(rng) for _ in range(50)]))
    junk_scores = model.probabilities(pa.array([make_junk_text() for _ in range(50)]))
    assert prose_scores.mean() == pytest.approx(
        0.8, abs=0.1
    ) and junk_scores.mean() == pytest.approx(0.2, abs=0.1)
    long_texts = [ordinary(rng, 50_000), ordinary(rng, 900) + make_junk_text(50_000)]
    long_prose_score, junk_tail_score = model.probabilities(pa.array(long_texts))
    assert long_prose_score > 0.5 > junk_tail_score


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
@pytest.mark.parametrize("label", [None, 0, 1])
def test_scores_every_text_with_null_or_single_class_labels(spark, kind, label):
    model = fit(
        spark, kind, [(text, label) for text in EDGE_CASE_TEXTS + VOCABULARY[:20]]
    )
    scores = [
        row.score
        for row in model.score(
            documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
        ).collect()
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert set(scores) == {0.5} if label is None else round(np.median(scores)) == label


def test_labelled_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, "c"),
            (4, "d"),
            (5, None),
            (6, "a"),
            (None, "e"),
        ],
    )
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (6, 1),
        (None, 1),
        (8, 0),
    ]
    labels = spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")
    assert to_multiset(sample_labelled_docs(docs, labels, "toxic", 100)) == to_multiset(
        [("a", 1), ("", 0)]
    )
    assert (
        sample_labelled_docs(docs, labels.where("doc_id < 8"), "toxic", 1).count() == 1
    )
