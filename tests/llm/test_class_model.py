import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwise.llm import class_model, queries
from lotwise.llm.class_model import ClassModel
from lotwise.llm.exchange import BigramSlice, WordClasses
from lotwise.llm.queries_sql import WORD_COUNT_SCORES_SQL
from lotwise.operators.market import BROADCAST_LIMIT
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_text,
    read_sample_rows,
    split_words,
    words,
)

# Synthetic language in which every sentence has one word from each of these classes, in this order.
WORD_CLASSES = [words(class_id, 12) for class_id in range(4)]


def make_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(class_words) for _ in range(count) for class_words in WORD_CLASSES
    )


def tokens(text):
    return [*split_words((text or "").translate(ASCII_LOWER)), ""]


def classes_by_token(model, texts):
    vocabulary = sorted({token for text in texts for token in tokens(text)} - {""})
    return dict(
        zip([*vocabulary, ""], model.classes_of(" ".join(vocabulary)), strict=True)
    )


TRAINING_TEXTS = [
    *(make_sentences(seed, 20) for seed in range(60)),
    *EDGE_CASE_TEXTS,
    make_text(9, 300),
    make_text(9, 300),
]


@pytest.fixture(scope="module")
def model(spark):
    return ClassModel.fit(
        documents(spark, enumerate(TRAINING_TEXTS)),
        8,
        single_words=50,
        min_count=2,
        broadcast_words=60,
    )


def test_sample_counts_match_sql_and_model_beats_unigram_on_held_out_text(
    spark, sample_dir, tmp_path
):
    ids = [doc_id for (doc_id,) in read_sample_rows(sample_dir, "documents", "doc_id")]
    folds = {
        "doc_id": ids,
        "held_out": [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids],
    }
    pq.write_table(pa.table(folds), tmp_path / "folds.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored = queries.language_model_scores(spark, sample_dir).toArrow()
    assert_same_rows(
        scored.drop_columns(["score", "perplexity"]),
        run_sql(WORD_COUNT_SCORES_SQL, str(tmp_path)),
    )
    held_out = scored.to_pandas().query("held_out")
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > math.log10(1.5)


def test_exchange_clustering_separates_word_classes(model):
    classes = [
        set(model.classes_of(" ".join(class_words))[:-1])
        for class_words in WORD_CLASSES
    ]
    assert sum(map(len, classes)) == len(set.union(*classes)) and model.classes_of(
        ""
    ) == [0]


def assert_scores_match_reference(spark, model, training_texts, rows):
    token_classes = classes_by_token(
        model, [*training_texts, *(text for _, text in rows)]
    )
    token_counts = Counter(token for text in training_texts for token in tokens(text))
    bigram_counts = Counter(
        pair
        for text in training_texts
        for pair in pairwise([0, *map(token_classes.get, tokens(text))])
    )
    class_counts = Counter(
        dict.fromkeys(model.classes.of_unit[model.lexicon.single :].tolist(), 0.5)
    )
    for word, count in token_counts.items():
        class_counts[token_classes[word]] += count + 0.5

    def transition_prob(prev_class, next_class):
        successor_counts = [
            count for (left, _), count in bigram_counts.items() if left == prev_class
        ]
        n_successors = max(len(successor_counts), 1)
        return (
            bigram_counts[prev_class, next_class]
            + n_successors * class_counts[next_class] / class_counts.total()
        ) / (sum(successor_counts) + n_successors)

    scored = model.score(documents(spark, rows)).collect()
    assert to_multiset(row[:2] for row in scored) == to_multiset(rows)
    for row in scored:
        train_counts = [token_counts[token] for token in tokens(row.text)]
        classes = [*map(token_classes.get, tokens(row.text))]
        transitions = Counter(zip(train_counts, [0, *classes], classes))
        score = sum(
            n * math.log10(transition_prob(a, b) * (count + 0.5) / class_counts[b])
            for (count, a, b), n in transitions.items()
        )
        base_score = np.log10(
            (np.array(train_counts) + 0.5)
            / (token_counts.total() + 0.5 * (len(token_counts) + 1))
        ).sum()
        assert row[2:5] == (
            len(train_counts),
            np.count_nonzero(train_counts),
            token_counts.total(),
        )
        assert row[5:] == pytest.approx(
            (base_score, score, 10 ** (-score / len(train_counts))), rel=1e-9
        )


def test_scores_match_reference_model_with_same_classes(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentences(100, 5),
        make_text(9, 320),
        f"{make_text(9, 3)} " * 40_000,
        make_text(10, 30),
    ]
    rows = [
        *enumerate(texts),
        (10, texts[10]),
        (10, texts[9]),
        (None, texts[10]),
        (None, texts[12]),
    ]
    assert_scores_match_reference(spark, model, TRAINING_TEXTS, rows)


# Each class has three frequent synthetic words and a long tail of rare ones whose shared suffix does not predict the class.
RARE_WORDS = [
    [f"{'long' * 9 * (n == 0)}{class_id}x{n}ing" for n in range(30)]
    for class_id in range(4)
]
LONG_TAIL_SETTINGS = {"classes": 8, "single_words": 12, "min_count": 8, "rounds": 4}


def make_long_tail_text(seed):
    rng = random.Random(seed)
    class_vocabularies = [*zip(WORD_CLASSES, RARE_WORDS)] * 40
    return " ".join(
        rng.choice(tail if rng.random() < 0.3 else head[:3])
        for head, tail in class_vocabularies
    )


LONG_TAIL_TEXTS = [make_long_tail_text(seed) for seed in range(60)]


@pytest.fixture(scope="module")
def tail_model(spark):
    return ClassModel.fit(
        documents(spark, enumerate(LONG_TAIL_TEXTS)),
        **LONG_TAIL_SETTINGS,
        broadcast_words=60,
    )


def test_tail_words_get_correct_class_and_lower_held_out_perplexity(spark, tail_model):
    token_classes = classes_by_token(tail_model, LONG_TAIL_TEXTS)
    for head, tail in zip(WORD_CLASSES, RARE_WORDS):
        assert {*map(token_classes.get, tail)} <= {*map(token_classes.get, head[:3])}
    suffix_model = ClassModel.fit(
        documents(spark, enumerate(LONG_TAIL_TEXTS)),
        **LONG_TAIL_SETTINGS | {"min_count": 100},
    )
    held_out = documents(spark, [(1, make_long_tail_text(100))])
    assert (
        tail_model.score(held_out).first().perplexity
        < 0.7 * suffix_model.score(held_out).first().perplexity
    )


def test_scores_of_consecutive_non_broadcast_reassigned_words_match_reference(
    spark, tail_model, tmp_path
):
    tail_only_text = " ".join(
        word for sentence in zip(*RARE_WORDS) for word in sentence
    )
    rows = [
        *enumerate(
            [
                make_long_tail_text(101),
                tail_only_text,
                f"{RARE_WORDS[0][0]} " * 5000,
                None,
            ]
        ),
        (1, tail_only_text),
    ]
    tail_model.write(str(tmp_path))
    assert_scores_match_reference(
        spark, ClassModel.read(spark, str(tmp_path)), LONG_TAIL_TEXTS, rows
    )


def test_shuffle_joins_and_small_arrow_batches_produce_same_model(
    spark, settings, tail_model
):
    settings(
        {BROADCAST_LIMIT: "0", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    shuffle_model = ClassModel.fit(
        documents(spark, enumerate(LONG_TAIL_TEXTS), 5),
        **LONG_TAIL_SETTINGS,
        broadcast_words=0,
    )
    assert to_multiset(shuffle_model.word_classes()) == to_multiset(
        tail_model.word_classes()
    )
    assert_scores_match_reference(
        spark, shuffle_model, LONG_TAIL_TEXTS, [(1, make_long_tail_text(102)), (2, "")]
    )


def test_reassignments_that_lower_likelihood_are_reverted(spark, monkeypatch):
    def assign_single_class(docs, *_):
        return (
            class_model.count_words(docs)
            .where("length(word) > 0")
            .selectExpr("*", "1 AS word_class")
        )

    monkeypatch.setattr(class_model, "exchange_tail", assign_single_class)
    reverted_model = ClassModel.fit(
        documents(spark, enumerate(LONG_TAIL_TEXTS)),
        **LONG_TAIL_SETTINGS | {"rounds": 1},
    )
    assert reverted_model.class_map.moved.isEmpty()
    assert_scores_match_reference(
        spark, reverted_model, LONG_TAIL_TEXTS, [(1, make_long_tail_text(103))]
    )


def test_reversed_word_order_and_unseen_words_increase_perplexity(spark, model):
    text = make_sentences(200, 30)
    rows = enumerate([text, " ".join(reversed(text.split())), make_text(11, 120)])
    original_row, reversed_row, unseen_row = (
        model.score(documents(spark, rows)).sort("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        original_row.perplexity < 14
        and min(reversed_row.perplexity, unseen_row.perplexity) > 500
    )


def test_classes_are_independent_of_partitioning_and_broadcast_size(spark, model):
    refitted_model = ClassModel.fit(
        documents(spark, enumerate(TRAINING_TEXTS[::-1]), 5),
        8,
        single_words=50,
        min_count=2,
    )
    assert (refitted_model.classes.of_unit == model.classes.of_unit).all() and (
        refitted_model.log_steps() == model.log_steps()
    ).all()


def test_model_round_trip_preserves_scores_and_word_classes(spark, model, tmp_path):
    model.write(str(tmp_path))
    loaded_model = ClassModel.read(spark, str(tmp_path))
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, make_sentences(300, 5), make_text(9, 320)])
    )
    assert_same_rows(
        loaded_model.score(docs).drop("text").toArrow(),
        model.score(docs).drop("text").toArrow(),
    )
    token_counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    token_classes = classes_by_token(model, TRAINING_TEXTS)
    assert to_multiset(loaded_model.word_classes()) == to_multiset(
        (word, count, token_classes[word]) for word, count in token_counts.items()
    )


def test_unit_moves_to_maximum_likelihood_class():
    sequence = np.random.default_rng(0).zipf(1.5, 600) % 15
    bigram_counts = Counter(zip(np.roll(sequence, 1), sequence))
    entries = sorted(
        entry
        for (a, b), count in bigram_counts.items()
        for entry in [(a, 0, b, count), (b, 1, a, count)]
    )
    bigrams = BigramSlice(*np.array(entries).T)
    initial_classes = np.append(0, 1 + np.arange(14) % 3)

    def reassign_unit(unit, target_class):
        unit_classes = np.where(np.arange(15) == unit, target_class, initial_classes)
        return WordClasses(
            unit_classes, bigrams.transitions(unit_classes, 4).reshape(4, 4)
        )

    for unit in range(1, 15):
        chosen_class = (
            initial_classes + bigrams.moves(reassign_unit(0, 0), np.arange(15) == unit)
        )[unit]
        assert chosen_class == max(
            (1, 2, 3),
            key=lambda target_class: reassign_unit(unit, target_class).likelihood(),
        )


def test_empty_corpus_model_round_trips(spark, tmp_path):
    empty_model = ClassModel.fit(documents(spark, []), rounds=0)
    empty_model.write(str(tmp_path))
    loaded_model = ClassModel.read(spark, str(tmp_path))
    assert (
        loaded_model.word_classes().isEmpty()
        and (loaded_model.log_steps() == empty_model.log_steps()).all()
    )


def test_empty_corpus_model_returns_finite_scores(spark):
    scored = (
        ClassModel.fit(documents(spark, []), rounds=1)
        .score(documents(spark, [(1, None), (2, "a b")]))
        .collect()
    )
    assert to_multiset(row[2:6] for row in scored) == to_multiset(
        [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    )
    assert [row.perplexity for row in scored] == pytest.approx([2, 2])
