"""Perplexity scoring with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(word | class). Classes are learned by exchange clustering. The
first stage clusters the most frequent words individually and groups the rest by suffix; the second lets any
sufficiently frequent word leave its suffix group. Rare and out-of-vocabulary (OOV) words use the class of their suffix.

The vocabulary table stores the exact count and class of every training word, so it grows with the corpus. Scoring
broadcasts the transition matrix and the most frequent words to keep hot keys out of the shuffle, and joins the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, get, lit, log10, sign
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.functions.numbers import or_zero
from lotwise.llm.batches import PassthroughColumns, to_struct_array, with_row_key
from lotwise.llm.class_map import (
    OCCURRENCE_SCHEMA,
    ClassMap,
    build_occurrence_batch,
    salted_word_key,
)
from lotwise.llm.exchange import ROUNDS, WordClasses, exchange_classes
from lotwise.llm.tail_exchange import MAX_CLASSES, exchange_tail
from lotwise.llm.vocabulary import Lexicon, count_words, iter_text_chunks
from lotwise.operators.skew import join_lookup
from lotwise.workspace import stored

CLASSES = 64
SINGLE_WORDS = 4096
ENDINGS = 1024
MIN_COUNT = 16

# The index of a pair of units must fit in a 32-bit integer.
MAX_UNITS = 46_000

# The broadcast words, with their counts and classes, take at most 24 MiB.
BROADCAST_WORDS = 1 << 19

# Pseudocount for additive smoothing, and therefore the effective count of an OOV word.
PRIOR_COUNT = 0.5

SUMMARY = "STRUCT<tokens: BIGINT, known: BIGINT, log_counts: DOUBLE, log_steps: DOUBLE>"


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `vocabulary` holds `word, count, word_class` for every training token, and `members` the number of words per class.
    """

    vocabulary: DataFrame
    class_map: ClassMap
    members: np.ndarray
    classes: WordClasses

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = CLASSES,
        single_words: int = SINGLE_WORDS,
        min_count: int = MIN_COUNT,
        endings: int = ENDINGS,
        rounds: int = ROUNDS,
        broadcast_words: int = BROADCAST_WORDS,
    ) -> "ClassModel":
        """Fit the model on all tokens in the `text` column, without deduplicating rows.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token with its own class is appended.
        Words seen at least `min_count` times are clustered individually: up to `single_words` of the most frequent
        during the `rounds`, and the rest in one final pass that is discarded if it lowers the likelihood.
        `broadcast_words` trades memory for shuffle volume and does not affect scores.
        """
        if not 2 <= classes <= MAX_CLASSES or single_words + endings >= MAX_UNITS:
            raise ValueError(
                f"There must be 2 to {MAX_CLASSES} classes, and under {MAX_UNITS} words and endings."
            )
        word_counts = count_words(docs)
        lexicon = Lexicon.of(
            word_counts, broadcast_words, single_words, min_count, endings
        )
        initial = exchange_classes(
            lexicon.count_bigrams(docs), lexicon.units, classes, rounds
        )
        class_map = ClassMap(
            lexicon, initial.of_unit, exchange_tail(docs, lexicon, initial, min_count)
        )
        refined = replace(
            initial, transitions=class_map.count_transitions(docs, classes)
        )
        if refined.likelihood() < initial.likelihood():
            class_map = ClassMap(lexicon, initial.of_unit, class_map.moved.limit(0))
            refined = initial

        vocabulary = stored(class_map.with_classes(word_counts), "word-classes")
        sizes = dict(vocabulary.groupBy("word_class").count().collect())
        return cls(
            vocabulary,
            class_map,
            np.array([sizes.get(class_id, 0) for class_id in range(classes)]),
            refined,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ClassModel":
        """Load a model saved by `write`, so a single fit on trusted text can be reused to score other corpora."""
        params = spark.read.parquet(f"{path}/parameters").toArrow()
        words, suffixes = (
            params[name][0].values.cast(pa.binary()) for name in ("words", "endings")
        )
        counts, class_sizes, unit_classes, transitions = (
            params[name][0].values.to_numpy()
            for name in ("counts", "members", "of_unit", "transitions")
        )
        lexicon = Lexicon(
            words, counts, len(unit_classes) - len(suffixes) - 1, suffixes
        )
        vocabulary, reassigned_words = (
            spark.read.parquet(f"{path}/{name}") for name in ("vocabulary", "moved")
        )
        classes = WordClasses(unit_classes, transitions.reshape(len(class_sizes), -1))
        return cls(
            vocabulary,
            ClassMap(lexicon, unit_classes, reassigned_words),
            class_sizes,
            classes,
        )

    def write(self, path: str) -> None:
        """Save the model as Parquet under a new path. The parameters row is written last as a completion marker."""
        arrays = {
            "words": self.lexicon.words,
            "counts": self.lexicon.counts,
            "endings": self.lexicon.endings,
            "members": self.members,
            "of_unit": self.classes.of_unit,
            "transitions": self.classes.transitions.ravel(),
        }
        params = pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
        )
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        self.class_map.moved.write.parquet(f"{path}/moved")
        self.vocabulary.sparkSession.createDataFrame(params).write.parquet(
            f"{path}/parameters"
        )

    @property
    def lexicon(self) -> Lexicon:
        """The lexicon of broadcast words."""
        return self.class_map.listed.lexicon

    def word_classes(self) -> DataFrame:
        """Return `word, count, word_class` for every training token. End-of-text is the empty string, in class 0."""
        return self.vocabulary.withColumn("word", col("word").cast("string"))

    def classes_of(self, text: str) -> list[int]:
        """Return the class id of each token in `text`."""
        return self.class_map.classes_of(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity`.

        `score` is the log10 probability of the whole text, and `base_score` the same under a smoothed unigram model.
        A null or empty text is scored as a single end-of-text token. Each row is scored on its own text, regardless of
        its id, and scores are finite even if the training corpus was empty.
        """
        passthrough = PassthroughColumns(docs, "doc_id", "text")
        rows = with_row_key(passthrough.rows)
        n_copies = count("summary")
        term_freq = col("times")
        train_count = or_zero("count")
        log_counts = (
            F.max("summary.log_counts")
            + F.sum(term_freq * log10(train_count + PRIOR_COUNT)) / n_copies
        )
        row_totals = (
            self._with_counts_and_steps(self._summaries_and_rare_words(rows))
            .groupBy("row_key")
            .agg(
                F.max("summary.tokens").alias("n_tokens"),
                (
                    F.max("summary.known")
                    + F.sum(term_freq * sign(train_count)) / n_copies
                )
                .cast("long")
                .alias("n_known"),
                log_counts.alias("log_counts"),
                (
                    F.max("summary.log_steps")
                    + F.sum(term_freq * col("log_steps")) / n_copies
                ).alias("log_steps"),
            )
        )
        train_tokens = int(self.classes.transitions.sum())
        score = col("log_counts") + col("log_steps")
        smoothed_total = train_tokens + PRIOR_COUNT * (int(self.members.sum()) + 1)
        output_cols = {
            "train_tokens": lit(train_tokens).cast("long"),
            "base_score": col("log_counts")
            - col("n_tokens") * math.log10(smoothed_total),
            "score": score,
            "perplexity": F.pow(10.0, -score / col("n_tokens")),
        }
        return passthrough.restore(
            join_lookup(rows, row_totals, "row_key").withColumns(output_cols),
            "n_tokens",
            "n_known",
            *output_cols,
        )

    def log_steps(self) -> np.ndarray:
        """Return log10(P(word | previous class) / smoothed word count), indexed by previous class and word class.

        Transitions are interpolated with the class priors using Witten-Bell smoothing. All OOV words in a class are
        treated as a single word.
        """
        unit_classes = self.classes.of_unit
        transitions = self.classes.transitions
        accepts_oov = (
            np.bincount(unit_classes[self.lexicon.single :], minlength=len(transitions))
            > 0
        )
        class_sizes = np.append(1, self.members[1:]) + accepts_oov
        class_counts = transitions.sum(axis=0) + PRIOR_COUNT * class_sizes
        n_successors = np.maximum(
            np.count_nonzero(transitions, axis=1, keepdims=True), 1
        )
        smoothed = (
            transitions / np.maximum(class_counts, PRIOR_COUNT)
            + n_successors / class_counts.sum()
        )
        return np.log10(
            smoothed / (transitions.sum(axis=1, keepdims=True) + n_successors)
        )

    def _summaries_and_rare_words(self, rows: DataFrame) -> DataFrame:
        """For each row, emit a `summary` computed from the lexicon, plus `OCCURRENCE_SCHEMA` rows for other words."""
        broadcast_map = self.class_map.shared
        log_transitions = self.log_steps()

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The last entry is a sentinel for words outside the lexicon.
            is_known = np.append(broadcast_map.value.lexicon.counts > 0, 0)
            log_counts = np.append(
                np.log10(broadcast_map.value.lexicon.counts + PRIOR_COUNT), 0
            )
            for chunk in iter_text_chunks(batches):
                tokens = broadcast_map.value.read(chunk["text"])
                row_keys = chunk["row_key"]
                scores = log_transitions[np.roll(tokens.classes, 1), tokens.classes]
                starts = tokens.bounds[:-1]
                summary = to_struct_array(
                    tokens=np.diff(tokens.bounds).astype(np.int64),
                    known=np.add.reduceat(is_known[tokens.places], starts),
                    log_counts=np.add.reduceat(log_counts[tokens.places], starts),
                    log_steps=np.add.reduceat(scores * tokens.is_settled(), starts),
                )
                placeholders = build_occurrence_batch(np.zeros(len(chunk), np.int64))
                yield placeholders.append_column("row_key", row_keys).append_column(
                    "summary", summary
                )

                text_idx, rare_words = tokens.unlisted(by_text=True)
                null_summary = pa.nulls(len(rare_words), summary.type)
                yield rare_words.append_column(
                    "row_key", row_keys.take(text_idx)
                ).append_column("summary", null_summary)

        schema = f"{from_arrow_schema(OCCURRENCE_SCHEMA).toDDL()}, {rows.select('row_key').schema.toDDL()}, summary {SUMMARY}"
        return rows.select("row_key", "text").mapInArrow(summarise_partition, schema)

    def _with_counts_and_steps(self, rare_words: DataFrame) -> DataFrame:
        """Add each rare word's training `count` and `log_steps`.

        `log_steps` scores the transition into the word's class, plus the one out of it if a lexicon word follows.
        """
        salted = self.class_map.settle(rare_words, "previous", "before").withColumn(
            "word", salted_word_key("word", "row_key")
        )
        joined = salted.join(self.vocabulary.hint("merge"), "word", "left")
        scores = self.log_steps()
        lookup = pa.table(
            {
                "own": np.arange(len(scores), dtype=np.int32),
                "into": [*scores.T],
                "onward": [*scores],
            }
        )
        return (
            joined.withColumn("own", coalesce("word_class", "own"))
            .join(
                broadcast(rare_words.sparkSession.createDataFrame(lookup)),
                "own",
                "left",
            )
            .withColumn(
                "log_steps",
                or_zero(get("into", "before")) + or_zero(get("onward", "after")),
            )
        )
