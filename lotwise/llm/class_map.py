"""Word-to-class mapping for vocabularies of any size.

Words in the lexicon are looked up in a broadcast map. Unlisted (out-of-lexicon) words are resolved with joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.llm.batches import broadcast
from lotwise.llm.vocabulary import Lexicon, iter_text_chunks, tokenize_texts
from lotwise.operators.market import Market

# An unlisted `word` with its own and its neighbours' classes. Unlisted words use their suffix class until a join
# resolves them. `previous` holds the preceding word if that is also unlisted; `after` is then null in the preceding
# word's row, to avoid double-counting the bigram.
OCCURRENCE_SCHEMA = pa.schema(
    {
        "word": pa.binary(),
        "previous": pa.binary(),
        "before": pa.int32(),
        "own": pa.int32(),
        "after": pa.int32(),
        "times": pa.int64(),
    }
)


def build_occurrence_batch(
    counts: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch with `OCCURRENCE_SCHEMA`, filling missing columns with nulls."""
    provided_cols = {**columns, "times": counts}
    arrays = [
        provided_cols.get(field.name, pa.nulls(len(counts), field.type))
        for field in OCCURRENCE_SCHEMA
    ]
    return pa.record_batch(arrays, schema=OCCURRENCE_SCHEMA)


def salted_word_key(word_col: str, *salt_cols: str) -> Column:
    """Build a join key that salts null words to avoid skew. Salted keys contain a space, so they never match a word."""
    return coalesce(
        word_col, concat(lit(" "), F.hash(*salt_cols).cast("string")).cast("binary")
    )


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts, with text offsets (`bounds`) and each token's lexicon index (or -1) and class."""

    words: pa.Array
    bounds: np.ndarray
    places: np.ndarray
    classes: np.ndarray

    def is_settled(self) -> np.ndarray:
        """Return whether each token and its predecessor are both in the lexicon, meaning their classes are final."""
        in_lexicon = self.places >= 0
        return in_lexicon & np.roll(in_lexicon, 1)

    def unlisted(self, by_text: bool) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return text indices and `OCCURRENCE_SCHEMA` rows for the unlisted words.

        Identical occurrences are aggregated, per text if `by_text` is set and across all texts otherwise.
        """
        positions = np.flatnonzero(self.places < 0)
        words = self.words.take(positions).dictionary_encode()
        word_ids = words.indices.to_numpy()
        text_indices = self.bounds.searchsorted(positions, "right") - 1
        prev_word_ids = np.where(
            self.places[positions - 1] < 0, np.roll(word_ids, 1), -1
        )
        prev_classes = self.classes[positions - 1]
        next_classes = np.where(
            self.places[positions + 1] < 0, -1, self.classes[positions + 1]
        )

        keys = np.stack(
            [
                next_classes,
                prev_classes,
                prev_word_ids,
                word_ids,
                text_indices * by_text,
            ]
        )
        order = np.lexsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[:, order], prepend=-2).any(axis=0))
        unique_indices = order[group_starts]
        return text_indices[unique_indices], build_occurrence_batch(
            np.diff(group_starts, append=len(order)),
            word=words.dictionary.take(word_ids[unique_indices]),
            previous=words.dictionary.take(
                pa.array(
                    prev_word_ids[unique_indices],
                    mask=prev_word_ids[unique_indices] < 0,
                )
            ),
            before=prev_classes[unique_indices],
            own=self.classes[positions[unique_indices]],
            after=pa.array(
                next_classes[unique_indices], mask=next_classes[unique_indices] < 0
            ),
        )


@dataclass(frozen=True)
class InMemoryClassMap:
    """The broadcast part of a class map: class lookup arrays for units and for lexicon words."""

    lexicon: Lexicon
    of_unit: np.ndarray
    of_word: np.ndarray

    def read(self, texts: pa.Array) -> Tokens:
        """Tokenize the texts and look up each token's class. Unlisted words fall back to their suffix class."""
        words, offsets = tokenize_texts(texts)
        indices, units = self.lexicon.look_up(words)
        return Tokens(
            words,
            offsets,
            indices,
            np.where(indices < 0, self.of_unit[units], self.of_word[indices]),
        )


class ClassMap:
    """Maps each word to its unit's class, unless overridden in the `moved` table (`word, count, word_class`)."""

    def __init__(self, lexicon: Lexicon, of_unit: np.ndarray, overrides: DataFrame):
        of_unit = of_unit.astype(np.int32)
        word_classes = of_unit[lexicon.look_up(lexicon.words)[1]]
        listed_overrides = overrides.where(lexicon.lists_word()).toArrow()
        indices = lexicon.look_up(
            listed_overrides["word"].combine_chunks().cast(pa.binary())
        )[0]
        word_classes[indices] = listed_overrides["word_class"].to_numpy()
        self.moved = overrides
        self.listed = InMemoryClassMap(lexicon, of_unit, word_classes)
        self.shared = broadcast(overrides.sparkSession, self.listed)
        unlisted_overrides = overrides.where(~lexicon.lists_word()).select(
            col("word").cast("string"), "word_class"
        )
        self._unlisted = Market(
            unlisted_overrides.toDF("moved_word", "moved_to"), "moved_word"
        )

    def settle(self, df: DataFrame, word_col: str, class_col: str) -> DataFrame:
        """Update `class_col` wherever the unlisted word in `word_col` has a class override."""
        keyed = df.withColumn(
            "moved_word", salted_word_key(word_col, *df.columns).cast("string")
        )
        joined = self._unlisted.join(keyed, ["moved_word"], "left")
        return joined.withColumn(class_col, coalesce("moved_to", class_col)).select(
            df.columns
        )

    def with_classes(self, vocabulary: DataFrame) -> DataFrame:
        """Return `word, count, word_class` for a table of distinct words."""
        with_overrides = self.listed.lexicon.with_units(vocabulary).join(
            self.moved.drop("count"), "word", "left"
        )
        word_class = coalesce("word_class", lit(self.listed.of_unit)[col("unit")])
        return with_overrides.select("word", "count", word_class.alias("word_class"))

    def classes_of(self, text: str) -> list[int]:
        """Return the class of each token in a single text."""
        tokens = self.listed.read(pa.array([text]))
        unlisted_words = tokens.words.filter(tokens.places < 0).unique()
        overrides = {}
        if len(unlisted_words) and self._unlisted.row_count:
            lookup_keys = self.moved.sparkSession.createDataFrame(
                pa.table({"word": unlisted_words})
            )
            matched_rows = self.moved.join(lookup_keys, "word", "left_semi").collect()
            overrides = {bytes(row.word): row.word_class for row in matched_rows}
        return list(
            map(overrides.get, tokens.words.to_pylist(), tokens.classes.tolist())
        )

    def count_transitions(self, docs: DataFrame, num_classes: int) -> np.ndarray:
        """Return the matrix of class transition counts. A text's first token follows an end-of-text marker."""
        broadcast_map = self.shared

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            resolved_counts = np.zeros(num_classes**2, np.int64)
            for chunk in iter_text_chunks(batches):
                tokens = broadcast_map.value.read(chunk["text"])
                bigram_ids = np.roll(tokens.classes, 1) * num_classes + tokens.classes
                resolved_counts += np.bincount(
                    bigram_ids[tokens.is_settled()], minlength=num_classes**2
                )
                yield tokens.unlisted(by_text=False)[1]
            bigram_ids = np.flatnonzero(resolved_counts)
            yield build_occurrence_batch(
                resolved_counts[bigram_ids],
                before=bigram_ids // num_classes,
                own=bigram_ids % num_classes,
            )

        occurrences = docs.select("text").mapInArrow(
            count_bigrams, from_arrow_schema(OCCURRENCE_SCHEMA)
        )
        occurrences = self.settle(
            self.settle(occurrences, "word", "own"), "previous", "before"
        )
        bigrams = occurrences.selectExpr(
            "stack(2, before, own, own, after) AS (left, right)", "times"
        ).dropna()
        bigram_counts = bigrams.groupBy("left", "right").sum("times").toArrow()
        left, right, counts = (column.to_numpy() for column in bigram_counts.columns)
        transitions = np.zeros((num_classes, num_classes), np.int64)
        transitions[left, right] = counts
        return transitions
