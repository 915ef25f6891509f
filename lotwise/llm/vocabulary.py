"""Exact word counts for a corpus, and a bounded lexicon of frequent words that tasks keep in memory."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    floor,
    length,
    log2,
    substring,
)

from lotwise.llm.batches import broadcast, chunks
from lotwise.workspace import stored

# End-of-text marker. Words are never empty, so it cannot collide with one.
END_TOKEN = b""

SUFFIX_BYTES = 3
MAX_LISTED_WORD_BYTES = 32
BINS_PER_DOUBLING = 32

# Word lookups rehash the lexicon for every chunk, so chunks are large to amortise that cost.
CHUNK_BYTES = 6 * 1024 * 1024
BIGRAMS_PER_CHUNK = 1 << 23


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased tokens, with `END_TOKEN` after each text, and the texts' offsets."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return tokens.values.cast(pa.binary()), tokens.offsets.to_numpy()


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `CHUNK_BYTES` of `text` each."""
    return (
        batch[part] for batch in batches for part in chunks(batch["text"], CHUNK_BYTES)
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return `word, count` for every distinct token, persisted as a table in the shared folder."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                tokenize_texts(chunk["text"])[0].value_counts().flatten(),
                ["word", "count"],
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word BINARY, count BIGINT"
    )
    return stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )


@dataclass(frozen=True)
class Lexicon:
    """Holds `END_TOKEN` and the most frequent words with their counts, and maps any word to a unit ID.

    The first `single` words each have their own unit. All other words, including unseen ones, are bucketed by suffix,
    with a final fallback unit for suffixes that are not in `endings`.
    """

    words: pa.Array
    counts: np.ndarray
    single: int
    endings: pa.Array

    @classmethod
    def of(
        cls,
        vocabulary: DataFrame,
        max_words: int,
        max_word_units: int,
        min_count: int,
        max_suffixes: int,
    ) -> "Lexicon":
        """Build a lexicon from word counts, limited by `max_words` and `max_suffixes`.

        Up to `max_word_units` words seen at least `min_count` times get their own unit. Words are selected by a
        threshold taken from a histogram of the counts, so the remaining words are never collected on one node.
        """
        is_end = col("word") == END_TOKEN
        eligible = vocabulary.filter(
            (length("word") <= MAX_LISTED_WORD_BYTES) & ~is_end
        )
        bins = (
            eligible.groupBy(floor(BINS_PER_DOUBLING * log2("count")))
            .agg(F.max("count"), count("*"))
            .collect()
        )
        _, bin_maxima, bin_sizes = np.array([*sorted(bins, reverse=True), (0, 0, 0)]).T
        word_cutoff, unit_cutoff = bin_maxima[
            np.cumsum(bin_sizes[:-1]).searchsorted(
                [max(max_words, max_word_units), max_word_units], "right"
            )
        ]

        frequent = eligible.filter(col("count") > int(word_cutoff)).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        counts = np.append(
            sum(row["count"] for row in vocabulary.filter(is_end).collect()),
            frequent["count"].to_numpy(),
        )
        by_suffix = vocabulary.groupBy(
            substring("word", -SUFFIX_BYTES, SUFFIX_BYTES).alias("ending")
        ).count()
        top_suffixes = (
            by_suffix.filter(col("count") >= min_count)
            .orderBy(desc("count"), "ending")
            .limit(max_suffixes)
        )
        return cls(
            pa.concat_arrays(
                [pa.array([END_TOKEN]), *frequent["word"].cast(pa.binary()).chunks]
            ),
            counts,
            1 + int(np.count_nonzero(counts[1:] >= max(min_count, unit_cutoff + 1))),
            top_suffixes.toArrow()["ending"].combine_chunks().cast(pa.binary()),
        )

    @property
    def units(self) -> int:
        """The total number of units."""
        return self.single + len(self.endings) + 1

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in `words` (-1 if absent) and its unit ID."""
        indices = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        is_bucketed = (indices < 0) | (indices >= self.single)
        unit_ids = indices.copy()
        suffixes = pc.binary_slice(
            tokens.filter(is_bucketed), -SUFFIX_BYTES, np.iinfo(np.int32).max
        )
        unit_ids[is_bucketed] = (
            self.single
            + pc.index_in(suffixes, self.endings)
            .fill_null(len(self.endings))
            .to_numpy()
        )
        return indices, unit_ids

    def count_bigrams(self, docs: DataFrame) -> DataFrame:
        """Return `left, right, count` for each bigram of unit IDs. A text's first token is preceded by `END_TOKEN`."""
        lexicon_bc = broadcast(docs.sparkSession, self.units_only())
        n_units = self.units

        def aggregate_pairs(pairs: list[np.ndarray]) -> pa.RecordBatch:
            return pa.record_batch(
                list(np.unique(np.concatenate(pairs), return_counts=True)),
                ["pair", "count"],
            )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pairs = []
            for chunk in iter_text_chunks(batches):
                unit_ids = lexicon_bc.value.look_up(tokenize_texts(chunk["text"])[0])[1]
                pairs.append(np.roll(unit_ids, 1) * n_units + unit_ids)
                if sum(map(len, pairs)) >= BIGRAMS_PER_CHUNK:
                    yield aggregate_pairs(pairs)
                    pairs = []
            if pairs:
                yield aggregate_pairs(pairs)

        return (
            docs.select("text")
            .mapInArrow(count_partition, "pair INT, count BIGINT")
            .groupBy("pair")
            .agg(F.sum("count").alias("count"))
            .selectExpr(
                f"int(pair DIV {n_units}) AS left",
                f"pair % {n_units} AS right",
                "count",
            )
        )

    def with_units(self, vocabulary: DataFrame) -> DataFrame:
        """Add a `unit` column with the unit ID of each `word`."""
        lexicon_bc = broadcast(vocabulary.sparkSession, self.units_only())

        @arrow_udf("INT")
        def look_up_unit(words: pa.Array) -> pa.Array:
            return pa.array(lexicon_bc.value.look_up(words.cast(pa.binary()))[1])

        return vocabulary.withColumn("unit", look_up_unit("word"))

    def lists_word(self) -> Column:
        """Return a predicate on `word` and `count` that tests whether a training word is in the lexicon."""
        min_count = self.counts[1:].min(initial=np.iinfo(np.int64).max)
        return (length("word") <= MAX_LISTED_WORD_BYTES) & (
            col("count") >= int(min_count)
        )

    def units_only(self) -> "Lexicon":
        """Return a much smaller lexicon with the same word-to-unit mapping."""
        return replace(
            self,
            words=self.words.take(np.arange(self.single)),
            counts=self.counts[: self.single],
        )
