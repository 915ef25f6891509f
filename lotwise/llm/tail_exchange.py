"""Exchange clustering for long-tail words: assign a class to every sufficiently frequent word, at any vocabulary size.

A tail word makes up a small share of any class, so the likelihood gain from moving it is approximately linear in its
neighbouring class counts. Words can therefore be assigned independently, in whichever task receives their counts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotwise.llm.batches import broadcast
from lotwise.llm.exchange import WordClasses
from lotwise.llm.vocabulary import Lexicon, iter_text_chunks, tokenize_texts
from lotwise.workspace import stored

# One entry of a word's sparse context vector, which has a cell per following class, then a cell per preceding class.
ENTRY_DTYPE = np.dtype([("cell", "<u2"), ("count", "<u4")])
MAX_CLASSES = 1 << 15
CELLS_PER_CHUNK = 1 << 20

# Additive smoothing for class bigram counts, so that a single unseen bigram does not rule out a class.
PRIOR_PAIRS = 0.5

# Gains are quantized to multiples of this so that sums are exact and assignments do not depend on batch composition.
GAIN_STEP = 2.0**-10


def exchange_tail(
    docs: DataFrame, lexicon: Lexicon, classes: WordClasses, min_count: int
) -> DataFrame:
    """Return `word, count, word_class` for words reassigned from their suffix class, stored in the shared directory.

    A word is reassigned only if it occurs at least `min_count` times and its log-likelihood gain exceeds the cost of
    encoding a class id, log(number of classes).
    """
    n_classes = len(classes.transitions)
    model_bc = broadcast(
        docs.sparkSession,
        (
            lexicon.units_only(),
            classes.of_unit,
            _compute_context_log_probs(classes.transitions),
        ),
    )

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_lexicon, unit_to_class, _ = model_bc.value
        for chunk in iter_text_chunks(batches):
            tokens = tokenize_texts(chunk["text"])[0]
            units = unit_lexicon.look_up(tokens)[1]
            tail_idx = np.flatnonzero(units >= unit_lexicon.single)
            cells = np.stack(
                [
                    unit_to_class[units[tail_idx + 1]],
                    n_classes + unit_to_class[units[tail_idx - 1]],
                ]
            )
            yield _pack_contexts(tokens.take(tail_idx), cells, 2 * n_classes)

    def reassign_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_lexicon, unit_to_class, context_log_probs = model_bc.value
        for words, contexts in _merge_contexts_by_word(batches, 2 * n_classes):
            counts = contexts[:, :n_classes].sum(axis=1).astype(np.int64)
            eligible_idx = np.flatnonzero(counts >= min_count)
            words = words.take(eligible_idx)
            gains = contexts[eligible_idx] @ context_log_probs
            gains -= np.take_along_axis(
                gains, unit_to_class[unit_lexicon.look_up(words)[1], None], axis=1
            )
            best_classes = 1 + gains[:, 1:].argmax(axis=1).astype(np.int32)
            assignments = pa.record_batch(
                {
                    "word": words,
                    "count": counts[eligible_idx],
                    "word_class": best_classes,
                }
            )
            yield assignments.filter(gains[:, 1:].max(axis=1) > math.log(n_classes))

    contexts = docs.select("text").mapInArrow(
        count_contexts, "word BINARY, context BINARY"
    )
    by_word = contexts.repartition("word").sortWithinPartitions("word")
    return stored(
        by_word.mapInArrow(reassign_words, "word BINARY, count BIGINT, word_class INT"),
        "moved-words",
    )


def _compute_context_log_probs(transitions: np.ndarray) -> np.ndarray:
    """Return log P(neighbouring class | word class), with one row per context cell and one column per word class."""
    smoothed = transitions + PRIOR_PAIRS
    probs = np.vstack(
        [smoothed.T / smoothed.sum(axis=1), smoothed / smoothed.sum(axis=0)]
    )
    return np.round(np.log(probs) / GAIN_STEP) * GAIN_STEP


def _pack_contexts(tokens: pa.Array, cells: np.ndarray, width: int) -> pa.RecordBatch:
    """Pack each distinct word's nonzero context counts as `ENTRY_DTYPE` entries, so a hot word is one compact row."""
    words = tokens.dictionary_encode()
    keys, counts = np.unique(
        words.indices.to_numpy().astype(np.int64) * width + cells, return_counts=True
    )
    entries = np.empty(len(keys), ENTRY_DTYPE)
    entries["cell"], entries["count"] = keys % width, counts
    offsets = (
        keys.searchsorted(np.arange(len(words.dictionary) + 1) * width)
        * ENTRY_DTYPE.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(entries.tobytes()),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(words.dictionary), buffers)
    return pa.record_batch({"word": words.dictionary, "context": packed})


def _merge_contexts_by_word(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield words and their summed context vectors. Input must be sorted by word; a word may span multiple batches."""
    chunk_rows = max(CELLS_PER_CHUNK // width, 1)
    last_word = pa.array([], pa.binary())
    last_sums = np.zeros((0, width))
    for chunk in (
        batch.slice(start, chunk_rows)
        for batch in batches
        for start in range(0, len(batch), chunk_rows)
    ):
        words = pa.concat_arrays(
            [last_word, chunk["word"].cast(pa.binary())]
        ).dictionary_encode()
        packed = chunk["context"].cast(pa.binary())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(packed)], packed), b"")
        entries = np.frombuffer(joined[0].as_buffer(), ENTRY_DTYPE)
        lengths = pc.binary_length(packed).to_numpy()
        word_idx = np.repeat(
            words.indices.to_numpy()[len(last_word) :], lengths // ENTRY_DTYPE.itemsize
        )
        sums = np.bincount(
            word_idx * width + entries["cell"],
            entries["count"],
            len(words.dictionary) * width,
        )
        sums = sums.reshape(-1, width)
        sums[: len(last_word)] += last_sums
        yield words.dictionary[:-1], sums[:-1]
        last_word = words.dictionary[-1:]
        last_sums = sums[-1:]
    yield last_word, last_sums
