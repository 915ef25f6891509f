"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is compiled to a trie with failure links (LinMaxMatch; Song et al., EMNLP 2021). Each node stores how
many pieces greedy matching would emit on a mismatch and where matching resumes, so no backtracking is needed. The
automaton is broadcast, and counting requires no shuffle.
"""

import string
import unicodedata
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from lotwise.llm.batches import (
    PassthroughColumns,
    broadcast,
    make_chunked_udf,
    to_struct_array,
)
from lotwise.llm.words import Characters, Words, lengths_to_offsets

CONTINUATION_PREFIX = "##"
WORD_START = "▁"

# Node IDs: the root for word-initial pieces, the root for continuation pieces, and the null node.
FIRST, LATER, NOWHERE = 0, 1, -1

# Longer words are counted individually, so that a few outliers do not prolong the vectorised loop.
MAX_STEPPED_BYTES = 256

BLANK, PUNCTUATION, LETTER = range(3)


class WordPieceCounter:
    """Token-counting automaton for a WordPiece vocabulary whose continuation pieces start with `##`."""

    def __init__(self, vocabulary: Iterable[str]):
        pieces = {_path(piece) for piece in vocabulary if piece}
        prefixes = {
            (root, encoded[:end])
            for root, encoded in pieces
            for end in range(1, len(encoded) + 1)
        }
        paths = [
            (FIRST, b""),
            (LATER, b""),
            *sorted(prefixes, key=lambda path: (len(path[1]), path)),
        ]
        node_ids = {path: node for node, path in enumerate(paths)}

        # Edges are indexed by high nibble, then low nibble, which uses an eighth of the memory of a full table.
        self._by_high = np.zeros((len(paths), 16), np.int32)
        self._by_low = np.full((len(paths), 16), NOWHERE, np.int32)
        self._failure = np.full(len(paths), NOWHERE, np.int32)
        self._pops = np.zeros(len(paths), np.int32)
        for node, (root, prefix) in enumerate(paths[2:], start=2):
            parent = node_ids[root, prefix[:-1]]
            byte = prefix[-1]
            row = self._by_high[parent, byte >> 4] = (
                self._by_high[parent, byte >> 4] or node
            )
            self._by_low[row, byte & 15] = node
            if (root, prefix) in pieces:
                self._failure[node], self._pops[node] = LATER, 1
            else:
                self._failure[node], popped = self._advance(self._failure[parent], byte)
                self._pops[node] = self._pops[parent] + popped

    @classmethod
    def from_vocabulary_file(cls, path: str | Path) -> "WordPieceCounter":
        """Build a counter from a vocabulary file with one piece per line."""
        return cls(Path(path).read_text(encoding="utf-8").split("\n"))

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "WordPieceCounter":
        """Build a counter from the vocabulary of a SentencePiece model."""
        return cls(load_sentencepiece_vocabulary(path))

    def count(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, `n_tokens` and `n_unknown`, all 0 for a null or blank text.

        Text is split on whitespace, and each punctuation mark is a word. Case and accents are preserved. A word that
        greedy matching cannot fully tokenize counts as one unknown token. There is no limit on word length.
        """
        counter_bc = broadcast(docs.sparkSession, self)
        count_udf = make_chunked_udf(
            lambda texts: counter_bc.value.count_batch(texts),
            "n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT",
        )
        passthrough = PassthroughColumns(docs, "text")
        with_counts = passthrough.rows.withColumn("counts", count_udf("text")).select(
            "*", "counts.*"
        )
        return passthrough.restore(with_counts, "n_words", "n_tokens", "n_unknown")

    def count_batch(self, texts: pa.Array) -> pa.StructArray:
        """Return the word, token and unknown-token counts for each text in a batch."""
        words = _pre_tokenize(texts)
        n_pieces = np.zeros(len(words.starts), np.int64)
        is_short = words.ends - words.starts <= MAX_STEPPED_BYTES
        n_pieces[is_short] = self._count_in_step(
            words.data, words.starts[is_short], words.ends[is_short]
        )
        for i in np.flatnonzero(~is_short):
            n_pieces[i] = self.count_word(words.data[words.starts[i] : words.ends[i]])
        known, unknown = (
            np.diff(lengths_to_offsets(values)[words.bounds])
            for values in (n_pieces, n_pieces == 0)
        )
        return to_struct_array(
            n_words=np.diff(words.bounds), n_tokens=known + unknown, n_unknown=unknown
        )

    def count_word(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it is unknown."""
        node, n_pieces = FIRST, 0
        for byte in word:
            node, popped = self._advance(node, byte)
            n_pieces += popped
        while node not in (LATER, NOWHERE):
            node, n_pieces = self._failure[node], n_pieces + self._pops[node]
        return int(n_pieces) if node == LATER else 0

    def _advance(self, node: int, byte: int) -> tuple[int, int]:
        """Consume a byte, following failure links as needed. Return the next node and the number of pieces emitted."""
        popped = 0
        while node != NOWHERE:
            child = self._by_low[self._by_high[node, byte >> 4], byte & 15]
            if child != NOWHERE:
                return child, popped
            node, popped = self._failure[node], popped + self._pops[node]
        return NOWHERE, popped

    def _count_in_step(
        self, data: bytes, pos: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Vectorised `count_word`. In each iteration, every active word consumes a byte or follows a failure link."""
        values = np.frombuffer(data, np.uint8)
        counts = np.zeros(len(pos), np.int64)
        word_ids, node, n_pieces = (
            np.arange(len(pos)),
            np.full(len(pos), FIRST, np.int32),
            np.zeros(len(pos), np.int32),
        )
        while len(word_ids):
            byte = values.take(pos)
            child = self._by_low.take(
                self._by_high.take(node * 16 + (byte >> 4)) * 16 + (byte & 15)
            )
            at_end = pos == ends
            use_failure = (child == NOWHERE) | at_end
            n_pieces += self._pops.take(node) * use_failure
            node, pos = (
                child + (self._failure.take(node) - child) * use_failure,
                pos + ~use_failure,
            )
            is_done = at_end & (node == LATER)
            counts[word_ids[is_done]] = n_pieces[is_done]
            active = np.flatnonzero(~is_done & (node != NOWHERE))
            word_ids, node, n_pieces, pos, ends = (
                arr.take(active) for arr in (word_ids, node, n_pieces, pos, ends)
            )
        return counts


def load_sentencepiece_vocabulary(path: str | Path) -> set[str]:
    """Load a SentencePiece model's regular pieces in WordPiece format. One-character pieces may also start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    )
    pieces = {
        piece
        for piece in map(model.id_to_piece, regular_ids)
        if not piece.endswith(WORD_START)
    }
    continuations = {piece for piece in pieces if not piece.startswith(WORD_START)}
    initial = {piece[1:] for piece in pieces - continuations} | {
        piece for piece in continuations if len(piece) == 1
    }
    return initial | {CONTINUATION_PREFIX + piece for piece in continuations}


def _path(piece: str) -> tuple[int, bytes]:
    is_continuation = (
        piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
    )
    return (
        (LATER, piece.removeprefix(CONTINUATION_PREFIX).encode())
        if is_continuation
        else (FIRST, piece.encode())
    )


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split texts on whitespace and punctuation, keeping each punctuation mark as a separate word."""
    characters = Characters.of(texts)
    kinds = characters.table(_classify_character, np.uint8).take(characters.codes)
    boundaries = np.flatnonzero(
        (np.diff(kinds, prepend=np.uint8(BLANK)) != 0) | (kinds == PUNCTUATION)
    )
    word_segments = np.flatnonzero(kinds[boundaries] != BLANK)
    starts = boundaries[word_segments]
    ends = boundaries[word_segments + 1]
    data = str(characters.codes.data, "utf-32-le").encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    return Words(
        data,
        byte_offsets[starts],
        byte_offsets[ends],
        np.searchsorted(starts, characters.offsets),
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return BLANK
    return (
        PUNCTUATION
        if character in string.punctuation or unicodedata.category(character)[0] == "P"
        else LETTER
    )
