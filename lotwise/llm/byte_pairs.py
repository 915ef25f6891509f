"""Byte-level BPE with tiktoken and a local rank file. The ranks are broadcast and nothing is shuffled."""

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from lotwise.llm.batches import (
    PassthroughColumns,
    broadcast,
    make_chunked_udf,
    to_struct_array,
)
from lotwise.llm.words import as_bytes, lengths_to_offsets

# Pre-tokenization pattern for GPT-2 style vocabularies. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that end a match in any context: at the start of whitespace, and between a word and its punctuation.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?/+，。、]")

SEGMENT_CHARS = 32_768

ENCODED_SCHEMA = (
    "token_ids ARRAY<INT>, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
)


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer that maps token bytes to ranks. Special-token strings are encoded as ordinary text."""

    ranks: dict[bytes, int]
    segment_chars: int = SEGMENT_CHARS

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids`, `n_tokens` and two checksums for downstream integrity checks.

        `ids_sha256` covers the ids as little-endian 32-bit integers, and `decoded_sha256` covers the decoded bytes.
        Null and empty texts produce no tokens. Invalid UTF-8 bytes are encoded as the replacement character.
        """
        codec = broadcast(docs.sparkSession, replace(self))
        encode_udf = make_chunked_udf(
            lambda texts: codec.value._encode_batch(texts), ENCODED_SCHEMA
        )
        passthrough = PassthroughColumns(docs, "text")
        encoded = passthrough.rows.withColumn("encoded", encode_udf("text")).select(
            "*", "encoded.*"
        )
        return passthrough.restore(
            encoded, "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"
        )

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Decode each list of token ids to raw bytes, which may end in an incomplete UTF-8 character.

        The output is null if the list is null or contains a null or unknown id.
        """
        codec = broadcast(df.sparkSession, replace(self))
        decode_udf = make_chunked_udf(
            lambda id_lists: pa.array(
                map(codec.value._decode, id_lists.to_pylist()), pa.binary()
            ),
            "BINARY",
        )
        return df.withColumn(output_col, decode_udf(ids_col))

    def encode_text(self, text: str) -> np.ndarray:
        """Return the token ids of one text, encoding it segment by segment to limit memory use."""
        id_arrays = [np.empty(0, "<u4")]
        for segment in split_into_segments(text, self.segment_chars):
            if len(segment) <= 2 * self.segment_chars:
                ids = self._encoding.encode_ordinary(segment)
            else:
                # tiktoken's regex engine overflows its stack on very long matches, so pre-tokenize this segment here.
                ids = [
                    i
                    for match in regex.finditer(SPLIT_PATTERN, segment)
                    for i in self._unsplit(match[0])
                ]
            id_arrays.append(np.array(ids, "<u4"))
        return np.concatenate(id_arrays)

    def _encode_batch(self, texts: pa.Array) -> pa.StructArray:
        ids = [
            self.encode_text(text.decode(errors="replace")) for text in as_bytes(texts)
        ]
        offsets = lengths_to_offsets([len(row) for row in ids])
        return to_struct_array(
            token_ids=pa.ListArray.from_arrays(
                offsets, np.concatenate(ids).astype(np.int32)
            ),
            n_tokens=np.diff(offsets),
            ids_sha256=pa.array(hashlib.sha256(row).hexdigest() for row in ids),
            decoded_sha256=pa.array(
                hashlib.sha256(self._decode(row.tolist())).hexdigest() for row in ids
            ),
        )

    def _decode(self, ids: list[int | None] | None) -> bytes | None:
        try:
            return self._encoding.decode_bytes(ids)
        except (KeyError, OverflowError, TypeError):
            return None

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "split",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self):
        encoding = tiktoken.Encoding(
            "unsplit", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )
        return encoding.encode_ordinary


def split_into_segments(text: str, segment_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `segment_chars` characters, without changing its tokens."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
