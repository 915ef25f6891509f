import struct
import unicodedata
from dataclasses import replace
from hashlib import sha256
from string import punctuation

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import queries
from lotwise.llm.byte_pairs import SPLIT_PATTERN, split_into_segments
from lotwise.llm.token_counts import WordPieceCounter, load_sentencepiece_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_text,
    read_sample_rows,
)

TRICKY_CHARACTERS = " \t\n\r\xa0\x85\x1c 'stlre.,!/+1²é漢。_🙂"
PIECES = st.builds(
    str.__add__,
    st.sampled_from(["", "##", "##"]),
    st.text("abé", min_size=1, max_size=4),
)


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return queries.load_byte_pair_codec(tokenizer_dir)


@pytest.fixture(scope="module")
def eager_codec(codec):
    return replace(codec, segment_chars=1)


@pytest.fixture(scope="module")
def encode_whole(codec):
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_digests_match_tiktoken_on_sample_data(spark, sample_dir, encode_whole):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
        for ids in [encode_whole(text)]
    ]
    assert to_multiset(queries.byte_pair_encoding(spark, sample_dir)) == to_multiset(
        expected
    )


@settings(deadline=None, max_examples=400)
@given(st.text(TRICKY_CHARACTERS, max_size=40))
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    eager_codec, encode_whole, text
):
    assert "".join(split_into_segments(text, 1)) == text
    assert eager_codec.encode_text(text).tolist() == encode_whole(text)


def test_edge_case_and_long_texts_round_trip_exactly(spark, codec, encode_whole):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(1, 30_000),
        " " * 1_100_000 + "x",
        "ab" * 100_000,
    ]
    result = (
        codec.decode(codec.encode(documents(spark, enumerate(texts), 1)))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert result["decoded"] == [(text or "").encode() for text in texts]
    assert result["token_ids"][:-2] == [encode_whole(text or "") for text in texts[:-2]]
    assert result["n_tokens"] == list(map(len, result["token_ids"]))


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, codec):
    token_id_lists = [[codec.ranks[b"\xf0"]], [], None, [None], [-1], [10**6]]
    decoded_df = codec.decode(
        spark.createDataFrame(
            enumerate(token_id_lists), "n INT, token_ids ARRAY<INT>"
        ).coalesce(1)
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def reference_wordpiece_counts(text, vocabulary):
    """Return `(n_words, n_tokens, n_unknown)` using greedy longest-match-first tokenization."""
    punctuation_chars = {
        c
        for c in text or ""
        if c in punctuation or unicodedata.category(c).startswith("P")
    }
    piece_counts = []
    for word in "".join(
        f" {c} " if c in punctuation_chars else c for c in text or ""
    ).split():
        n_pieces = 0
        while word:
            prefix = "##" if n_pieces else ""
            end = next(
                (
                    end
                    for end in range(min(len(word), 40), 0, -1)
                    if prefix + word[:end] in vocabulary
                ),
                None,
            )
            word, n_pieces = (word[end:], n_pieces + 1) if end else ("", 0)
        piece_counts.append(n_pieces)
    return (
        len(piece_counts),
        sum(piece_counts) + piece_counts.count(0),
        piece_counts.count(0),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.sets(PIECES, max_size=30),
    st.sampled_from([set(), {"a", "b", "##a", "##b"}]),
    st.lists(st.text("aabbéè .", max_size=14), min_size=1, max_size=4),
)
def test_automaton_counts_match_greedy_reference(pieces, letters, texts):
    texts.append("".join(filter(str.isalpha, texts[0])) * 100)
    counts = WordPieceCounter(pieces | letters).count_batch(pa.array(texts))
    expected = [reference_wordpiece_counts(text, pieces | letters) for text in texts]
    assert [tuple(row.values()) for row in counts.to_pylist()] == expected


def test_token_counts_match_greedy_reference_on_sample_data(
    spark, sample_dir, tokenizer_dir
):
    vocabulary = load_sentencepiece_vocabulary(tokenizer_dir / queries.PIECE_MODEL)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *reference_wordpiece_counts(text, vocabulary)) for doc_id, text in rows
    ]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(expected)


def test_counts_tokens_in_edge_case_texts_with_vocabulary_file(spark, tmp_path):
    vocabulary = ["[UNK]", "w", "##w", "##wwwx", "x", "it", "'", "漢", "##字", "。"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary) + "\n", encoding="utf-8")
    texts = [*EDGE_CASE_TEXTS, "x " * 400_000]
    counts_df = WordPieceCounter.from_vocabulary_file(tmp_path / "vocab.txt").count(
        documents(spark, enumerate(texts))
    )
    assert to_multiset(counts_df.drop("text")) == to_multiset(
        (n, *reference_wordpiece_counts(text, vocabulary))
        for n, text in enumerate(texts)
    )
