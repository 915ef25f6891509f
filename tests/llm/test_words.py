import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import batches
from lotwise.llm.words import (
    Characters,
    HashSet,
    as_bytes,
    hash_windows,
    split_on_whitespace,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words


def decode_words(words):
    decoded = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[first:last] for first, last in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.sampled_from(EDGE_CASE_TEXTS)))
def test_splits_words_on_ascii_whitespace_only(texts):
    assert decode_words(
        split_on_whitespace(as_bytes(pa.array(texts, pa.string())))
    ) == list(map(split_words, texts))


@settings(deadline=None)
@given(st.lists(st.text()))
def test_case_folded_words_keep_original_offsets(texts):
    characters = Characters.of(pa.array(texts, pa.string()))
    words, starts, ends = characters.folded_words()
    assert list(zip(starts, ends)) == [
        match.span() for match in re.finditer(r"[^\W_]+", " ".join(texts))
    ]
    assert list(map(len, decode_words(words))) == [
        len(re.findall(r"[^\W_]+", text)) for text in texts
    ]


def test_unspaced_scripts_can_be_tokenized_by_character():
    characters = Characters.of(pa.array(["ab漢字12か。x", "한국 어"]))
    words, starts, ends = characters.folded_words(characters.unspaced())
    assert decode_words(words) == [["ab", "漢", "字", "12", "か", "x"], ["한국", "어"]]
    assert list(zip(starts, ends))[:6] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
        (8, 9),
    ]


def test_folded_words_are_case_insensitive():
    text = "Große École, οδός 12!"
    from_original, from_uppercase = decode_words(
        Characters.of(pa.array([text, text.upper()])).folded_words()[0]
    )
    assert from_original == from_uppercase == ["grosse", "école", "οδόσ", "12"]


def test_word_hash_depends_on_every_byte_at_any_length():
    unique_words = {
        b"a" * prefix_len + byte + b"a" * suffix_len
        for prefix_len in range(60)
        for suffix_len in (0, 9)
        for byte in (b"\0", b"b")
    }
    hashes = split_on_whitespace([b" ".join(unique_words)] * 2).hashes().reshape(2, -1)
    assert len(set(hashes[0])) == len(unique_words) and (hashes[0] == hashes[1]).all()


def test_window_hashes_are_order_sensitive_and_respect_text_boundaries():
    words = split_on_whitespace([b"a b c a b c", b"c b a", b"", b"a b", b"c", b"a b"])
    window_starts, hashes = hash_windows(
        words.hashes(), words.bounds, 3, keep_short=True
    )
    assert window_starts.tolist() == [0, 1, 2, 3, 6, 9, 11, 12]
    assert [hashes.tolist().index(value) for value in hashes] == [
        0,
        1,
        2,
        0,
        4,
        5,
        6,
        5,
    ]
    assert hash_windows(words.hashes(), words.bounds, 3)[0].tolist() == [0, 1, 2, 3, 6]


def test_hash_set_lookup_handles_duplicates_and_empty_set():
    lookup_hashes = np.array([7, 3, 2**63 + 3, 9], np.uint64)
    hash_set = HashSet(np.array([3, 7, 7], np.uint64))
    assert [indices.tolist() for indices in hash_set.find(lookup_hashes)] == [
        [0, 1],
        [1, 0],
    ]
    assert [indices.tolist() for indices in hash_set.find_all(lookup_hashes)] == [
        [0, 0, 1],
        [1, 2, 0],
    ]
    assert not len(HashSet(lookup_hashes[:0]).find(lookup_hashes)[0])


def test_chunks_cover_every_value_once(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 200)
    texts = pa.array(EDGE_CASE_TEXTS * 2)
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in batches.chunks(texts)]
    assert len(chunks) > 4 and all(chunks) and sum(chunks, []) == EDGE_CASE_TEXTS * 2
    assert not list(batches.chunks(texts[:0]))
