"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")

# Words are hashed in vectorised eight-byte blocks. The few that are longer than this are hashed individually.
LONG_WORD_BYTES = 48

# The Unicode blocks of Thai, Lao, Tibetan, Myanmar, Khmer, Japanese kana and Han ideographs.
UNSPACED = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U000323af]"
)


@dataclass(frozen=True)
class Words:
    """Word `w` is `data[starts[w]:ends[w]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        byte_masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
        hashes = random_odd_integers(LONG_WORD_BYTES + 1, seed)[
            np.minimum(lengths, LONG_WORD_BYTES)
        ]
        hashes = mix64(
            hashes ^ (uint64_view[self.starts] & byte_masks[np.minimum(lengths, 8)])
        )
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[active] - offset
            block = (
                uint64_view[self.starts[active] + offset]
                & byte_masks[np.minimum(remaining, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ block)
            active = active[remaining > 8]
        for i in active:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]], seed
            )
        return hashes


@dataclass(frozen=True)
class Characters:
    """The code points of a batch. Text `t` starts at `offsets[t]` and is followed by one space."""

    codes: np.ndarray
    offsets: np.ndarray
    alphabet: list[int]

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Decode the texts. Invalid UTF-8 bytes become the replacement character."""
        strings = [text.decode(errors="replace") for text in as_bytes(texts)]
        codes = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        alphabet = [
            *range(128),
            *np.flatnonzero(np.bincount(codes[codes > 127])).tolist(),
        ]
        return cls(
            codes, lengths_to_offsets([len(text) + 1 for text in strings]), alphabet
        )

    def table(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Build a lookup table, indexed by code point, by applying `func` to each character in the alphabet."""
        values = np.zeros(self.alphabet[-1] + 1, dtype)
        values[self.alphabet] = [func(chr(code)) for code in self.alphabet]
        return values

    def unspaced(self) -> np.ndarray:
        """Return the positions of letters and numerals from scripts written without spaces between words."""
        table = self.table(
            lambda c: c.isalnum() and not c.isdecimal() and bool(UNSPACED.match(c)),
            bool,
        )
        return np.flatnonzero(table.take(self.codes) if table.any() else [])

    def folded_words(
        self, standalone: np.ndarray | None = None
    ) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the case-folded alphanumeric words, with their start and end character offsets.

        Characters at the `standalone` positions always become single-character words.
        """
        folded = self.table(
            lambda c: ord(c.lower()[0]) if c.isalnum() else SPACE, np.uint32
        ).take(self.codes)
        if standalone is None or not len(standalone):
            starts, ends = runs(folded != SPACE)
        else:
            folded[standalone] = SPACE
            starts, ends = runs(folded != SPACE)
            starts = np.sort(np.append(starts, standalone))
            ends = np.sort(np.append(ends, standalone + 1))
            folded[standalone] = self.codes[standalone]
            folded = np.insert(folded, np.append(standalone, standalone + 1), SPACE)
        # Normalise sharp s and final sigma, which do not round-trip through upper case.
        data = (
            str(folded.data, "utf-32-le").replace("ß", "ss").replace("ς", "σ").encode()
        )
        byte_runs = runs(np.frombuffer(data, np.uint8) != SPACE)
        return (
            Words(data, *byte_runs, np.searchsorted(starts, self.offsets)),
            starts,
            ends,
        )


class HashSet:
    """Sorted 64-bit hashes, optimised for bulk lookups that mostly miss."""

    def __init__(self, known: np.ndarray):
        self.known = known
        # A prefilter on the low bits rejects most misses much faster than a binary search.
        self._occupied = np.zeros(1 << (16 * len(known)).bit_length(), bool)
        self._occupied[self._slots(known)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` that are in the set, and the first index of each in `known`."""
        candidates = np.flatnonzero(self._occupied.take(self._slots(hashes)))
        positions = np.minimum(
            np.searchsorted(self.known, hashes[candidates]), len(self.known) - 1
        )
        is_known = self.known[positions] == hashes[candidates]
        return candidates[is_known], positions[is_known]

    def find_all(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like `find`, but return every match for hashes that are duplicated in `known`."""
        matched, starts = self.find(hashes)
        counts = self.known.searchsorted(self.known, "right")[starts] - starts
        return matched.repeat(counts), concat_ranges(starts, counts)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_on_whitespace(texts: list[bytes]) -> Words:
    """Split texts into words on ASCII whitespace."""
    data = b" ".join([*texts, b""])
    values = np.frombuffer(data, np.uint8)
    starts, ends = runs(
        (values != SPACE) & ((values < ord("\t")) | (values > ord("\r")))
    )
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sliding window of `size` words within a text.

    With `keep_short`, a non-empty text with fewer than `size` words counts as one window.
    """
    word_counts = np.diff(bounds)
    window_counts = np.maximum(word_counts - size + 1, (word_counts > 0) & keep_short)
    window_starts = concat_ranges(bounds[:-1], window_counts)
    # Zero-pad each text so that windows do not extend into the next one.
    padded_bounds = bounds + size * np.arange(len(bounds))
    padded = np.zeros(padded_bounds[-1] + size, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = hashes
    sums = np.zeros(padded_bounds[-1], np.uint64)
    for offset, factor in enumerate(random_odd_integers(size, seed=size)):
        sums += padded[offset : offset + len(sums)]
        sums *= factor
    return window_starts, mix64(sums[concat_ranges(padded_bounds[:-1], window_counts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def random_odd_integers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers that are reproducible across machines."""
    return mix64(
        np.arange(count, dtype=np.uint64) + np.uint64(seed + 1 << 32)
    ) | np.uint64(1)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment boundaries."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers this is several times faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
