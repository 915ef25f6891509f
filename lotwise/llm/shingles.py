"""Jaccard similarity on word shingles: MinHash signatures, bitmap bounds on set difference, and exact comparison."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lotwise.llm.batches import to_struct_array
from lotwise.llm.words import (
    as_bytes,
    distinct,
    hash_windows,
    mix64,
    lengths_to_offsets,
    random_odd_integers,
    split_on_whitespace,
)

SIGNATURE_SCHEMA = "n_shingles BIGINT, digest BINARY, halves ARRAY<BIGINT>"
BITMAPS_SCHEMA = "ARRAY<STRUCT<width: BIGINT, size: BIGINT, bits: BINARY>>"

# At this width, bitmaps capture about 95% of the symmetric difference between two sets near the threshold.
BITS_PER_SHINGLE = 4
MIN_BITMAP_BITS = 512

COMPARED_WORDS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if their sets of `words`-word shingles have a Jaccard index of at least `threshold`."""

    words: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set. A text shorter than the shingle size has one shingle, or none if it has no words."""
        words = text.lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(self.words, len(words)))),
                strict=False
            )
        )

    def holds(
        self, size_sum: int | np.ndarray, diff_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        return self.threshold.denominator * (
            size_sum - diff_size
        ) >= self.threshold.numerator * (size_sum + diff_size)

    def signatures(
        self, texts: pa.Array, n_halves: int, hashes_per_half: int
    ) -> pa.StructArray:
        """Return each text's shingle count, lowercased-text SHA-256 and MinHash signature.

        The signature consists of `n_halves` LSH half-keys, each combining `hashes_per_half` MinHash values.
        """
        digests = [hashlib.sha256(text.lower()).digest() for text in as_bytes(texts)]
        # A known seed allows crafted hash collisions, so count shingles with a seed derived from the texts.
        seed = int.from_bytes(hashlib.sha256(b"".join(digests)).digest()[:4]) >> 1
        shingle_sets = self.hashed_sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        hashes = np.concatenate(
            [
                hashes if len(hashes) else np.zeros(1, np.uint64)
                for hashes in shingle_sets
            ]
        )
        starts = lengths_to_offsets(np.maximum(sizes, 1))[:-1]

        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        multipliers = (
            random_odd_integers(n_halves * hashes_per_half, seed=0)
            .astype(np.uint32)
            .reshape(n_halves, -1)
        )
        keys = np.tile(
            random_odd_integers(n_halves, seed=1)[:, None], len(shingle_sets)
        )
        for half_idx, hash_idx in np.ndindex(multipliers.shape):
            np.multiply(hashes32, multipliers[half_idx, hash_idx], out=permuted)
            keys[half_idx] = mix64(
                keys[half_idx] ^ np.minimum.reduceat(permuted, starts)
            )
        return to_struct_array(
            n_shingles=np.array(
                list(map(len, self.hashed_sets(texts, seed))), np.int64
            ),
            digest=pa.array(digests, pa.binary()),
            halves=pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * n_halves,
                keys.T.ravel().view(np.int64),
            ),
        )

    def bitmaps(self, texts: pa.Array) -> pa.Array:
        """Build XOR bitmaps in which each shingle toggles one bit (Sandes, Teodoro and Melo, Information Systems 2020).

        The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
        Width depends on set size, so each set also gets bitmaps at the narrower widths of smaller sets it could match.
        """
        rows = []
        for hashes in self.hashed_sets(texts):
            rows.append([])
            width = _bitmap_width(int(len(hashes) * self.threshold))
            while width <= _bitmap_width(len(hashes)):
                flip_counts = np.bincount(
                    hashes.view(np.int64) & (width - 1), minlength=width
                )
                rows[-1].append(
                    {
                        "width": width,
                        "size": len(hashes),
                        "bits": np.packbits(flip_counts & 1).tobytes(),
                    }
                )
                width *= 2
        return pa.array(
            rows,
            pa.list_(
                pa.struct(
                    {"width": pa.int64(), "size": pa.int64(), "bits": pa.binary()}
                )
            ),
        )

    def hashed_sets(self, texts: pa.Array, seed: int = 0) -> list[np.ndarray]:
        """Return each text's shingle set as a sorted array of 64-bit hashes."""
        words = split_on_whitespace([text.lower() for text in as_bytes(texts)])
        window_starts, hashes = hash_windows(
            words.hashes(seed), words.bounds, self.words, keep_short=True
        )
        return [
            distinct(doc_hashes)
            for doc_hashes in np.split(
                hashes, window_starts.searchsorted(words.bounds[1:-1])
            )
        ]


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix between `left` and `right`, which each hold one bitmap per row."""
    chunk_rows = max(1, COMPARED_WORDS_PER_CHUNK // right.size)
    xor_chunks = (
        left[start : start + chunk_rows, None] ^ right
        for start in range(0, len(left), chunk_rows)
    )
    return np.concatenate(
        [np.bitwise_count(chunk).sum(axis=2, dtype=np.int64) for chunk in xor_chunks]
    )


def _bitmap_width(n_shingles: int) -> int:
    return max(MIN_BITMAP_BITS, 1 << (BITS_PER_SHINGLE * n_shingles).bit_length())
