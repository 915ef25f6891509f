"""A size-bounded Bloom filter that avoids shuffling rows that cannot match in a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, lit, pmod, xxhash64

from lotwise.llm.batches import broadcast
from lotwise.workspace import materialize

# The filter is capped at 32 MiB. Exceeding its capacity only sends more false positives to the join.
MAX_WORDS = 1 << 22
WORDS_PER_HASH = 8

# A hash's low bits select a 64-bit word of the filter, and its bits at these offsets select three bits in that word.
BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A membership test for hashes, with no false negatives and few false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, count: int) -> "BloomFilter":
        """Build a filter from the 64-bit `hash` column of about `count` rows, collecting only the aggregated words."""
        words = np.zeros(
            min(MAX_WORDS, 1 << (WORDS_PER_HASH * count).bit_length()), np.int64
        )
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in BIT_SHIFTS
            )
        )
        nonzero_words = (
            df.groupBy(pmod("hash", lit(len(words)))).agg(bit_or(bitmask)).toArrow()
        )
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        hashes = hashes.view(np.int64)
        for shift in BIT_SHIFTS:
            words = self.words.take(hashes & (len(self.words) - 1))
            matches = np.flatnonzero((words >> (hashes >> shift & 63) & 1) != 0)
            indices = indices[matches]
            hashes = hashes[matches]
        return indices


def bloom_might_contain(keys: DataFrame, key: str) -> Column:
    """Return a predicate for whether column `key` is in `keys`, with few false positives. Scans `keys` twice."""
    bloom = broadcast(
        keys.sparkSession,
        BloomFilter.of(keys.select(xxhash64(key).alias("hash")), keys.count()),
    )

    @arrow_udf("BOOLEAN")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[bloom.value.passing(hashes.to_numpy())] = True
        return pa.array(mask)

    return might_contain(xxhash64(key))


def bloom_anti_join(df: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Run an exact anti join for wide rows with few matches. Scans `df` twice but shuffles only candidate matches."""
    excluded_keys = materialize(excluded_keys.select(key))
    is_candidate = bloom_might_contain(excluded_keys, key)
    return df.filter(~is_candidate).unionByName(
        df.filter(is_candidate).join(excluded_keys, key, "left_anti")
    )
