"""Find highly correlated symbols with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Series are hashed with random hyperplanes (Charikar, STOC 2002). Two symbols form a candidate pair if they share
a bucket in any hash table, and a longer sketch filters out most false positives before the series are joined.
The exact correlation is computed for the remaining pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
    zip_with,
)

from lotwise.models.series import build_standardised_series, to_lists, to_matrix
from lotwise.operators.copies import expand_matches_to_duplicates, group_duplicates
from lotwise.operators.skew import join_lookup
from lotwise.operators.tiles import (
    split_into_tiles,
    generate_pairs_between_tiles,
    generate_pairs_within_tiles,
)
from lotwise.workspace import materialize

MIN_CORRELATION = 0.9

# Probability that a pair exactly at the threshold shares no bucket. It is much lower for more correlated pairs.
MISS_PROBABILITY = 0.001

# Hyperplanes added per table each time the symbol count doubles. Unrelated symbols still follow the same market
# and agree on about 63% of the hash bits, so it takes 1.5 hyperplanes to halve the bucket size.
PLANES_PER_DOUBLING = 1.5
MIN_PLANES = 12

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
SKETCH_MARGIN_SIGMAS = 4

PROJECTIONS_PER_CHUNK = 4_000_000


def find_correlated_symbols(
    quotes: DataFrame, threshold: float = MIN_CORRELATION, seed: int = 0
) -> DataFrame:
    """Return pairs of symbols whose daily returns have a Pearson correlation of at least `threshold`."""
    series = build_standardised_series(quotes)
    hash_cols = ["hash_1", "hash_2"]
    hashed = series.select(
        "symbol", *(xxhash64(lit(name), "series").alias(name) for name in hash_cols)
    )
    duplicate_groups = materialize(group_duplicates(hashed, "symbol", hash_cols))
    canonical_symbols = duplicate_groups.filter(col("symbol") == col("original"))

    candidates = _find_candidate_pairs(
        series.join(canonical_symbols, "symbol", "left_semi"),
        canonical_symbols.count(),
        threshold,
        seed,
    )
    dot_product = aggregate(
        zip_with("x", "y", lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
    matches = (
        candidates.join(series.toDF("first", "x"), "first")
        .join(series.toDF("second", "y"), "second")
        .select("first", "second", least(dot_product, lit(1.0)).alias("correlation"))
        .filter(col("correlation") >= threshold)
    )
    self_matches = canonical_symbols.filter(col("copies") > 1).select(
        "symbol", "original", lit(1.0)
    )
    return expand_matches_to_duplicates(
        matches.union(self_matches), duplicate_groups, "symbol"
    ).select(
        col("first").alias("symbol_a"), col("second").alias("symbol_b"), "correlation"
    )


def _find_candidate_pairs(
    series: DataFrame, num_symbols: int, threshold: float, seed: int
) -> DataFrame:
    """Return distinct `first, second` pairs that share a bucket and whose sketches are close in Hamming distance."""
    mismatch_prob = math.acos(threshold) / math.pi
    num_planes = max(
        MIN_PLANES, math.ceil(PLANES_PER_DOUBLING * math.log2(num_symbols + 1))
    )
    num_tables = math.ceil(
        -math.log(MISS_PROBABILITY) / (1 - mismatch_prob) ** num_planes
    )
    sigma = math.sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
    max_distance = SKETCH_BITS * mismatch_prob + SKETCH_MARGIN_SIGMAS * sigma

    hashed = materialize(_hash_series(series, num_tables, num_planes, seed))
    bucket_key = ["table", "code"]
    entries = hashed.select(
        struct("symbol", "sketch").alias("entry"),
        posexplode("codes").alias(*bucket_key),
    )
    shared_buckets = (
        entries.groupBy(bucket_key)
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    tiles = materialize(
        split_into_tiles(
            join_lookup(entries, shared_buckets, bucket_key),
            bucket_key,
            "entry",
            "size",
        )
    )
    cross_tile_pairs = generate_pairs_between_tiles(tiles, bucket_key).select(
        "first", "second"
    )
    pairs = generate_pairs_within_tiles(tiles.select("members")).union(cross_tile_pairs)
    hamming_distance = expr(
        " + ".join(
            f"bit_count(first.sketch[{word}] ^ second.sketch[{word}])"
            for word in range(SKETCH_WORDS)
        )
    )
    return (
        pairs.filter(hamming_distance <= max_distance)
        .selectExpr("first.symbol first", "second.symbol second")
        .distinct()
    )


def _hash_series(
    series: DataFrame, num_tables: int, num_planes: int, seed: int
) -> DataFrame:
    """Compute each symbol's `sketch` and per-table bucket `codes`. All tasks draw the same hyperplanes from `seed`."""
    columns = ["symbol", "sketch", "codes"]
    num_projections = SKETCH_BITS + num_tables * num_planes
    rows_per_chunk = max(1, PROJECTIONS_PER_CHUNK // num_projections)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = None
        for batch in batches:
            for start in range(0, len(batch), rows_per_chunk):
                chunk = batch.slice(start, rows_per_chunk)
                matrix = to_matrix(chunk["series"])
                if normals is None:
                    normals = np.random.default_rng(seed).standard_normal(
                        (matrix.shape[1], num_projections)
                    )
                hash_bits = matrix @ normals > 0
                sketches = np.packbits(hash_bits[:, :SKETCH_BITS], axis=1).view(
                    np.int64
                )
                codes = hash_bits[:, SKETCH_BITS:].reshape(
                    -1, num_tables, num_planes
                ) @ (1 << np.arange(num_planes))
                yield pa.record_batch(
                    [chunk["symbol"], to_lists(sketches), to_lists(codes)],
                    names=columns,
                )

    return series.mapInArrow(
        hash_batches, "symbol STRING, sketch ARRAY<BIGINT>, codes ARRAY<BIGINT>"
    )
