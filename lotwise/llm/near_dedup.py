"""Near-duplicate detection using MinHash LSH with tensored banding (Christiani, SISAP 2019).

Each document gets a left and a right collection of half keys, and each left-right pair forms the key of one hash
table. So 2 x 28 half keys of 5 minhashes yield 784 tables, which would otherwise require 7,840 minhashes.
Documents that share a bucket are candidate pairs, and every edge is verified against the full shingle sets.

Bucket sizes are not capped, yet the cost of a large duplicate group stays linear in its size:

- Texts that differ only in case, and so have the same SHA-256 when lowercased, are deduplicated before the search.
- Buckets with mostly the same members, which one group produces across many tables, are merged.
- A first pass over the diagonal tables verifies at most two likely matches per document, which resolves the groups
  almost completely.
- All tables are then built, but only from half keys shared by several groups. That pass is rerun on their large buckets.
- Any bucket that is still oversized is split by a lossless prefix filter.
- A final pass compares all documents in a bucket that are still in different groups.
- Buckets are split into tiles, and a lossless bitmap filter prunes dissimilar pairs before they are emitted as rows.
- The text of a document with many candidate matches is replicated, to spread verification across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from lotwise.llm.batches import PassthroughColumns, make_chunked_udf
from lotwise.llm.bloom import bloom_might_contain
from lotwise.llm.crowds import split_hot_keys
from lotwise.llm.shingles import (
    BITMAPS_SCHEMA,
    SIGNATURE_SCHEMA,
    JaccardSimilarity,
    pairwise_hamming_distances,
)
from lotwise.llm.words import as_bytes, mix64
from lotwise.operators.links import connected_components
from lotwise.operators.market import Market
from lotwise.operators.skew import join_lookup
from lotwise.session import get_shuffle_partitions
from lotwise.workspace import materialize, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_SIZE = 256
PARTNERS_PER_COPY = 32
LARGE_BUCKET = 32

# A half key is assigned to its most common home bucket if at least this fraction of its documents have that home.
TYPICAL_SHARE = 0.125

# Up to this many mixed-group tiles, comparing a bucket's bitmaps is cheaper than sorting its shingles.
MAX_MIXED_TILES = 8


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding parameters: two collections of `per_side` half keys, each made of `hashes_per_half` minhashes."""

    per_side: int = 28
    hashes_per_half: int = 5

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two sets share no bucket. The defaults give 3e-5 at 0.8 and 2e-7 at 0.85."""
        return 1 - (1 - (1 - jaccard**self.hashes_per_half) ** self.per_side) ** 2


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    bands: TensoredBands = TensoredBands(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's minimum id) and `kept` (true for that id).

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents match if their shingle sets have a Jaccard
    similarity of at least `threshold`; check `bands.miss_chance` before lowering it. A text with no words matches
    nothing. Rows that share an id are treated as one document, which can match on any of their texts. A row with a
    null id matches nothing, has no component and is kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    docs = docs.select(col("doc_id").cast("long").alias("node"), "text")
    signature_udf = make_chunked_udf(
        lambda texts: similarity.signatures(
            texts, 2 * bands.per_side, bands.hashes_per_half
        ),
        SIGNATURE_SCHEMA,
    )
    signatures = materialize(
        docs.select("node", signature_udf("text").alias("signature")).select(
            "node", "signature.*"
        )
    )

    unique_docs, exact_edges = _deduplicate_exact(
        signatures.filter(col("node").isNotNull() & (col("n_shingles") > 0))
    )
    half_keys = stored(_find_shared_half_keys(unique_docs, bands.per_side), "halves")
    candidates = materialize(
        half_keys.groupBy("node")
        .agg(_has_both_sides())
        .filter("has_both")
        .select("node")
    )
    texts = materialize(
        docs.filter(bloom_might_contain(candidates, "node"))
        .join(candidates, "node", "left_semi")
        .distinct()
    )
    bitmaps = materialize(
        texts.select(
            "node", inline(make_chunked_udf(similarity.bitmaps, BITMAPS_SCHEMA)("text"))
        )
    )

    def verify_likely_pairs(entries: DataFrame, buckets: DataFrame) -> DataFrame:
        return _verify_candidates(
            _find_likely_pairs(_build_tiles(entries, buckets, bitmaps), similarity),
            texts,
            similarity,
        )

    diagonal = materialize(_find_diagonal_buckets(half_keys)).withColumn(
        "group", col("node")
    )
    groups = connected_components(
        exact_edges.union(
            verify_likely_pairs(diagonal, _find_mixed_buckets(diagonal, tile_size))
        )
    )

    entries = materialize(
        _find_unresolved_buckets(half_keys, _with_groups(candidates, groups), diagonal)
    )
    buckets = materialize(_find_mixed_buckets(entries, tile_size))
    if not (
        large_buckets := buckets.filter(col("total") > min(LARGE_BUCKET, tile_size))
    ).isEmpty():
        groups = _merge_components(
            groups, materialize(verify_likely_pairs(entries, large_buckets))
        )
        entries = materialize(_with_groups(entries, groups))
        buckets = materialize(_find_mixed_buckets(entries, tile_size))
    if not (
        hot_buckets := buckets.filter(col("mixed_tiles") > MAX_MIXED_TILES)
    ).isEmpty():
        entries = materialize(split_hot_keys(entries, hot_buckets, texts, similarity))
        buckets = _find_mixed_buckets(entries, tile_size)
    remaining_pairs = _find_all_candidate_pairs(
        materialize(_build_tiles(entries, buckets, bitmaps)), similarity
    )
    groups = _merge_components(
        groups, materialize(_verify_candidates(remaining_pairs, texts, similarity))
    )

    min_ids = groups.groupBy("component").agg(F.min("node").alias("first"))
    members = signatures.join(join_lookup(groups, min_ids, "component"), "node", "left")
    component_id = coalesce("first", "node")
    return members.select(
        col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the document that `find_near_duplicate_groups` keeps from each group, with its original columns.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first as JSON. Apart from
    dropped rows and rows that share an id, almost nothing is shuffled.
    """
    columns = PassthroughColumns(docs, "doc_id", "text")
    rows = columns.rows
    groups = find_near_duplicate_groups(columns.rows, **options)
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    may_be_duplicate = bloom_might_contain(
        duplicate_ids.select(col("doc_id").cast(rows.schema["doc_id"].dataType)),
        "doc_id",
    )
    other_cols = struct(*rows.drop("text").columns)
    deduplicated = (
        rows.filter(may_be_duplicate)
        .join(duplicate_ids.filter("NOT kept"), "doc_id", "left_anti")
        .groupBy("doc_id", "text")
        .agg(min_by(other_cols, to_json(other_cols)).alias("others"))
        .select("text", "others.*")
    )
    return columns.restore(rows.filter(~may_be_duplicate).unionByName(deduplicated))


def join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join unordered `node, neighbour` pairs to `node, text` rows, adding `text` and `other_text`.

    A document with many near duplicates is a hot key, but the pair rows are too small for adaptive execution to detect
    the skew. The join is therefore salted: its text is replicated once per few pairs, and it becomes their `neighbour`.
    """
    endpoints = pairs.select(explode(array("node", "neighbour")).alias("node"))
    salt_counts = endpoints.groupBy("node").agg(
        ceil(count("*") / PARTNERS_PER_COPY).alias("copies")
    )
    hot_keys = Market(salt_counts.filter(col("copies") > 1), "node")
    num_salts = coalesce("copies", lit(1))

    def salt_endpoint(other_col: str) -> Column:
        return struct(
            num_salts.alias("copies"),
            "node",
            pmod(xxhash64(other_col), num_salts).alias("copy"),
        )

    swapped = hot_keys.join(pairs, ["node"], "left").select(
        salt_endpoint("neighbour").alias("one"), col("neighbour").alias("node")
    )
    endpoint_pairs = hot_keys.join(swapped, ["node"], "left").select(
        "one", salt_endpoint("one.node").alias("other")
    )
    lesser = least("one", "other")
    greater = greatest("one", "other")
    salted = endpoint_pairs.select(
        lesser["node"], lesser["copy"], greater["node"], greater["copy"]
    )

    replicated = texts.select("node", lit(0).cast("long").alias("copy"), "text")
    if hot_keys.row_count:
        extra_salts = explode(sequence(lit(1), num_salts - 1))
        replicated = replicated.union(
            hot_keys.join(texts, ["node"]).select("node", extra_salts, "text")
        )
    return (
        salted.toDF("node", "copy", "neighbour", "other_copy")
        .join(replicated, ["node", "copy"])
        .join(
            replicated.toDF("neighbour", "other_copy", "other_text"),
            ["neighbour", "other_copy"],
        )
        .select("node", "neighbour", "text", "other_text")
    )


def _deduplicate_exact(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per distinct text with its `halves`, and the edges to it from its duplicates."""
    by_digest = signatures.groupBy("digest").agg(
        F.min("node").alias("neighbour"), count("*").alias("holders")
    )
    duplicates = join_lookup(
        signatures, by_digest.filter(col("holders") > 1), "digest"
    ).filter(col("node") != col("neighbour"))
    unique_docs = signatures.groupBy("digest").agg(
        F.min("node").alias("node"), first("halves").alias("halves")
    )
    return unique_docs, duplicates.select("node", "neighbour")


def _find_shared_half_keys(signatures: DataFrame, per_side: int) -> DataFrame:
    """Return `node, half, is_left, place` for half keys shared by several documents. Only these can form shared keys."""
    half_keys = signatures.select("node", posexplode("halves").alias("place", "half"))
    shared = half_keys.groupBy("half").count().filter(col("count") > 1).select("half")
    side_cols = {"is_left": col("place") < per_side, "place": col("place") % per_side}
    return join_lookup(half_keys, shared, "half", "left_semi").withColumns(side_cols)


def _has_both_sides() -> Column:
    return (F.min("is_left") < F.max("is_left")).alias("has_both")


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        df.join(groups, "node", "left")
        .withColumn("group", coalesce("component", "node"))
        .drop("component")
    )


def _find_diagonal_buckets(half_keys: DataFrame) -> DataFrame:
    """Return `node, key` for the shared buckets of the tables that pair left and right half keys at the same index.

    Each bucket is keyed by the minimum hash of its members, which merges the buckets a group produces across tables.
    """
    paired = half_keys.groupBy("node", "place").agg(
        bit_xor("half").alias("key"), _has_both_sides()
    )
    keys = paired.filter("has_both").select("node", "key")
    buckets = keys.groupBy("key").agg(
        count("*").alias("members"), F.min(xxhash64("node")).alias("name")
    )
    shared = buckets.filter(col("members") > 1).select("key", "name")
    return (
        join_lookup(keys, shared, "key")
        .select("node", col("name").alias("key"))
        .distinct()
    )


def _find_unresolved_buckets(
    half_keys: DataFrame, node_groups: DataFrame, diagonal: DataFrame
) -> DataFrame:
    """Return `node, key, group` for the buckets, across all tables, that contain more than one group.

    A document's home bucket is its diagonal bucket with the minimum key. Half keys assigned to the same home are merged
    before pairing, so a near duplicate produces a few keys instead of hundreds. Buckets are then keyed by their minimum
    home. Neither merge loses any candidate pairs.
    """
    home_buckets = diagonal.groupBy("node").agg(F.min("key").alias("home"))
    nodes = node_groups.join(home_buckets, "node", "left").withColumn(
        "home", coalesce("home", xxhash64("node"))
    )
    node_half_keys = half_keys.join(nodes, "node")
    group_bounds = (F.min("group").alias("first"), F.max("group").alias("last"))
    most_common_home = F.min(struct(-col("holders"), "home"))["home"]
    should_merge = F.max("holders") >= TYPICAL_SHARE * F.sum("holders")
    unresolved_half_keys = (
        node_half_keys.groupBy("half", "home")
        .agg(count("*").alias("holders"), *group_bounds)
        .groupBy("half")
        .agg(
            when(should_merge, most_common_home).alias("merged"),
            (F.min("first") < F.max("last")).alias("is_open"),
        )
        .filter("is_open")
    )
    sides = {"left": col("is_left"), "right": ~col("is_left")}
    merged_key = coalesce("merged", "half")
    keys = materialize(
        join_lookup(node_half_keys, unresolved_half_keys, "half")
        .groupBy("node", "group", "home")
        .agg(
            *(
                collect_set(when(on_side, merged_key)).alias(side)
                for side, on_side in sides.items()
            )
        )
        .withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select("node", "group", "home", xxhash64("left", "right").alias("key"))
    )
    buckets = (
        keys.groupBy("key")
        .agg(F.min("home").alias("name"), *group_bounds)
        .filter("first < last")
    )
    return (
        join_lookup(keys, buckets, "key")
        .select("node", col("name").alias("key"), "group")
        .distinct()
    )


def _find_mixed_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return the buckets that contain several groups, with tile counts for the `largest` group and for the rest."""
    return (
        entries.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("total"),
            F.max(struct("count", "group")).alias("largest"),
        )
        .select(
            "key",
            "total",
            col("largest.group").alias("largest"),
            ceil((col("total") - col("largest.count")) / tile_size).alias(
                "mixed_tiles"
            ),
            floor(col("largest.count") / tile_size).alias("own_tiles"),
        )
        .filter(col("mixed_tiles") > 0)
    )


def _build_tiles(
    entries: DataFrame, buckets: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Split the entries of the buckets from `_find_mixed_buckets` into tiles of `members` with equal bitmap width.

    Tiles numbered below `mixed_tiles` may contain any group. If the bucket's largest group fills dedicated tiles,
    these are numbered after the mixed tiles and do not need to be compared with each other.
    """
    entry_hash = xxhash64("node", "key")
    is_dedicated = (col("group") == col("largest")) & (col("own_tiles") > 0)
    tile = when(
        is_dedicated, col("mixed_tiles") + pmod(entry_hash, "own_tiles")
    ).otherwise(pmod(entry_hash, "mixed_tiles"))
    return (
        join_lookup(entries, buckets, "key")
        .join(bitmaps, "node")
        .groupBy("key", "width", "mixed_tiles", tile.alias("tile"))
        .agg(collect_list(struct("node", "group", "size", "bits")).alias("members"))
    )


def _find_likely_pairs(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Pair each document with the nearest lower-id one in its tiles, plus a random one to connect the resulting trees."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.empty((4, 0), np.int64)]
            for tile in _unpack_tiles(batch["members"]):
                distance, is_candidate = _compare_tiles(tile, tile, similarity)
                pair_hash = (
                    mix64(
                        mix64(tile.nodes.view(np.uint64))[:, None]
                        + tile.nodes.view(np.uint64)
                    )
                    >> 2
                ).view(np.int64)
                rules = [
                    (distance, is_candidate & (tile.nodes[:, None] > tile.nodes)),
                    (pair_hash, is_candidate),
                ]
                for rule, (cost, mask) in enumerate(rules):
                    row = np.flatnonzero(mask.any(axis=1))
                    best = np.where(
                        mask[row], cost[row], np.iinfo(np.int64).max
                    ).argmin(axis=1)
                    pairs.append(
                        [
                            tile.nodes[row],
                            np.full(len(row), rule),
                            cost[row, best],
                            tile.nodes[best],
                        ]
                    )
            yield pa.record_batch(
                list(np.hstack(pairs)), ["node", "rule", "cost", "neighbour"]
            )

    return (
        tiles.filter(array_size("members") > 1)
        .select(sort_array("members").alias("members"))
        .mapInArrow(
            generate_pairs, "node BIGINT, rule BIGINT, cost BIGINT, neighbour BIGINT"
        )
        .groupBy("node", "rule")
        .agg(F.min(struct("cost", "neighbour"))["neighbour"].alias("neighbour"))
    )


def _find_all_candidate_pairs(
    tiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return all pairs of documents from different groups that share a bucket and pass the bitmap filter."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, other in zip(
                _unpack_tiles(batch["members"]),
                _unpack_tiles(batch["others"]),
                strict=True,
            ):
                row, column = _compare_tiles(tile, other, similarity)[1].nonzero()
                if len(row):
                    yield pa.record_batch(
                        {"node": tile.nodes[row], "neighbour": other.nodes[column]}
                    )

    mixed_tiles = tiles.filter(col("tile") < col("mixed_tiles"))
    earlier_tile_id = explode(sequence(lit(0), least("tile", "mixed_tiles") - 1))
    later_tiles = (
        tiles.filter(col("tile") > 0)
        .withColumn("tile", earlier_tile_id)
        .withColumnRenamed("members", "others")
    )
    cross_pairs = mixed_tiles.join(later_tiles, ["key", "width", "tile"]).select(
        "members", "others"
    )
    # Repartition to avoid skew: tiles are small but CPU-heavy, and one mixed tile may join every tile of a huge group.
    cross_pairs = cross_pairs.repartition(
        get_shuffle_partitions(tiles.sparkSession), "members.node", "others.node"
    )
    self_pairs = mixed_tiles.filter(array_size("members") > 1).select(
        "members", col("members").alias("others")
    )
    return self_pairs.union(cross_pairs).mapInArrow(
        compare, "node BIGINT, neighbour BIGINT"
    )


@dataclass(frozen=True)
class _Tile:
    nodes: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray


def _unpack_tiles(tiles: pa.ListArray) -> Iterator[_Tile]:
    *numeric_fields, bits = (
        field.to_numpy(zero_copy_only=False) for field in tiles.values.flatten()
    )
    offsets = tiles.offsets.to_pylist()
    for tile_slice in map(slice, offsets, offsets[1:]):
        matrix = np.frombuffer(b"".join(bits[tile_slice]), np.uint64).reshape(
            tile_slice.stop - tile_slice.start, -1
        )
        yield _Tile(*(values[tile_slice] for values in numeric_fields), matrix)


def _compare_tiles(
    tile: _Tile, other: _Tile, similarity: JaccardSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise Hamming distances of the bitmaps, and a mask of the cross-group pairs that may match."""
    distance = pairwise_hamming_distances(tile.bits, other.bits)
    may_be_similar = similarity.holds(tile.sizes[:, None] + other.sizes, distance)
    return distance, may_be_similar & (tile.groups[:, None] != other.groups)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the `node, neighbour` pairs whose exact Jaccard similarity, on unhashed shingles, meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            left_sets, right_sets = (
                map(get_shingles, as_bytes(batch[side]))
                for side in ("text", "other_text")
            )
            is_similar = [
                similarity.holds(len(a) + len(b), len(a ^ b))
                for a, b in zip(left_sets, right_sets, strict=True)
            ]
            yield batch.select(["node", "neighbour"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    pairs = candidates.select(
        greatest("node", "neighbour"), least("node", "neighbour")
    ).toDF("node", "neighbour")
    return join_pair_texts(materialize(pairs.distinct()), texts).mapInArrow(
        verify_pairs, "node BIGINT, neighbour BIGINT"
    )


def _merge_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the connected components as `node, component` after adding `edges`."""
    if edges.isEmpty():
        return groups
    return connected_components(groups.toDF("node", "neighbour").union(edges))
