"""Approximate nearest neighbour search by cosine similarity: one HNSW graph per shard, queried in blocks and merged.

The index is a plain DataFrame with one row of flat arrays per shard, so it can be saved as Parquet and reused. Every
query is sent to every shard, and the larger the shard, the smaller the fraction of its vectors that are scored. Shards
therefore grow with the dataset up to a memory budget, and each shard tunes its own minimum beam width.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from lotwise.functions.numbers import or_zero
from lotwise.llm.batches import group_by_bucket, choose_num_partitions
from lotwise.llm.hnsw import BATCH_SIZE, COSINES_PER_CHUNK, MAX_WIDTH, Graph
from lotwise.llm.words import lengths_to_offsets, concat_ranges
from lotwise.workspace import materialize

# Target size of a shard's row. Building a shard takes about eight times as much memory.
SHARD_BYTES = 64 * 1024 * 1024

# Minimum build parallelism, even if the data would fit in fewer shards, provided each shard gets enough vectors.
MIN_SHARDS = 4
MIN_SHARD_SIZE = 2048

DEGREE = 16
BUILD_WIDTH = 64
RECALL = 0.93
PROBES = 256
QUERIES_PER_BLOCK = 4096

# Sentinel search width: use each shard's tuned beam width.
TUNED = 0


def build_index(
    vectors: DataFrame,
    shard_size: int | None = None,
    degree: int = DEGREE,
    width: int = BUILD_WIDTH,
    target_recall: float = RECALL,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index all valid vectors, hash-partitioned into shards of up to about `shard_bytes`, or of `shard_size` vectors.

    In each row, `vectors` holds each node's original vector and `neighbours` holds the graph layers. Duplicate vectors
    share one node, whose ids are the slice of `ids` given by `id_bounds`; as separate nodes they would trap the search.

    Each shard's last `PROBES` vectors are held out before insertion as queries to find the smallest beam width reaching
    `target_recall` against brute force. The row records that `width`, its `recall` and the `cosines` computed per query.
    """
    if degree < 2:
        raise ValueError("The degree must be at least 2.")
    valid_vectors = materialize(filter_valid_vectors(vectors))
    vector_type = valid_vectors.schema["embedding"].dataType.simpleString()
    node_bytes = (
        col("dimension") * (4 if vector_type == "array<float>" else 8) + 8 * degree + 16
    )
    num_vectors, total_bytes = valid_vectors.agg(
        count("*"), or_zero(F.sum(node_bytes))
    ).first()
    shards_by_memory = max(
        total_bytes / shard_bytes, min(MIN_SHARDS, num_vectors / MIN_SHARD_SIZE)
    )
    num_shards = max(
        1, math.ceil(num_vectors / shard_size if shard_size else shards_by_memory)
    )
    schema = (
        "shard BIGINT, dimension INT, degree BIGINT, width BIGINT, recall DOUBLE, cosines DOUBLE, "
        f"vectors {vector_type}, neighbours ARRAY<INT>, ids ARRAY<BIGINT>, id_bounds ARRAY<BIGINT>"
    )

    def build_shard(table: pa.Table) -> pa.Table:
        dimensions = table["dimension"].to_numpy()
        by_dimension = (
            table.filter(dimensions == dimension).sort_by("lot")
            for dimension in np.unique(dimensions)
        )
        return pa.concat_tables(
            _build_shard_index(part, degree, width, target_recall)
            for part in by_dimension
        )

    row_hash = xxhash64("vec_id", "embedding")
    sharded = group_by_bucket(
        valid_vectors.withColumns(
            {"lot": row_hash, "shard": pmod(row_hash, lit(num_shards))}
        ),
        "shard",
        num_shards,
    )
    return materialize(sharded.applyInArrow(build_shard, schema))


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, width: int | None = TUNED
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for the top `k` neighbours found per valid query, excluding its own id.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the smaller id. Ids
    with several vectors are scored by their closest pair. Vectors of another dimension and other columns are ignored.
    A larger beam width improves recall; a `width` of None runs a brute-force search.
    """
    queries = materialize(filter_valid_vectors(queries))
    num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    num_partitions = choose_num_partitions(
        index.sparkSession, (index.agg(F.max("shard")).first()[0] or 0) + 1
    )
    # Replicate each query block once per partition (`lane`), where it is streamed against that partition's few shards.
    requests = (
        queries.groupBy("dimension", pmod(xxhash64("vec_id"), lit(num_blocks)))
        .agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
        .select(
            "dimension",
            "queries",
            explode(sequence(lit(0), lit(num_partitions - 1))).alias("lane"),
        )
        .join(
            index.withColumn("lane", col("shard") % num_partitions).hint("merge"),
            ["lane", "dimension"],
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from _search_shard(row, k, width)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        requests.mapInArrow(
            search_partition, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 5, width: int = TUNED
) -> float | None:
    """Return recall@k against a brute-force search, or None if there are no true neighbours."""
    retrieved = search(index, queries, k, width).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    compared = search(index, queries, k, None).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return compared.agg(try_divide(count("found"), count("*"))).first()[0]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id, embedding, dimension` for rows with a non-null id and a non-zero vector of only finite values.

    Duplicate rows are removed. Distinct vectors that share an id are all kept.
    """
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return (
        df.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .select(col("vec_id").cast("long"), "embedding")
        .distinct()
        .withColumn("dimension", array_size("embedding"))
    )


def _build_shard_index(
    table: pa.Table, degree: int, width: int, target_recall: float
) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table["embedding"].combine_chunks())
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    nodes, row_to_node, counts = np.unique(
        first_indices[inverse], return_inverse=True, return_counts=True
    )
    graph = Graph.build(
        _l2_normalise(_rescale(vectors[nodes])),
        degree,
        width,
        held_back=min(PROBES, len(nodes) // 8),
    )
    tuning = graph.tune(target_recall)
    graph.grow(len(nodes), width)
    arrays = {
        "vectors": vectors[nodes].ravel(),
        "neighbours": graph.flat_neighbours(),
        "ids": ids[np.lexsort((ids, row_to_node))],
        "id_bounds": lengths_to_offsets(counts),
    }
    metadata = {
        "shard": table["shard"][:1],
        "dimension": table["dimension"][:1],
        "degree": [degree],
    }
    metadata |= {name: [value] for name, value in asdict(tuning).items()}
    return pa.table(
        metadata
        | {
            name: pa.ListArray.from_arrays([0, len(flat)], flat)
            for name, flat in arrays.items()
        }
    )


def _search_shard(
    request: pa.StructScalar, k: int, width: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield at least the top `k` ids in one shard for each query in one block."""
    vectors, neighbours, ids, offsets = (
        request[name].values.to_numpy()
        for name in ("vectors", "neighbours", "ids", "id_bounds")
    )
    vectors = _rescale(vectors.reshape(len(offsets) - 1, -1))
    graph = Graph.from_flat(
        _l2_normalise(vectors), neighbours, request["degree"].as_py()
    )
    block = request["queries"].values
    norms = np.linalg.norm(vectors, axis=1)
    # Over-fetch, because a query may match itself and an id may appear at several nodes.
    num_candidates = min(k + 1 + len(ids) - len(np.unique(ids)), len(vectors))
    beam_width = (
        len(vectors)
        if width is None
        else max(width or request["width"].as_py(), num_candidates)
    )
    use_brute_force = beam_width >= len(vectors) or beam_width > MAX_WIDTH
    batch_size = (
        max(1, COSINES_PER_CHUNK // len(vectors)) if use_brute_force else BATCH_SIZE
    )
    for start in range(0, len(block), batch_size):
        query_ids, queries = block[start : start + batch_size].flatten()
        query_ids, queries = query_ids.to_numpy(), _rescale(_to_matrix(queries))
        if use_brute_force:
            nodes = np.tile(np.arange(len(vectors)), (len(queries), 1))
        else:
            nodes = graph.search(_l2_normalise(queries), beam_width)
        # Sum row by row so that identical vectors get exactly the same score in every shard.
        dot_products = [
            (vectors[row] * query).sum(axis=1)
            for row, query in zip(nodes, queries, strict=True)
        ]
        scores = dot_products / (
            norms[nodes] * np.linalg.norm(queries, axis=1, keepdims=True)
        )

        top_indices = np.lexsort(
            (ids[offsets[:-1][nodes]], -scores, nodes < 0), axis=1
        )[:, :num_candidates]
        nodes, scores = (
            np.take_along_axis(values, top_indices, axis=1).ravel()
            for values in (nodes, scores)
        )
        counts = np.minimum(np.diff(offsets)[nodes], k + 1) * (nodes >= 0)
        hit_query_ids = query_ids.repeat(top_indices.shape[1]).repeat(counts)
        hit_ids = ids[concat_ranges(offsets[nodes], counts)]
        results = pa.record_batch(
            {
                "query_id": hit_query_ids,
                "vec_id": hit_ids,
                "score": scores.repeat(counts),
            }
        )
        yield results.filter(hit_query_ids != hit_ids)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and prevents overflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
