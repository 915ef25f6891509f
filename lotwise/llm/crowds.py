"""Split hot buckets with a lossless prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006).

Documents that share a long passage but fall below the similarity threshold land in the same buckets, producing a
quadratic number of candidate pairs. With shingles sorted by ascending frequency, any two similar sets must overlap in
their first few shingles (their prefixes). The shared passage sorts last, so a hot bucket splits into connected
components without separating any similar pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, explode, row_number, xxhash64

from lotwise.llm.batches import make_chunked_udf
from lotwise.llm.shingles import JaccardSimilarity
from lotwise.operators.links import connected_components
from lotwise.operators.skew import join_lookup
from lotwise.workspace import materialize


def split_hot_keys(
    entries: DataFrame,
    hot_keys: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the `node, key, group` entries with each hot key replaced by one key per connected component.

    Documents that cannot match any other group in a hot bucket are dropped from that bucket.
    """
    hot_entries = materialize(entries.join(hot_keys, "key", "left_semi"))
    hot_docs = texts.join(hot_entries.select("node", "group").distinct(), "node")
    prefixes = materialize(_find_shared_prefix_shingles(hot_docs, similarity))
    min_nodes = prefixes.groupBy("shingle").agg(F.min("node").alias("neighbour"))
    edges = (
        join_lookup(prefixes, min_nodes, "shingle")
        .filter(col("node") != col("neighbour"))
        .drop("shingle")
    )
    components = connected_components(edges.distinct()).toDF("group", "part")
    rekeyed = hot_entries.join(components, "group").select(
        "node", xxhash64("key", "part").alias("key"), "group"
    )
    return rekeyed.unionByName(entries.join(hot_keys, "key", "left_anti"))


def _find_shared_prefix_shingles(
    docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each `shingle` found in multiple texts, paired with the groups (as `node`) that have it in a prefix."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in similarity.hashed_sets(texts)],
            pa.list_(pa.int64()),
        )

    text_hash = xxhash64("node", "text").alias("text")
    shingle_sets = materialize(
        docs.select(
            "group",
            text_hash,
            make_chunked_udf(hash_shingles, "ARRAY<BIGINT>")("text").alias("shingles"),
        )
    )
    shingles = shingle_sets.select(
        "group",
        "text",
        explode("shingles").alias("shingle"),
        array_size("shingles").alias("n"),
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(col("count") > 1)
    # Similar sets overlap in at least threshold * n shingles, so the rarest of those is at least that far from the end.
    frequency_rank = row_number().over(
        Window.partitionBy("group", "text").orderBy(desc("count"), "shingle")
    )
    threshold = similarity.threshold
    return (
        join_lookup(shingles, shared_shingles, "shingle")
        .withColumn("from_end", frequency_rank.cast("long"))
        .filter(
            col("from_end") * threshold.denominator
            >= col("n").cast("long") * threshold.numerator
        )
        .select("shingle", col("group").alias("node"))
        .distinct()
    )
