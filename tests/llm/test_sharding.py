import math
import re
import zlib

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from lotwise.llm import queries
from lotwise.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_of,
    write_shards,
)
from tests.llm.corpus import to_multiset, documents, read_sample_rows


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_sample_manifest_covers_every_document_without_python_udfs(
    spark, sample_dir, capsys
):
    manifest = queries.rendezvous_shards(spark, sample_dir)
    rows = manifest.toPandas()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert to_multiset(
        rows[["doc_id", "size", "text_crc32", "law"]].values
    ) == to_multiset(expected)
    assert set(rows.shard) == set(range(24)) and set(
        rows.grown_shard[rows.grown_shard != rows.shard]
    ) == {24}
    assert_contiguous_slots(rows)
    manifest.explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)


def reference_rendezvous_shard(key, weights):
    """Return the shard that weighted rendezvous hashing assigns to the key.

    Mirrors Spark's multi-column xxhash64, which starts from seed 42, uses each hash as the next seed and skips nulls.
    """
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    hashes = {
        shard: xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        for shard in weights
    }
    return max(
        weights,
        key=lambda shard: -weights[shard] / math.log((hashes[shard] + 0.5) / 2**52),
    )


def test_sample_shards_match_reference_rendezvous_hashing(spark, sample_dir):
    for row in queries.rendezvous_shards(spark, sample_dir).collect():
        expected = (
            reference_rendezvous_shard(row.doc_id, dict.fromkeys(range(n_shards), 1))
            for n_shards in (24, 25)
        )
        assert (row.shard, row.grown_shard) == tuple(expected)


def test_weighted_sharding_handles_null_and_long_keys_without_truncation(spark):
    weights = {3: 1, 5: 2.5, 9: 0.5}
    texts = [None, "", *("é" * 200_000 + str(number) for number in range(20))]
    assignments = assign_shards(
        documents(spark, enumerate(texts)), weights, key="text"
    ).select("text", "shard")
    assert to_multiset(assignments) == to_multiset(
        (text, reference_rendezvous_shard(text, weights)) for text in texts
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = (
        spark.range(40_000)
        .groupBy(shard_of(col("id"), {3: 1, 5: 2.0, 9: 5}))
        .count()
        .collect()
    )
    assert dict(counts) == pytest.approx({3: 5000, 5: 10_000, 9: 25_000}, rel=0.05)


@pytest.mark.parametrize(
    "after, end, shard, share",
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "to_shard", 2, 1 / 4),
    ],
    ids=["added", "retired", "heavier"],
)
def test_resharding_minimises_data_movement(spark, after, end, shard, share):
    moved_counts = (
        find_moved_records(spark.range(20_000), 4, after, key="id")
        .groupBy(end)
        .count()
        .collect()
    )
    assert dict(moved_counts) == pytest.approx({shard: 20_000 * share}, rel=0.06)


def test_assignments_are_independent_of_partitioning_and_key_type(spark):
    rows = [(n % 50 or None, str(n % 120)) for n in range(300)]
    baseline = assign_shards(documents(spark, rows, 1), 3, ties=["text"]).toPandas()
    int_key_docs = documents(spark, rows[::-1], 5).withColumn(
        "doc_id", expr("int(doc_id)")
    )
    result = assign_shards(int_key_docs, 3, ties=["text"])
    assert to_multiset(baseline.fillna(-1).values) == to_multiset(
        result.toPandas().fillna(-1).values
    )
    assert (baseline.groupby("doc_id", dropna=False).shard.nunique() == 1).all()
    assert_contiguous_slots(baseline)


def test_hot_key_slots_are_assigned_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_docs = spark.range(0, 30_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    assignments = (
        assign_shards(skewed_docs, 2)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert assignments.task.value_counts().max() < 4000
    assert_contiguous_slots(assignments)


def test_shards_are_written_in_slot_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(assign_shards(spark.range(500), 2, key="id"), str(tmp_path / "shards"))
    shard_files = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    slots = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in shard_files
    ]
    assert (
        len(slots) == 2
        and sum(map(len, slots)) == 500
        and all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError, match="at least one shard"):
        shard_of(lit(1), shards)
