import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif, xxhash64

from lotwise.llm import bloom
from lotwise.llm.bloom import BloomFilter, bloom_anti_join
from tests.llm.corpus import to_multiset


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed_df = spark.range(50_000).withColumn("hash", xxhash64("id"))
    hit_indices = BloomFilter.of(hashed_df.filter("id < 1000"), 1000).passing(
        hashed_df.toArrow()["hash"].to_numpy()
    )
    assert np.array_equal(hit_indices[:1000], np.arange(1000))
    assert len(hit_indices) < 1010


@pytest.mark.parametrize("max_words", [1, bloom.MAX_WORDS])
def test_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(2000).select("id", nullif(col("id") % 700, lit(0)).alias("hash"))
    result_df = bloom_anti_join(df, df.filter("id < 200"), "hash")
    assert to_multiset(result_df) == to_multiset(
        df.filter("hash IS NULL OR hash >= 200")
    )
