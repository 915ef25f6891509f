"""Queries that run each corpus operator on a data directory with production settings and return auditable results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit, octet_length, sha2

from lotwise.llm.byte_pairs import BytePairCodec
from lotwise.llm.centroids import cluster_vectors
from lotwise.llm.class_model import ClassModel
from lotwise.llm.decontamination import flag_contaminated
from lotwise.llm.labelled import is_held_out
from lotwise.llm.line_dedup import drop_common_lines
from lotwise.llm.near_dedup import find_near_duplicate_groups
from lotwise.llm.neighbours import build_index, search
from lotwise.llm.quality import QualityModel
from lotwise.llm.sharding import assign_shards, shard_of
from lotwise.llm.substring_dedup import remove_repeated_passages
from lotwise.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from lotwise.llm.token_counts import WordPieceCounter
from lotwise.llm.toxicity import ToxicityModel
from lotwise.workspace import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
QUERY_SAMPLE_INTERVAL = 50
UNSEEN_FOLD = 1
DIMENSION = 64
NUM_CLUSTERS = 8
CLUSTER_SEED = 3


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matched item, match type and position."""
    return flag_contaminated(
        _read_texts(spark, sf_dir), BENCHMARK.read(spark, sf_dir)
    ).drop("text")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and a digest of the remaining text."""
    cleaned = drop_common_lines(_read_texts(spark, sf_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(_text_or_empty(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    return _select_predictions(
        train_toxicity_model(spark, sf_dir).score(_read_texts(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_texts(spark, sf_dir)
    model = QualityModel.fit(
        docs, LABELS.read(spark, sf_dir, "quality").filter(~is_held_out())
    )
    return _select_predictions(model.score(docs), QUALITY_THRESHOLD)


def rendezvous_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest for 24 equal shards: each record's size, checksum, position, and shard after scaling to 25."""
    size = octet_length(_text_or_empty()).cast("long") + RECORD_HEADER_BYTES
    records = _read_texts(spark, sf_dir).select(
        "doc_id",
        size.alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        materialize(records), NUM_SHARDS, ties=["text_crc32", "size"]
    )
    return assigned.withColumn("grown_shard", shard_of(col("doc_id"), NUM_SHARDS + 1))


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles."""
    return find_near_duplicate_groups(_read_texts(spark, sf_dir), shingle_words=2)


def byte_pair_encoding(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and their decoded bytes."""
    return (
        load_byte_pair_codec(tokenizer_dir)
        .encode(_read_texts(spark, sf_dir))
        .drop("text", "token_ids")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    counter = WordPieceCounter.from_sentencepiece(
        _resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return counter.count(_read_texts(spark, sf_dir)).drop("text")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages found in earlier documents; return total and removed word counts and a digest of the rest."""
    cleaned = remove_repeated_passages(_read_texts(spark, sf_dir), single_spaces=True)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = EMBEDDINGS.read(spark, sf_dir)
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on 80% of the corpus and a unigram baseline."""
    docs = _read_texts(spark, sf_dir).withColumn("held_out", is_held_out(UNSEEN_FOLD))
    return ClassModel.fit(docs.filter("NOT held_out")).score(docs).drop("text")


def centroid_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each vector to one of eight clusters, and report its distance, the inertia and a centroid digest."""
    clustering = cluster_vectors(
        EMBEDDINGS.read(spark, sf_dir), NUM_CLUSTERS, DIMENSION, seed=CLUSTER_SEED
    )
    digests = array(
        *(
            sha2(lit(",".join(map(str, centroid))), 256)
            for centroid in clustering.centroids
        )
    )
    return clustering.with_inertia().withColumn(
        "centroid_sha256", digests[col("cluster")].cast("string")
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in `sf_dir`, excluding the held-out set."""
    return ToxicityModel.fit(
        _read_texts(spark, sf_dir),
        LABELS.read(spark, sf_dir, "toxic").filter(~is_held_out()),
    )


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return BytePairCodec.from_rank_file(
        _resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
