"""Prepare training tokens: toxicity filtering, line and near deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names. Texts are never truncated. Null and empty texts pass every filter
and produce no tokens, and nulls in other columns are preserved. Rows with the same id and text are deduplicated in the
near-duplicate stage. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lotwise.llm.batches import PassthroughColumns
from lotwise.llm.decontamination import drop_contaminated
from lotwise.llm.line_dedup import drop_common_lines
from lotwise.llm.near_dedup import drop_near_duplicates
from lotwise.llm.queries import (
    TOXICITY_THRESHOLD,
    load_byte_pair_codec,
    train_toxicity_model,
)
from lotwise.llm.tables import BENCHMARK, DOCUMENTS
from lotwise.session import build_session
from lotwise.sinks.files import (
    list_folders_with_marker,
    writer_with_success_marker,
    next_folder_number,
)
from lotwise.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    A long document is dropped if any passage is flagged. Duplicate rows are all kept or all dropped. Adds no columns.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars` for the texts that changed.

    No rows are dropped, regardless of line count. Input columns whose names collide with the operator's output columns
    keep their values.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    cleaned = drop_common_lines(passthrough.rows)
    if "n_chars" in cleaned.columns:
        length = F.length("text").cast(cleaned.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(col("n_dropped") > 0, length).otherwise(col("n_chars"))
        )
    return passthrough.restore(cleaned)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Long texts are compared on all their shingles. Ties between rows with the same id and text are broken by the sort
    order of their remaining columns serialized as JSON. Adds no columns.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Items match at any position in a text of any length. Duplicate rows are all kept or all dropped. Adds no columns.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus checksums of the ids and of the decoded bytes.

    Long texts are not split across rows. The four output columns overwrite any input columns with the same names.
    """
    return load_byte_pair_codec().encode(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    Output is written to `<output_dir>/<stage>/<attempt>`; `output_dir` defaults to a new shared scratch path. A rerun
    with the same `output_dir` resumes after the completed stages, so use a new directory when the input changes.
    Existing output is never deleted.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    is_resuming = True
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        completed_paths = list_folders_with_marker(spark, f"{stage_dir}/[0-9]*")
        is_resuming &= bool(completed_paths)
        if not is_resuming:
            completed_paths.append(
                f"{stage_dir}/{next_folder_number(spark, stage_dir):04d}"
            )
            writer_with_success_marker(stage(spark, docs, sf_dir)).parquet(
                completed_paths[-1]
            )
        docs = spark.read.parquet(completed_paths[-1])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session("corpus"), options.data_dir, options.output_dir)
