"""Contract tests for all corpus operators: empty tables, nulls, duplicate rows and arbitrarily named extra columns."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lotwise.llm import queries, queries_sql, tables
from lotwise.llm.class_model import ClassModel
from lotwise.llm.decontamination import flag_contaminated
from lotwise.llm.line_dedup import drop_common_lines
from lotwise.llm.near_dedup import drop_near_duplicates
from lotwise.llm.quality import QualityModel
from lotwise.llm.sharding import assign_shards
from lotwise.llm.substring_dedup import remove_repeated_passages
from lotwise.llm.token_counts import WordPieceCounter
from lotwise.llm.toxicity import ToxicityModel
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text

PER_DOCUMENT_QUERIES = [
    queries.benchmark_decontamination,
    queries.line_dedup,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.rendezvous_shards,
    queries.near_dedup,
    queries.byte_pair_encoding,
    queries.token_counts,
    queries.substring_dedup,
    queries.language_model_scores,
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row_key place line lines dropped high low block task node key one origin order counts encoded kept kept_text "
    "component_id label word count others log_counts _range _earlier _passing_0 a.b Back`tick"
).split()


def write_corpus(spark, data_dir, **rows_by_table):
    for table in (tables.DOCUMENTS, tables.LABELS, tables.BENCHMARK, tables.EMBEDDINGS):
        df = spark.createDataFrame(
            rows_by_table.get(table.name, []), table.schema(*table.optional)
        )
        df.coalesce(1).write.parquet(f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


def run_queries(spark, data_dir, query_fns):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: query(spark, data_dir).toArrow(), query_fns),
            )
        )


def test_empty_tables_give_empty_results(spark, tmp_path):
    query_fns = [
        corpus_pipeline.run,
        queries.nearest_neighbours,
        queries.centroid_clusters,
        *PER_DOCUMENT_QUERIES,
    ]
    assert {
        result.num_rows
        for result in run_queries(
            spark, write_corpus(spark, tmp_path), query_fns
        ).values()
    } == {0}


def test_row_count_is_preserved_with_nulls_and_duplicates(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{make_text(n, 20)}\n{make_text(99, 20)}" for n in range(6)),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for i, text in enumerate(texts)
        for doc_id in (i, i, None)
    ]
    labels = [(i, i % 2, None) for i in range(9)] + [
        (None, 1, 1),
        (1, 1, 1),
        (2, None, 0),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(None, make_text(1, 20)), (1, None)],
    )
    results = run_queries(spark, data_dir, PER_DOCUMENT_QUERIES)
    assert {result.num_rows for result in results.values()} == {len(rows)}
    assert_same_rows(
        results[queries.line_dedup], run_sql(queries_sql.LINE_DEDUP_SQL, data_dir)
    )
    assert_same_rows(
        results[queries.substring_dedup],
        run_sql(queries_sql.SUBSTRING_DEDUP_SQL, data_dir),
    )
    assert (
        sum(results[queries.benchmark_decontamination]["contaminated"].to_pylist()) == 3
    )
    null_text_rows = [
        row
        for row in results[queries.rendezvous_shards].to_pylist()
        if row["doc_id"] == 0
    ]
    assert [(row["size"], row["text_crc32"]) for row in null_text_rows] == [
        (8, 0),
        (8, 0),
    ]


OPERATORS = {
    "n_dropped": drop_common_lines,
    "n_removed": remove_repeated_passages,
    "contaminated": lambda docs: flag_contaminated(
        docs, docs.withColumn("item_id", lit(1))
    ),
    "slot": lambda docs: assign_shards(docs, 3),
    "n_tokens": lambda docs: WordPieceCounter(["a"]).count(docs),
    "token_ids": lambda docs: queries.load_byte_pair_codec().encode(docs),
    "score": lambda docs: ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0).score(
        docs
    ),
    "quality": lambda docs: QualityModel(b"bad", b"good").score(docs, "quality"),
    "perplexity": lambda docs: ClassModel.fit(docs, rounds=1).score(docs),
    "doc_id": drop_near_duplicates,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_result_column(spark, result):
    # The second text is deliberately invalid UTF-8.
    docs = documents(spark, [(1, make_text(1, 20))], 1).union(
        spark.sql("SELECT 2L, string(x'61ff20c3')")
    )
    stale_cols = [] if result in docs.columns else [lit("old").alias(result.upper())]
    output_df = OPERATORS[result](
        docs.select(
            "*", *stale_cols, *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
        )
    )
    rows = output_df.collect()
    assert (
        len(rows) == 2
        and [name.lower() for name in output_df.columns].count(result) == 1
    )
    assert all(
        row[result] != "old"
        and [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        for row in rows
    )
