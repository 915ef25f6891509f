import hashlib

import pytest
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from lotwise.llm.queries_sql import LINE_DEDUP_SQL
from lotwise.llm.tables import DOCUMENTS
from tests.comparing import run_sql
from tests.llm.corpus import (
    to_multiset,
    documents,
    brute_force_components,
    make_text,
    read_sample_rows,
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def steps(spark, sample_dir):
    """Run the pipeline once on the sample data and return each stage's (input, output), keyed by stage name."""
    snapshots = []

    def spy_on_stage(stage):
        def wrapper(session, docs, data_dir):
            assert docs.dtypes == DOCUMENTS.read(session, data_dir).dtypes
            snapshots.append(docs.toPandas())
            return stage(session, docs, data_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        snapshots.append(corpus_pipeline.run(spark, sample_dir).toPandas())
    return {
        name: pair
        for (name, _), pair in zip(
            corpus_pipeline.STAGES, zip(snapshots, snapshots[1:]), strict=True
        )
    }


def test_toxicity_stage_drops_toxic_and_keeps_benign_documents(steps, sample_dir):
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "toxic")
    kept_ids = set(steps["toxicity"][1].doc_id)
    outcomes = to_multiset((toxic, doc_id in kept_ids) for doc_id, toxic in labels)
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, False] <= 0.01 * outcomes[0, True]
    )


def test_line_dedup_counts_lines_over_remaining_documents(steps, tmp_path):
    before, after = steps["line_dedup"]
    before.to_parquet(tmp_path / "documents.parquet")
    expected = run_sql(LINE_DEDUP_SQL, str(tmp_path)).to_pandas()
    assert to_multiset(zip(after.doc_id, after.text.map(digest))) == to_multiset(
        zip(expected.doc_id, expected.kept_sha256)
    )
    assert (
        expected.n_dropped.sum() > 0 and (after.n_chars == after.text.str.len()).all()
    )


def test_near_dedup_keeps_first_document_per_component(steps):
    before, after = steps["near_dedup"]
    components = brute_force_components(list(zip(before.doc_id, before.text)), 5)
    assert sorted(after.doc_id) == sorted(
        doc_id for doc_id, _, _, is_kept in components if is_kept
    )
    assert len(after) < len(before)


def test_decontamination_drops_exactly_the_contaminated_documents(steps, sample_dir):
    before, after = steps["decontamination"]
    benchmark_items = [
        text.upper() for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    is_contaminated = before.text.str.upper().map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert is_contaminated.any() and sorted(after.doc_id) == sorted(
        before.doc_id[~is_contaminated]
    )


def test_bpe_tokens_decode_to_input_texts(steps):
    before, after = steps["byte_pair_encoding"]
    assert to_multiset(zip(after.doc_id, after.decoded_sha256)) == to_multiset(
        zip(before.doc_id, before.text.map(digest))
    )
    assert (after.n_tokens == after.token_ids.map(len)).all()


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, sample_dir, tmp_path
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, make_text(1, 100_000)),
    ]
    extra_columns = dict.fromkeys(
        ["score", "n_dropped", "kept", "contaminated", "row_key"], "mine"
    )
    docs = documents(spark, rows).withColumns(
        {name: lit(value) for name, value in extra_columns.items()}
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    result = docs.select("doc_id", col("n_tokens") > 0, *extra_columns)
    assert to_multiset(result) == to_multiset(
        (doc_id, bool(text), *extra_columns.values()) for doc_id, text in set(rows)
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def make_filter_stage(divisor):
        def stage(session, docs, data_dir):
            calls.append(divisor)
            filtered_docs = docs.where(col("doc_id") % divisor == 0)
            return (
                filtered_docs.withColumn("text", raise_error("stopped").cast("string"))
                if len(calls) == 2
                else filtered_docs
            )

        return stage

    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage(2)), ("second", make_filter_stage(3))],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    ids = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).select("doc_id")
    assert to_multiset(ids) == to_multiset(
        row
        for row in read_sample_rows(sample_dir, "documents", "doc_id")
        if row[0] % 6 == 0
    )
    assert calls == [2, 3, 3]
