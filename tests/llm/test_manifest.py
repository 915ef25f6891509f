from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from lotwise.llm import manifest
from lotwise.llm.manifest import FIELDS, Manifest, audit_copies, compute_root_from_proof
from lotwise.llm.merkle import TOP, Multiproof
from lotwise.llm.tables import DOCUMENTS
from tests.llm import merkle_trees
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, read_sample_rows

# In UTF-8 the emoji sorts after the full-width letter; in UTF-16 it would come before.
SOURCES = [None, "", "a", "B", "ａ", "🙂", *(f"lone{number}" for number in range(12))]


def table(spark, records):
    return spark.createDataFrame(
        records, "doc_id LONG, source STRING, lang STRING, n_chars LONG, text STRING"
    )


def collect_proof_rows(proofs):
    return to_multiset(
        (row.doc_id, row.leaf, row.subroot, tuple(map(tuple, row.proof)))
        for row in proofs.collect()
    )


def test_only_modified_sample_copies_fail_verification(spark, sample_dir):
    # Deliberately corrupt every third copy.
    docs = DOCUMENTS.read(spark, sample_dir).withColumn(
        "copy", expr("if(doc_id % 3 = 0, text || ' ', text)")
    )
    expected = merkle_trees.expected_audit_rows(
        read_sample_rows(sample_dir, "documents", *FIELDS),
        lambda r: r[4] + " " * (r[0] % 3 == 0),
    )
    assert to_multiset(audit_copies(docs, "copy")) == to_multiset(expected)
    assert all(row[-1] == (row[0] % 3 > 0) for row in expected)


@pytest.mark.parametrize("arity, broadcast_limit", [(3, "10m"), (2, "-1")])
def test_edge_case_records_with_small_spans_match_reference_tree(
    spark, settings, monkeypatch, tmp_path, arity, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    monkeypatch.setattr(manifest, "MAX_SPAN", 9)
    records = [
        (n - 50, None if n % 2 else SOURCES[n % 6], None, n, EDGE_CASE_TEXTS[n % 9])
        for n in range(130)
    ]
    records += [(7, source, "en", None, "é" * 300_000) for source in SOURCES] + [
        (None, "a", "", 0, "x")
    ] * 3
    docs = table(spark, records).select(
        "*", *(lit(0).alias(name) for name in ("leaf", "tree", "place", "note"))
    )
    built_manifest = Manifest.build(docs, arity=arity)
    root, reference_proofs = merkle_trees.build_proofs(records, arity)
    expected = [
        (record[0], merkle_trees.leaf(record), subroot, proof)
        for record, subroot, proof in reference_proofs
    ]
    assert built_manifest.root == root and collect_proof_rows(
        built_manifest.prove(partition_leaves=7)
    ) == to_multiset(expected)

    built_manifest.write(str(tmp_path))
    subset_proofs = Manifest.read(spark, str(tmp_path)).prove(
        docs.filter("doc_id % 7 = 0")
    )
    assert collect_proof_rows(subset_proofs) == to_multiset(
        row for row in expected if row[0] is not None and row[0] % 7 == 0
    )
    assert set(to_multiset(subset_proofs.select(compute_root_from_proof("leaf")))) == {
        (root,)
    }


def test_loaded_manifest_verifies_copies_without_originals_and_detects_tampering(
    spark, tmp_path
):
    records = [
        (n, SOURCES[n % 4], "en", n, EDGE_CASE_TEXTS[n % 9]) for n in range(40)
    ] + [(None,) * 5] * 2
    Manifest.build(table(spark, records)).write(str(tmp_path))
    loaded_manifest = Manifest.read(spark, str(tmp_path))
    root = merkle_trees.build_proofs(records)[0]
    # Deliberately corrupted copies: empty text instead of null, a changed source, and a record not in the manifest.
    corrupted = [
        (*records[0][:4], ""),
        (1, "a", *records[1][2:]),
        (99, "a", "en", 1, "x"),
    ]
    copies = [*records[2:], records[2], *corrupted]
    result = loaded_manifest.verify(
        table(spark, copies).selectExpr("*", "0 AS leaf", "true AS verified"), root
    )
    assert to_multiset(result) == to_multiset(
        (copy[0], merkle_trees.leaf(copy), copy not in corrupted) for copy in copies
    )

    tampered_leaves = loaded_manifest.leaves.replace(
        merkle_trees.leaf(records[0]), merkle_trees.leaf(corrupted[0]), "leaf"
    )
    assert (
        not replace(loaded_manifest, leaves=tampered_leaves)
        .verify(table(spark, corrupted[:1]), root)
        .first()
        .verified
    )
    assert loaded_manifest.verify(table(spark, []), root).isEmpty()


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    record = (1, None, None, None, None)
    assert to_multiset(audit_copies(table(spark, [record]), "text")) == to_multiset(
        merkle_trees.expected_audit_rows([record], lambda _: None)
    )
    empty_manifest = Manifest.build(table(spark, []))
    assert empty_manifest.root is None and empty_manifest.prove().count() == 0


@given(st.integers(2, 200), st.integers(2, 4), st.data())
def test_multiproof_missing_nodes_form_minimal_cover_of_remaining_leaves(
    n_leaves, arity, data
):
    leaf_indices = data.draw(st.sets(st.integers(0, n_leaves - 1), min_size=1))
    missing_nodes = Multiproof(
        [(0, index, n_leaves) for index in leaf_indices], 1, arity
    ).missing()

    def get_leaf_range(level, index):
        return range(index * arity**level, min((index + 1) * arity**level, n_leaves))

    assert sorted(
        [
            *leaf_indices,
            *(leaf for _, *node in missing_nodes for leaf in get_leaf_range(*node)),
        ]
    ) == list(range(n_leaves))
    assert all(
        leaf_indices.intersection(get_leaf_range(level + 1, index // arity))
        for _, level, index in missing_nodes
    )


def test_multiproof_of_contiguous_leaves_needs_only_boundary_siblings():
    missing_nodes = Multiproof(
        [(4, index, 3**20) for index in range(10**9, 10**9 + 2048)], 9, 3
    ).missing()
    assert len(missing_nodes) < 60 and sorted(
        node for node in missing_nodes if node[0] == TOP
    ) == [
        (TOP, 0, 3),
        (TOP, 0, 5),
        (TOP, 1, 0),
        (TOP, 1, 2),
    ]
