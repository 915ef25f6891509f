"""Merkle manifest of a dataset: a root hash that commits to every record, plus an inclusion proof per record.

Each source has its own tree over its records, and a top tree combines their subroots. Texts are hashed in the scan
stage, so only digests are shuffled. Leaves are numbered by range partitioning and trees are built in spans, so neither
a very large source nor a very large number of sources is bottlenecked on a single task.

Proofs are generated per partition of adjacent leaves. Each partition lists the few nodes it cannot compute, fetches
them with a single join, and then builds all of its proofs locally.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from lotwise.functions.numbers import ColumnOrName, as_column
from lotwise.llm.batches import group_by_bucket
from lotwise.llm.merkle import TOP, Multiproof, hash_children, parent_level_width
from lotwise.operators.market import Market
from lotwise.operators.ranking import add_global_row_number
from lotwise.operators.skew import join_lookup
from lotwise.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
PARTITION_LEAVES = 2048

# Maximum number of adjacent nodes per span. Each pass hashes as many levels as one span can produce.
MAX_SPAN = 1024

NODE = ["tree", "level", "place"]
LEAF = ["tree", "place", "width"]
NODES = "tree BIGINT, level BIGINT, place BIGINT, width BIGINT, digest STRING"
PROOF = "subroot STRING, proof ARRAY<STRUCT<left: STRING, right: STRING>>"


def hash_leaf(*fields: ColumnOrName) -> Column:
    """Return a record's SHA-256. Fields are encoded as `<bytes>:<value>`, or `-` if null, to avoid ambiguity."""
    values = (as_column(field).cast("string") for field in fields)
    prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in prefixed)), 256)


def compute_root_from_proof(
    leaf: ColumnOrName, proof: ColumnOrName = "proof"
) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest's root only if the record is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle trees: `leaves` with coordinates, all `nodes`, the source count and the root (None if empty)."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    arity: int
    root: str | None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        arity: int = ARITY,
        note: Column | None = None,
    ) -> "Manifest":
        """Build a manifest over the `fields` of all rows. The optional `note` is stored with each leaf but not hashed.

        Sources are sorted bytewise and each source's leaves by `doc_id`, both with nulls first. Ties on id are broken
        by digest, and each duplicate row gets its own leaf. Every group of `arity` adjacent nodes is hashed into a
        parent, including a trailing group of one, until a single node remains. Null and empty values hash differently,
        texts are never truncated, and other columns are ignored.
        """
        if not 2 <= arity <= MAX_SPAN:
            raise ValueError(f"The arity must be from 2 to {MAX_SPAN}.")
        records = docs.select(
            "doc_id",
            hash_leaf(*fields).alias("leaf"),
            (lit("") if note is None else note).alias("note"),
            coalesce(concat(lit(":"), col("source").cast("string")), lit("")).alias(
                "source"
            ),
            spark_partition_id().alias("origin"),
        )
        numbered = add_global_row_number(
            materialize(records), "source", "doc_id", "leaf", "origin"
        )
        numbered = materialize(
            numbered.withColumn("position", col("place") - 1).drop("place", "origin")
        )
        sources = numbered.groupBy("source").agg(
            F.min("position").alias("first"), count("*").alias("width")
        )
        trees = Market(
            add_global_row_number(materialize(sources), "first").withColumnRenamed(
                "place", "tree"
            ),
            "source",
        )
        leaves = (
            trees.join(numbered, ["source"])
            .withColumns(
                {"tree": col("tree") - 1, "place": col("position") - col("first")}
            )
            .drop("source", "first")
        )
        leaves = leaves if trees.is_small else materialize(leaves)

        is_root, level = col("width") == 1, lit(0)
        source_nodes = _with_ancestors(
            leaves.select("tree", level, "place", "width", "leaf"), arity
        )
        subroots = source_nodes.filter(is_root).select(
            lit(TOP), level, "tree", lit(trees.row_count), "digest"
        )
        top_nodes = _with_ancestors(materialize(subroots.hint("rebalance")), arity)
        root_row = top_nodes.filter(is_root).first()
        nodes = source_nodes.filter(~is_root).union(top_nodes).drop("width")
        return cls(
            leaves, nodes, trees.row_count, arity, root_row.digest if root_row else None
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest saved by `write`. It can generate proofs without the original records."""
        summary, leaves, nodes = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("summary", "leaves", "nodes")
        )
        return cls(leaves, nodes, *summary.first())

    def write(self, path: str) -> None:
        """Write the manifest as Parquet to a new path. The summary with the root is written last, as a commit marker."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        values = lit(self.trees), lit(self.arity), lit(self.root).cast("string")
        summary = (
            self.leaves.sparkSession.range(0, 1, 1, 1)
            .select(*values)
            .toDF("trees", "arity", "root")
        )
        summary.write.parquet(f"{path}/summary")

    def prove(
        self, doc_ids: DataFrame | None = None, partition_leaves: int = PARTITION_LEAVES
    ) -> DataFrame:
        """Return `doc_id, leaf, note, subroot, proof` for every leaf, or only those whose `doc_id` is in `doc_ids`.

        A proof has one step per level from the leaf to the root, holding the `left` and `right` sibling digests.
        """
        num_trees, arity = self.trees, self.arity
        num_partitions = max(1, math.ceil(self.leaves.count() / partition_leaves))
        leaves = (
            self.leaves
            if doc_ids is None
            else self.leaves.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        )
        leaves = leaves.withColumn("part", expr(f"position DIV {partition_leaves}"))
        leaf_cols = ["doc_id", "leaf", "note"]

        def find_missing_nodes(part: pa.Table) -> pa.Table:
            missing = Multiproof(_to_tuples(part, LEAF), num_trees, arity).missing()
            rows = [
                dict(zip(NODE, node, strict=True), part=part["part"][0].as_py())
                for node in missing
            ]
            return pa.Table.from_pylist(
                rows, pa.schema(dict.fromkeys([*NODE, "part"], pa.int64()))
            )

        def build_proofs(part: pa.Table, nodes: pa.Table) -> pa.Table:
            fetched = dict(
                zip(_to_tuples(nodes, NODE), nodes["digest"].to_pylist(), strict=True)
            )
            subroots, proofs = Multiproof(
                _to_tuples(part, LEAF), num_trees, arity
            ).expand(part["leaf"].to_pylist(), fetched)
            return (
                part.select(leaf_cols)
                .append_column("subroot", [subroots])
                .append_column("proof", proofs)
            )

        missing = group_by_bucket(
            leaves.select("part", *LEAF), "part", num_partitions
        ).applyInArrow(
            find_missing_nodes, "tree BIGINT, level BIGINT, place BIGINT, part BIGINT"
        )
        fetched = Market(missing, "place").join(self.nodes, NODE)
        schema = StructType(
            [*leaves.select(leaf_cols).schema, *StructType.fromDDL(PROOF)]
        )
        return (
            group_by_bucket(leaves, "part", num_partitions)
            .cogroup(group_by_bucket(fetched, "part", num_partitions))
            .applyInArrow(build_proofs, schema)
        )

    def verify(
        self, copies: DataFrame, root: str | None, fields: Sequence[str] = FIELDS
    ) -> DataFrame:
        """Verify each row's `fields` against a trusted root by inclusion proof, returning `doc_id, leaf, verified`.

        The originals are not needed, and the manifest need not be trusted: a forged node can only fail the proofs that
        depend on it. Modified and unknown records fail, duplicate rows get the same result, and other columns are ignored.
        """
        records = materialize(copies.select("doc_id", hash_leaf(*fields).alias("leaf")))
        matched_leaves = materialize(
            join_lookup(
                self.leaves, records.select("leaf").distinct(), "leaf", "left_semi"
            )
        )
        verified = (
            replace(self, leaves=matched_leaves)
            .prove()
            .filter(compute_root_from_proof("leaf") == root)
        )
        results = join_lookup(
            records,
            verified.select("leaf", lit(True).alias("verified")).distinct(),
            "leaf",
            "left",
        )
        return results.select("doc_id", "leaf", isnotnull("verified").alias("verified"))


def audit_copies(
    docs: DataFrame, copied_text_col: str, arity: int = ARITY
) -> DataFrame:
    """Verify a copy of each text, such as one read back from other storage, against the manifest of the originals.

    Return one row per input row with `doc_id`, `leaf`, `subroot`, `root`, `proof_sha256` (the hash of all sibling
    digests), `folded_root` (the root recomputed with the copied text) and `verified` (whether the two roots match).
    """
    copy_digest = hash_leaf(
        *(copied_text_col if field == "text" else field for field in FIELDS)
    )
    manifest = Manifest.build(docs, arity=arity, note=copy_digest)
    siblings = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    audited = manifest.prove().select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(siblings, 256).alias("proof_sha256"),
        compute_root_from_proof("note").alias("folded_root"),
    )
    return audited.withColumn("verified", col("folded_root") == col("root"))


def _with_ancestors(leaves: DataFrame, arity: int) -> DataFrame:
    """Return the leaves and all their ancestors. Columns must be in `NODES` order; `width` is the level's node count."""
    levels = max(
        height
        for height in range(1, MAX_SPAN.bit_length())
        if arity**height <= MAX_SPAN
    )
    schema = StructType.fromDDL(NODES)

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        ):
            nodes = [
                node
                for span in spans.to_pylist()
                for node in _build_parent_levels(**span, levels=levels, arity=arity)
            ]
            yield pa.record_batch(
                list(map(pa.array, zip(*nodes, strict=True))), schema.names
            )

    passes = [leaves.toDF(*schema.names).to(schema)]
    max_width = passes[0].agg(F.max("width")).first()[0] or 1
    level = 0
    while max_width > 1:
        digests = sort_array(collect_list(struct("place", "digest")))["digest"]
        spans = (
            passes[-1]
            .filter((col("level") == level) & (col("width") > 1))
            .groupBy(
                "tree",
                "level",
                "width",
                (col("place") - col("place") % arity**levels).alias("first"),
            )
            .agg(digests.alias("digests"))
        )
        passes.append(materialize(spans.mapInArrow(hash_spans, schema)))
        max_width = parent_level_width(max_width, arity**levels)
        level = level + levels
    return reduce(DataFrame.union, passes)


def _build_parent_levels(
    tree: int,
    level: int,
    width: int,
    first: int,
    digests: list[str],
    levels: int,
    arity: int,
) -> Iterator[tuple]:
    """Yield up to `levels` levels of ancestors for the span starting at index `first`, stopping at the root."""
    for parent_level in range(level + 1, level + levels + 1):
        digests = [
            hash_children(digests[start : start + arity])
            for start in range(0, len(digests), arity)
        ]
        width, first = parent_level_width(width, arity), first // arity
        yield from (
            (tree, parent_level, index, width, digest)
            for index, digest in enumerate(digests, first)
        )
        if width == 1:
            return


def _to_tuples(table: pa.Table, columns: list[str]) -> list[tuple]:
    return list(zip(*table.select(columns).to_pydict().values(), strict=True))
