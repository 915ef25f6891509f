"""Detect benchmark items in documents, either verbatim or with different numbers, names and units substituted.

Items and documents are canonicalised into templates, and their token windows are joined on hash. Windows that match at
the same relative offset form one alignment between an item and a document, whose slots are then checked for consistent
substitution. A Bloom filter of the benchmark windows prunes nearly all of the corpus before the join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    col,
    collect_set,
    flatten,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from lotwise.llm.batches import PassthroughColumns, broadcast, chunks, with_row_key
from lotwise.llm.bloom import BloomFilter, bloom_anti_join
from lotwise.llm.templates import NAME, WORD, Canonicaliser, Template
from lotwise.llm.window_matches import join_matching_windows
from lotwise.llm.words import hash_windows, lengths_to_offsets
from lotwise.operators.skew import join_lookup
from lotwise.workspace import materialize

WINDOW_TOKENS = 8
MIN_TOKENS = 13
MIN_COVERAGE = 0.5

# Templates with fewer tokens or a higher share of slots would cause false positives, so their values must match too.
MIN_TEMPLATE_TOKENS = 5
MAX_SLOT_SHARE = 0.75

WINDOW_SCHEMA = (
    "reading INT, hash BIGINT, size INT, place BIGINT, length BIGINT, start BIGINT, end BIGINT, "
    "slot_kinds ARRAY<TINYINT>, slot_values ARRAY<BIGINT>"
)
MATCH_COLUMNS = ("item_id", "match_kind", "coverage", "match_start", "match_end")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a `contaminated` flag and the match columns from `find_leaks`, which are null for clean documents."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    joined = join_lookup(
        with_row_key(passthrough.rows),
        find_leaks(passthrough.rows, benchmark, **options),
        "row_key",
        "left",
    )
    return passthrough.restore(
        joined.withColumn("contaminated", isnotnull("match_kind")),
        "contaminated",
        *MATCH_COLUMNS,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents matched by `find_leaks`, preserving the input columns. Almost no clean documents are shuffled."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    leaks = find_leaks(passthrough.rows, benchmark, **options)
    return passthrough.restore(
        bloom_anti_join(with_row_key(passthrough.rows), leaks, "row_key")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    max_conflicts: int = 0,
) -> DataFrame:
    """Return the best benchmark match for each contaminated `row_key`.

    The match columns are `item_id`, `match_kind`, `coverage`, `match_start` and `match_end`. `benchmark` must have
    `item_id` and `text`. A match requires `min_tokens` tokens of an item, or all of a shorter item, and is one of:

    - `copied`: verbatim, ignoring case and punctuation;
    - `reparameterised`: with different slot values. It must also cover `min_coverage` of the item and have at most
      `max_conflicts` conflicts. A conflict is one value replaced in two ways, or two names replaced by the same name.

    The best match has the highest coverage, with ties broken by the smallest `item_id`. Start and end are zero-based
    character offsets, end exclusive. Items shorter than `MIN_TEMPLATE_TOKENS` and spans made up almost entirely of
    slots only match verbatim, so a one-word item flags every text containing that word. Duplicate items are reported
    under their smallest `item_id`. Texts and items without letters or digits never match. Each row is checked on its
    own text, regardless of its id.
    """
    rows = with_row_key(docs.select("doc_id", "text"))
    item_windows = _build_benchmark_windows(benchmark, window)
    counts_by_size = dict(item_windows.groupBy("size").count().collect())
    bloom = broadcast(
        docs.sparkSession, BloomFilter.of(item_windows, sum(counts_by_size.values()))
    )
    doc_windows = _extract_windows(
        rows,
        "row_key",
        sorted(counts_by_size),
        lambda hashes: bloom.value.passing(hashes),
    )

    alignments = _aggregate_alignments(
        join_matching_windows(doc_windows.drop("slot_kinds", "length"), item_windows)
    )
    min_matched = least("item_length", lit(min_tokens))
    is_template_match = (
        (col("matched") >= min_matched)
        & (col("coverage") >= min_coverage)
        & (col("conflicts") <= max_conflicts)
    )
    has_substitutions = col("unchanged") < col("matched")
    match_kind = when(is_template_match & has_substitutions, "reparameterised").when(
        col("unchanged") >= min_matched, "copied"
    )
    return (
        alignments.withColumn("match_kind", match_kind)
        .filter(col("match_kind").isNotNull())
        .groupBy("row_key")
        .agg(
            F.min(
                struct((-col("coverage")).alias("order"), "item", *MATCH_COLUMNS)
            ).alias("best")
        )
        .select("row_key", "best.*")
        .drop("order", "item")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the windows of each distinct benchmark item. An item shorter than `window` forms a single window."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    sizes = list(range(1, window + 1))
    return materialize(
        _extract_windows(
            items.withColumn("item", item_key),
            "item",
            sizes,
            lambda hashes: np.arange(len(hashes)),
        )
        .filter(col("size") == least("length", lit(window)))
        .withColumnsRenamed(
            {
                "place": "item_place",
                "length": "item_length",
                "slot_values": "item_values",
            }
        )
        .drop("start", "end")
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Count `matched` and `unchanged` item tokens and slot `conflicts` per document, item and relative offset.

    The number of windows collected per alignment is bounded by the number of windows in the item.
    """
    match = struct(
        sequence("item_place", col("item_place") + col("size") - 1).alias("places"),
        (col("slot_values") == col("item_values")).alias("is_unchanged"),
        arrays_zip("slot_kinds", "item_values", "slot_values").alias("fillings"),
    )
    bindings = array_distinct(flatten("matches.fillings"))
    name_bindings = F.filter(bindings, lambda binding: binding["slot_kinds"] == NAME)
    unchanged = F.filter("matches", lambda window: window["is_unchanged"])
    span_aggs = F.min("start").alias("match_start"), F.max("end").alias("match_end")
    return (
        matches.groupBy(
            "row_key",
            "item",
            "item_length",
            "reading",
            col("place") - col("item_place"),
        )
        .agg(collect_set(match).alias("matches"), *span_aggs)
        .withColumns(
            {
                "item_id": col("item.item_id"),
                "matched": _count_distinct(flatten("matches.places")),
                "unchanged": _count_distinct(flatten(unchanged["places"])),
                "conflicts": _count_duplicates(bindings["item_values"])
                + _count_duplicates(name_bindings["slot_values"]),
            }
        )
        .withColumn("coverage", col("matched") / col("item_length"))
    )


def _count_distinct(values: Column) -> Column:
    return array_size(array_distinct(values))


def _count_duplicates(values: Column) -> Column:
    return array_size(values) - _count_distinct(values)


def _extract_windows(
    rows: DataFrame,
    key_col: str,
    sizes: list[int],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each text's template windows with `key_col`, keeping those that `select_indices` selects by hash."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
        ):
            for variant, template in enumerate(canonicaliser.readings(chunk["text"])):
                for size in sizes:
                    starts, hashes = _hash_template_windows(template, size)
                    selected = select_indices(hashes)
                    text_idx, window_cols = _describe_windows(
                        template, starts[selected], size
                    )
                    id_cols = {
                        key_col: chunk[key_col].take(text_idx),
                        "reading": np.full(len(text_idx), variant, np.int32),
                    }
                    yield pa.record_batch(
                        {
                            **id_cols,
                            "hash": hashes[selected].view(np.int64),
                            **window_cols,
                        }
                    )

    return rows.select(key_col, "text").mapInArrow(
        extract_partition, f"{rows.select(key_col).schema.toDDL()}, {WINDOW_SCHEMA}"
    )


def _hash_template_windows(
    template: Template, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start index and template hash. The hash includes values if the template is too generic."""
    if size < MIN_TEMPLATE_TOKENS:
        return hash_windows(
            template.values + template.kinds.astype(np.uint64), template.bounds, size
        )
    starts, hashes = hash_windows(template.hashes(), template.bounds, size)
    slot_offsets = lengths_to_offsets(template.kinds != WORD)
    generic_idx = np.flatnonzero(
        slot_offsets[starts + size] - slot_offsets[starts] > MAX_SLOT_SHARE * size
    )
    values = template.values[starts[generic_idx, None] + np.arange(size)].ravel()
    hashes[generic_idx] ^= hash_windows(
        values, np.arange(len(generic_idx) + 1) * size, size
    )[1]
    return starts, hashes


def _describe_windows(
    template: Template, window_starts: np.ndarray, size: int
) -> tuple[np.ndarray, dict]:
    """Return the text index and the position and slot columns of the windows at token indices `window_starts`."""
    text_idx = template.bounds.searchsorted(window_starts, "right") - 1
    token_idx = window_starts[:, None] + np.arange(size)
    is_slot = template.kinds[token_idx] != WORD
    slot_idx = token_idx[is_slot]
    offsets = lengths_to_offsets(is_slot.sum(axis=1))
    return text_idx, {
        "size": np.full(len(text_idx), size, np.int32),
        "place": window_starts - template.bounds[text_idx],
        "length": np.diff(template.bounds)[text_idx],
        "start": template.starts[window_starts],
        "end": template.ends[window_starts + size - 1],
        "slot_kinds": pa.ListArray.from_arrays(offsets, template.kinds[slot_idx]),
        "slot_values": pa.ListArray.from_arrays(
            offsets, template.values[slot_idx].view(np.int64)
        ),
    }
