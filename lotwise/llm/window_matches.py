"""Skew-aware join between the template windows of documents and those of benchmark items.

Thousands of items may start with the same instruction or differ only in their numbers. Such windows are hot keys: a
plain join would pair all those items with every document that quotes one. Instead, items with the same hot windows,
relative offsets and pattern of repeated slot values are grouped into a family and ranked by length. The shortest item
is the family's stem. Where a document contains a family's windows, it is aligned with only these members:

- direct matches, which share a rare (non-hot) window with the document, or slot values that differ from the stem's;
- the stem, whose coverage at that position is at least that of any other member;
- the first member with no rare-window match, which matches at least as well as any later such member.

These candidates are aligned in full and no other member can be the best match, so the findings equal a plain join's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lotwise.operators.ranking import add_row_number_by_key
from lotwise.operators.skew import join_lookup
from lotwise.workspace import materialize

# A window that occurs more often than this across the items is treated as a hot key.
HOT_TEMPLATE_THRESHOLD = 16

TEMPLATE_KEY = ["hash", "size", "reading"]
ITEM_KEY = ["item", "reading"]


def join_matching_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document windows to item windows with the same template. The result may contain duplicate pairs."""
    hot_keys = materialize(
        item_windows.groupBy(TEMPLATE_KEY)
        .count()
        .filter(col("count") > HOT_TEMPLATE_THRESHOLD)
    )
    if hot_keys.isEmpty():
        return doc_windows.join(item_windows, TEMPLATE_KEY)

    with_counts = materialize(join_lookup(item_windows, hot_keys, TEMPLATE_KEY, "left"))
    rare_windows, hot_windows = (
        with_counts.filter(pred("count")).drop("count") for pred in (isnull, isnotnull)
    )
    members = materialize(
        add_row_number_by_key(
            materialize(_with_families(hot_windows)), "family", ["item_length", "item"]
        )
    )
    stems = members.filter(col("place") == 1).select(
        "family", "offset", col("own").alias("stem")
    )
    slot_variants = (
        members.join(stems, "family")
        .select(inline(arrays_zip("own", "stem")))
        .filter(col("own.item_values") != col("stem.item_values"))
        .select("own.*", col("own.item_values").alias("slot_values"))
    )

    doc_windows = materialize(doc_windows.distinct())
    rare_matches = materialize(doc_windows.join(rare_windows, TEMPLATE_KEY))
    rare_alignments = _select_alignments(rare_matches)
    hot_matches = (
        rare_alignments.union(
            _select_alignments(
                doc_windows.join(slot_variants, [*TEMPLATE_KEY, "slot_values"])
            )
        )
        .union(
            _find_representative_alignments(
                doc_windows, stems, members.drop("own"), rare_alignments
            )
        )
        .distinct()
        .join(hot_windows, ITEM_KEY)
        .withColumn("place", col("item_place") + col("shift"))
        .join(doc_windows, ["row_key", "place", *TEMPLATE_KEY])
    )
    return rare_matches.unionByName(hot_matches.drop("shift"))


def _with_families(hot_windows: DataFrame) -> DataFrame:
    """Group hot windows by item into `own`, and add the first window's `offset` and the item's `family` hash."""
    window = struct(
        "item_place", *(name for name in hot_windows.columns if name != "item_place")
    )
    relative_offsets = transform("own.item_place", lambda pos: pos - col("offset"))
    slot_pattern = transform("values", lambda value: array_position("values", value))
    return (
        hot_windows.groupBy(*ITEM_KEY, "item_length")
        .agg(
            sort_array(collect_list(window)).alias("own"),
            F.min("item_place").alias("offset"),
        )
        .withColumn("values", flatten("own.item_values"))
        .withColumn(
            "family", xxhash64("reading", "own.hash", relative_offsets, slot_pattern)
        )
        .drop("values")
    )


def _find_representative_alignments(
    doc_windows: DataFrame,
    stems: DataFrame,
    members: DataFrame,
    rare_alignments: DataFrame,
) -> DataFrame:
    """For each document-family match, return alignments for the stem and the first member not in `rare_alignments`."""
    anchor = (col("shift") + col("offset")).alias("anchor")
    family_matches = doc_windows.join(
        stems.select("family", "offset", inline("stem")), TEMPLATE_KEY
    ).withColumn("shift", _alignment_shift())
    matched_ranks = rare_alignments.join(members, ITEM_KEY).select(
        "row_key", "family", anchor, "place"
    )
    first_unmatched_rank = array_min(
        array_except(sequence(lit(1), array_size("taken") + 1), "taken")
    )
    return (
        family_matches.select("row_key", "family", anchor)
        .unionByName(matched_ranks, allowMissingColumns=True)
        .groupBy("row_key", "family", "anchor")
        .agg(collect_set("place").alias("taken"))
        .withColumn("place", explode(array(lit(1), first_unmatched_rank)))
        .join(members, ["family", "place"])
        .select("row_key", *ITEM_KEY, col("anchor") - col("offset"))
    )


def _select_alignments(matches: DataFrame) -> DataFrame:
    return matches.select("row_key", *ITEM_KEY, _alignment_shift().alias("shift"))


def _alignment_shift() -> Column:
    return col("place") - col("item_place")
