"""Line-level deduplication: remove boilerplate lines shared by many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from lotwise.llm.batches import PassthroughColumns, with_row_key
from lotwise.llm.bloom import bloom_might_contain
from lotwise.operators.skew import join_lookup
from lotwise.workspace import materialize

MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def drop_common_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Text is split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII whitespace and lowercasing
    A-Z. A line of at least `min_length` characters that occurs in at least `min_documents` documents is kept only in
    the document with the largest id. Almost no unchanged texts are shuffled.

    A null or empty text counts as one empty line and is left unchanged; a text with every line removed becomes empty.
    Rows that share an id count as one document. Rows with a null id are not counted, but their common lines are still
    removed.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    rows = with_row_key(passthrough.rows)
    lines = split(coalesce("text", lit("")), "\n")
    line_hashes = materialize(
        rows.select("row_key", posexplode(lines).alias("place", "line"))
        .withColumn("line", btrim("line", lit(string.whitespace)))
        .filter(length("line") >= min_length)
        .withColumn("line", _ascii_lower(col("line")))
        .select(
            "row_key",
            "place",
            xxhash64("line").alias("high"),
            xxhash64(lit(1), "line").alias("low"),
        )
    )
    doc_id = col("row_key.doc_id")
    common_lines = (
        line_hashes.groupBy("high", "low")
        .agg(count_distinct(doc_id).alias("documents"), F.max(doc_id).alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    lines_to_drop = materialize(
        join_lookup(line_hashes, common_lines, ["high", "low"])
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy("row_key")
        .agg(collect_set("place").alias("dropped"))
    )

    retained_positions = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    deduplicated_text = array_join(
        transform(retained_positions, lambda pos: col("lines")[pos]), "\n"
    )
    output_cols = {
        "text": coalesce(deduplicated_text, "text"),
        "n_lines": array_size("lines").cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    is_candidate = bloom_might_contain(lines_to_drop, "row_key")
    candidate_rows = rows.filter(is_candidate).join(lines_to_drop, "row_key", "left")
    all_rows = candidate_rows.unionByName(
        rows.filter(~is_candidate), allowMissingColumns=True
    )
    return passthrough.restore(
        all_rows.withColumn("lines", lines).withColumns(output_cols),
        "n_lines",
        "n_dropped",
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ASCII text uses `lower`, which gives the same result as `translate` and is much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
