"""Substring deduplication: remove passages found in an earlier document, using a count-min sketch as a prefilter.

Nearly all word windows are unique, and grouping them all would shuffle several times the corpus size. Instead, the
documents are partitioned into blocks once, and each block is processed in three passes:

1. Emit a sparse sketch of the block's windows, at four bytes per window. These are merged into one count-min sketch.
2. Emit the 96-bit fingerprints of candidate duplicate windows, which are grouped to find the earliest document
   containing each. The sketch never underestimates, so there are no false negatives.
3. Remove the words covered by windows that occur in an earlier document.

A fixed-size sketch would saturate, and one sized for the corpus would be too large to broadcast. The sketch is
therefore hash-partitioned into slices that are merged in separate tasks, and each slice returns its estimates to the
blocks that contributed to it. A block emits each candidate window once, however many of its documents contain it, and
the results identify the window by its position in the block.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from lotwise.llm.batches import (
    PassthroughColumns,
    chunks,
    group_by_bucket,
    row_bytes,
    to_struct_array,
)
from lotwise.llm.words import (
    HashSet,
    Words,
    as_bytes,
    hash_windows,
    lengths_to_offsets,
    bounds_to_segment_ids,
    random_odd_integers,
    concat_ranges,
    runs,
    split_on_whitespace,
)
from lotwise.session import get_shuffle_partitions
from lotwise.workspace import materialize

WINDOW_WORDS = 13

# Bytes of text per block, and bytes of text covered by each sketch slice. Both limit task memory. Every block emits
# a row per slice, so for multi-terabyte corpora raise them as far as executor memory allows.
BLOCK_BYTES = 8 * 1024 * 1024
SLICE_BYTES = 16 * 1024 * 1024

# Minimum amount of text that justifies the overhead of a separate task.
MIN_TASK_BYTES = 128 * 1024

# These settings give a false positive rate of about 1% on unique windows.
SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 4

SKETCH_PIECE_SCHEMA = "block BIGINT, slice BIGINT, keys BINARY"
ESTIMATE_SCHEMA = "block BIGINT, slice BIGINT, keys BIGINT, repeats BINARY"
OCCURRENCE_SCHEMA = (
    "high BIGINT, low INT, place INT, first_id BIGINT, is_shared BOOLEAN, block BIGINT"
)
RESULT_SCHEMA = "kept_text STRING, n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    single_spaces: bool = False,
    block_bytes: int = BLOCK_BYTES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Adds `n_words` (before removal),
    `n_removed` and `removed_spans` (zero-based, end-exclusive word positions). The remaining words keep their original
    spacing, or are joined by a single space if `single_spaces` is set. Null text becomes an empty string.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id are excluded from
    matching.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    total_bytes, max_duplicate_bytes = _estimate_byte_sizes(passthrough.rows)
    n_tasks = min(
        get_shuffle_partitions(docs.sparkSession), 1 + total_bytes // MIN_TASK_BYTES
    )
    n_blocks, n_slices = (
        max(n_tasks, math.ceil(total_bytes / limit))
        for limit in (block_bytes, slice_bytes)
    )
    by_block = group_by_bucket(
        assign_blocks(
            passthrough.rows,
            n_blocks,
            part_equal_rows=max_duplicate_bytes > block_bytes,
        ),
        "block",
        n_blocks,
    )

    sketches = by_block.applyInArrow(
        lambda rows: Block(rows, window).sketch(n_slices), SKETCH_PIECE_SCHEMA
    )
    estimates = group_by_bucket(sketches, "slice", n_slices).applyInArrow(
        lambda rows: estimate_repeats(rows), ESTIMATE_SCHEMA
    )
    candidates = by_block.cogroup(
        group_by_bucket(estimates, "block", n_blocks)
    ).applyInArrow(
        lambda rows, block_estimates: Block(rows, window).holders(block_estimates),
        OCCURRENCE_SCHEMA,
    )
    is_earliest = col("first_id") == F.min("first_id").over(
        Window.partitionBy("high", "low")
    )
    duplicates = candidates.withColumn("came_first", is_earliest).filter(
        "is_shared OR NOT came_first"
    )
    deduped = by_block.cogroup(
        group_by_bucket(
            duplicates.select("block", "came_first", "place"), "block", n_blocks
        )
    ).applyInArrow(
        lambda rows, block_duplicates: Block(rows, window).cut(
            block_duplicates, single_spaces
        ),
        StructType(
            [*passthrough.rows.drop("text").schema, *StructType.fromDDL(RESULT_SCHEMA)]
        ),
    )
    return passthrough.restore(
        deduped.withColumnRenamed("kept_text", "text"),
        "n_words",
        "n_removed",
        "removed_spans",
    )


def assign_blocks(docs: DataFrame, n_blocks: int, part_equal_rows: bool) -> DataFrame:
    """Add a `block` column that is stable across passes and task retries.

    Hashing id and text is deterministic, but puts identical rows in the same block. `part_equal_rows` spreads them by
    row position instead. Positions can change when a task is retried, so that assignment is materialized.
    """
    if part_equal_rows:
        return materialize(
            docs.withColumn(
                "block", pmod(xxhash64(monotonically_increasing_id()), lit(n_blocks))
            )
        )
    return docs.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))


class Block:
    """The documents in one block, sorted so that window positions are stable across passes and task retries."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window
        self.texts = [
            as_bytes(self.rows["text"][chunk]) for chunk in chunks(self.rows["text"])
        ]
        self.words = [split_on_whitespace(texts) for texts in self.texts]
        self.windows = [
            np.maximum(np.diff(words.bounds) - window + 1, 0) for words in self.words
        ]
        self.bounds = lengths_to_offsets(np.concatenate(self.windows))
        self.ids = self.rows["doc_id"].drop_null().cast(pa.int64()).to_numpy()

    def sketch(self, slices: int) -> pa.Table:
        """Build the block's sparse sketch: for each slice, the window keys that determine which counters to update."""
        hashes = _sort_and_cap_duplicates(self._hashes())
        slice_ids = ((hashes >> 32) * np.uint64(slices) >> 32).view(np.int64)
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        keys = [
            slice_keys.tobytes()
            for slice_keys in np.split(hashes.astype(np.uint32), starts)[1:]
        ]
        return self._labelled(
            {"slice": slice_ids[starts], "keys": pa.array(keys, pa.binary())}
        )

    def holders(self, estimates: pa.Table) -> pa.Table:
        """Return each candidate window's first position and doc id in the block, and whether a later doc shares it."""
        estimate_rows = estimates.sort_by("slice").to_pylist()
        masks = [
            np.unpackbits(np.frombuffer(row["repeats"], np.uint8), count=row["keys"])
            for row in estimate_rows
        ]
        high = self._hashes()
        positions = HashSet(
            _sort_and_cap_duplicates(high)[np.frombuffer(b"".join(masks), bool)]
        ).find(high)[0]
        matches = {
            "high": high[positions].view(np.int64),
            "low": self._low_bits()[positions],
            "place": positions.astype(np.int32),
        }
        by_fingerprint = pa.table(matches).group_by(["high", "low"], use_threads=False)
        ranges = by_fingerprint.aggregate([("place", "min"), ("place", "max")])
        first_ids, last_ids = (
            self._id_at(ranges[column].to_numpy())
            for column in ("place_min", "place_max")
        )
        occurrence_cols = {
            "place": ranges["place_min"],
            "first_id": first_ids,
            "is_shared": first_ids < last_ids,
        }
        return self._labelled(
            {"high": ranges["high"], "low": ranges["low"], **occurrence_cols}
        )

    def cut(self, duplicates: pa.Table, single_spaces: bool) -> pa.Table:
        """Remove duplicate passages and return the block's rows with the result columns.

        `duplicates` gives each repeated window's first position in the block (`place`) and whether that occurrence
        is in the earliest document containing the window (`came_first`).
        """
        high, low = self._hashes(), self._low_bits()
        duplicates = duplicates.take(np.argsort(high[duplicates["place"].to_numpy()]))
        first_positions = duplicates["place"].to_numpy()
        is_earliest = duplicates["came_first"].to_numpy()
        positions, match_idx = HashSet(high[first_positions]).find_all(high)
        is_original = is_earliest[match_idx] & (
            self._id_at(positions) == self._id_at(first_positions)[match_idx]
        )
        is_duplicate = np.zeros(self.bounds[-1], bool)
        is_duplicate[
            positions[
                (low[positions] == low[first_positions[match_idx]]) & ~is_original
            ]
        ] = True

        chunk_masks = np.split(
            is_duplicate,
            np.cumsum([window_counts.sum() for window_counts in self.windows])[:-1],
        )
        chunk_args = zip(self.texts, self.words, self.windows, chunk_masks, strict=True)
        results = pa.concat_tables(
            self._cut_chunk(*args, single_spaces) for args in chunk_args
        )
        passthrough = self.rows.drop_columns(["text", "block", "task"])
        return pa.table(
            passthrough.columns + results.columns,
            passthrough.column_names + results.column_names,
        )

    def _cut_chunk(
        self,
        texts: list[bytes],
        words: Words,
        window_counts: np.ndarray,
        is_duplicate: np.ndarray,
        single_spaces: bool,
    ) -> pa.Table:
        # Leave a gap in the word indices after each text so that spans from adjacent texts do not merge.
        bounds = words.bounds + np.arange(len(words.bounds))
        duplicate_starts = concat_ranges(bounds[:-1], window_counts)[is_duplicate]
        coverage_deltas = np.zeros(bounds[-1] + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.window] -= 1
        starts, ends = runs(np.cumsum(coverage_deltas) > 0)
        span_bounds = starts.searchsorted(bounds)
        text_idx = bounds_to_segment_ids(span_bounds)

        offsets = lengths_to_offsets([len(text) + 1 for text in texts])[text_idx]
        byte_starts = (words.starts[starts - text_idx] - offsets).tolist()
        byte_ends = (
            np.append(words.starts, len(words.data))[ends - text_idx] - offsets
        ).tolist()
        cleaned_texts = []
        for text, lo, hi in zip(texts, span_bounds, span_bounds[1:], strict=False):
            keep_ranges = zip(
                [0, *byte_ends[lo:hi]], [*byte_starts[lo:hi], len(text)], strict=True
            )
            cleaned = b"".join(text[start:end] for start, end in keep_ranges)
            cleaned_texts.append(
                b" ".join(cleaned.split()) if single_spaces else cleaned
            )
        spans = to_struct_array(
            start=starts - bounds[text_idx], end=ends - bounds[text_idx]
        )
        return pa.table(
            {
                "kept_text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_bounds]),
                "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
            }
        )

    def _hashes(self, seed: int = 0) -> np.ndarray:
        """Return the hash of the window at each position. Rows with a null id sort last and are excluded."""
        hashes = [
            hash_windows(words.hashes(seed), words.bounds, self.window)[1]
            for words in self.words
        ]
        return np.concatenate(hashes)[: self.bounds[len(self.ids)]]

    def _low_bits(self) -> np.ndarray:
        return self._hashes(seed=1).astype(np.int32)

    def _id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[self.bounds.searchsorted(positions, "right") - 1]

    def _labelled(self, columns: dict) -> pa.Table:
        table = pa.table(columns)
        return table.append_column(
            "block", pa.repeat(self.rows["block"][0], len(table))
        )


def estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Merge one slice's partial sketches and return, per block, a bitmask of keys with an estimated count above 1."""
    keys = np.frombuffer(b"".join(sketches["keys"].to_pylist()), np.uint32)
    width_bits = (COUNTERS_PER_WINDOW * len(keys) - 1).bit_length()
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in random_odd_integers(SKETCH_DEPTH, seed=0):
        buckets = ((keys * multiplier) >> (64 - width_bits)).view(np.int64)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
    key_counts = (
        pc.binary_length(sketches["keys"]).cast(pa.int64()).to_numpy() // keys.itemsize
    )
    bitmasks = [
        np.packbits(mask).tobytes()
        for mask in np.split(estimates > 1, lengths_to_offsets(key_counts)[1:-1])
    ]
    return pa.table(
        {
            "block": sketches["block"],
            "slice": sketches["slice"],
            "keys": key_counts,
            "repeats": bitmasks,
        }
    )


def _estimate_byte_sizes(docs: DataFrame) -> tuple[int, int]:
    """Estimate the total bytes of all rows and the maximum bytes added by duplicates of any single row."""
    by_row_hash = docs.select(
        xxhash64("doc_id", "text").alias("row"), row_bytes().alias("bytes")
    ).groupBy("row")
    group_sizes = by_row_hash.agg(
        F.sum("bytes").alias("all"), F.max("bytes").alias("one")
    )
    total_bytes, max_duplicate_bytes = group_sizes.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _sort_and_cap_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Sort the hashes and keep at most two copies of each, which is enough to detect a count above 1."""
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
