import random

import pyarrow as pa
import pytest

from lotwise.llm import queries
from lotwise.llm.queries_sql import SUBSTRING_DEDUP_SQL
from lotwise.llm.substring_dedup import (
    Block,
    assign_blocks,
    estimate_repeats,
    remove_repeated_passages,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_text,
    split_words,
)


def brute_force_substring_dedup(rows, window_size):
    def sliding_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text)) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


def test_substring_dedup_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        queries.substring_dedup(spark, sample_dir),
        run_sql(SUBSTRING_DEDUP_SQL, sample_dir),
    )


@pytest.mark.parametrize("size, block_bytes", [(4, 1000), (1, 10**6)])
def test_matches_brute_force_for_any_block_size(spark, size, block_bytes):
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices("aAbcdé", k=rng.randrange(25))) for _ in range(120)
    ] + EDGE_CASE_TEXTS * 2
    rows = [(rng.choice([None, *range(-40, 40)]), text) for text in texts]
    rows += [*rows[:10], (2**63 - 1, "p q r s"), (2**63 - 2, "p q r s")]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), size, True, block_bytes, slice_bytes=2 * block_bytes
    )
    assert to_multiset(deduped_df.drop("removed_spans")) == to_multiset(
        brute_force_substring_dedup(rows, size)
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c  a b c"), (2, " x\ty\na b\nc z  a b c"), (3, "a b c")]
    deduped_rows = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == ["a b c  a b c", " x\ty\nz  ", ""]
    assert [list(map(tuple, row.removed_spans)) for row in deduped_rows] == [
        [],
        [(2, 5), (6, 9)],
        [(0, 3)],
    ]


def test_finds_duplicate_at_end_of_long_text_with_single_text_shuffle(spark, capsys):
    rows = [(1, make_text(1, 60)), (2, f"{make_text(2, 150_000)} {make_text(1, 60)}")]
    deduped_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert to_multiset(deduped_df) == to_multiset([(1, 60, 0), (2, 150_060, 60)])
    deduped_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") >= 2


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    rows = [
        {
            "block": [n],
            "doc_id": [n],
            "text": [f"{make_text(99, 112)} {make_text(n, 5000)}"],
        }
        for n in range(4)
    ]
    blocks = [Block(pa.table(columns), window=13) for columns in rows]
    estimates = estimate_repeats(
        pa.concat_tables(block.sketch(slices=1) for block in blocks)
    )
    for i, block in enumerate(blocks):
        candidate_positions = set(
            block.holders(estimates[i : i + 1])["place"].to_pylist()
        )
        assert (
            set(range(100)) <= candidate_positions
            and len(candidate_positions) < 100 + 0.02 * 5000
        )


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, monkeypatch):
    first_passage, second_passage = make_text(1, 20), make_text(2, 20)
    rows = [
        (1, first_passage),
        *[(2, f"{first_passage} {second_passage}")] * 400,
        (3, f"{second_passage} end"),
        *[(None, second_passage)] * 200,
    ]
    block_assignments = []

    def assign_blocks_spy(*args, **kwargs):
        block_assignments.append(assign_blocks(*args, **kwargs))
        return block_assignments[-1]

    monkeypatch.setattr("lotwise.llm.substring_dedup.assign_blocks", assign_blocks_spy)
    deduped_df = remove_repeated_passages(
        documents(spark, rows), single_spaces=True, block_bytes=20_000
    )
    first_passage, second_passage = (
        " ".join(text.split()) for text in (first_passage, second_passage)
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == {
        (1, first_passage): 1,
        (2, second_passage): 400,
        (3, "end"): 1,
        (None, second_passage): 200,
    }
    assert max(to_multiset(block_assignments[0].select("block")).values()) < 120
