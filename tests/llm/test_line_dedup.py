import random
from collections import defaultdict

from lotwise.llm import queries
from lotwise.llm.line_dedup import drop_common_lines
from lotwise.llm.queries_sql import LINE_DEDUP_SQL
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_text,
    read_sample_rows,
)

BOILERPLATE_LINE = "Subscribe to our made-up newsletter, café"


def test_sample_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.line_dedup(spark, sample_dir), run_sql(LINE_DEDUP_SQL, sample_dir)
    )


def test_sample_and_edge_cases_match_python_reference(spark, sample_dir):
    def normalise(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    rng, lines = (
        random.Random(0),
        [make_text(seed, 5) for seed in range(60)] + EDGE_CASE_TEXTS[1:],
    )
    lines += [f" {line.upper()}\r" for line in lines]
    rows = [
        (rng.choice([None, *range(-60, 0)]), "\n".join(rng.choices(lines, k=4)))
        for _ in range(150)
    ]
    rows += read_sample_rows(sample_dir, "documents", "doc_id", "text")
    doc_ids_by_line, expected = defaultdict(set), []
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalise(line)] |= {doc_id} - {None}
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        kept_lines = [
            line
            for line in text.split("\n")
            if max_doc_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                text.count("\n") + 1,
                text.count("\n") + 1 - len(kept_lines),
            )
        )
    assert to_multiset(drop_common_lines(documents(spark, rows))) == to_multiset(
        expected
    )


def test_common_line_is_kept_only_in_document_with_highest_id(spark):
    rows = [
        (1, f"{BOILERPLATE_LINE}\nown\n", "own\n", 3, 1),
        (2, f"\t {BOILERPLATE_LINE[:9].upper()}{BOILERPLATE_LINE[9:]}\r", "", 1, 1),
        (3, f"a\n{BOILERPLATE_LINE}\nb\n{BOILERPLATE_LINE}", "a\nb", 4, 2),
        (3, f"a\n{BOILERPLATE_LINE}\nb\n{BOILERPLATE_LINE}", "a\nb", 4, 2),
        (
            3,
            f"{BOILERPLATE_LINE}\nanother text under that id",
            "another text under that id",
            2,
            1,
        ),
        (
            4,
            f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
            f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
            2,
            0,
        ),
        (5, BOILERPLATE_LINE.upper(), BOILERPLATE_LINE.upper(), 1, 0),
        (None, f"x\n{BOILERPLATE_LINE}", "x", 2, 1),
        (6, None, None, 1, 0),
        (7, "", "", 1, 0),
    ]
    cleaned = drop_common_lines(
        documents(spark, [row[:2] for row in rows]), min_documents=4
    )
    assert to_multiset(cleaned) == to_multiset(
        (doc_id, *expected) for doc_id, _, *expected in rows
    )


def test_thresholds_count_characters_and_distinct_documents(spark):
    short_line = "é" * 39
    long_line = "🙂" * 40
    rare_line = "r" * 40
    rows = [(n, f"{short_line}\n{long_line}") for n in range(5)] + [
        (n, f"{rare_line}\n{rare_line}") for n in (10, 11, 12, 13, 13, None)
    ]
    modified_docs = drop_common_lines(documents(spark, rows)).filter("n_dropped > 0")
    assert to_multiset(modified_docs) == to_multiset(
        (n, short_line, 2, 1) for n in range(4)
    )


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [str(number) for number in range(40_000)]
    rows = [
        (1, "\n".join(f"{line}\n{BOILERPLATE_LINE}" for line in unique_lines)),
        (2, BOILERPLATE_LINE),
    ]
    result = (
        drop_common_lines(documents(spark, rows), min_documents=2)
        .filter("doc_id = 1")
        .first()
    )
    assert (result.text, result.n_lines, result.n_dropped) == (
        "\n".join(unique_lines),
        80_000,
        40_000,
    )
