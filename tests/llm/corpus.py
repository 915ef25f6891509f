"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "nul\x00byte no\xa0break unit\x1fseparator next\x85line",
    "ÉCOLE école İstanbul Straße ΟΔΟΣ 漢字。かな 🙂 é",
    "<|endoftext|> it's  we'll\n\n  1,250.5%",
    "w" * 5000,
]


def words(seed: int, count: int) -> list[str]:
    """Generate random lowercase words that are distinct with high probability."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfjkpqvxzé", k=rng.randint(4, 11))) for _ in range(count)
    ]


def make_text(seed: int, count: int) -> str:
    """Join the output of `words` into one space-separated line."""
    return " ".join(words(seed, count))


def documents(spark, rows, num_partitions: int = 2) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` pairs."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, size: int) -> set[tuple]:
    """Return the distinct word shingles. A non-blank text with fewer than `size` words yields a single shingle."""
    tokens = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_components(
    rows: list[tuple], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Compute `doc_id, n_shingles, component_id, kept` from exact pairwise Jaccard similarity."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_idx, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[row_idx][0] is not None else ():
            inverted_index[shingle].append(row_idx)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (a, b), n_shared in overlaps.items():
        if 100 * n_shared >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            min_label, max_label = sorted([labels[rows[a][0]], labels[rows[b][0]]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
