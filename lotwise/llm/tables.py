"""Input table definitions for the corpus in a data directory."""

from lotwise.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "BIGINT",
        "text": "STRING",
        "lang": "STRING",
        "source": "STRING",
        "n_chars": "BIGINT",
    },
)
LABELS = InputTable(
    "labels",
    {"doc_id": "BIGINT", "quality": "INT", "toxic": "INT"},
    optional=("quality", "toxic"),
)
BENCHMARK = InputTable("benchmark", {"item_id": "BIGINT", "text": "STRING"})
EMBEDDINGS = InputTable("embeddings", {"vec_id": "BIGINT", "embedding": "ARRAY<FLOAT>"})
