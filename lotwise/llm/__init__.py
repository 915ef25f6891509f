"""LLM training data preparation: filtering, deduplication, scoring, tokenization, sharding, manifests and embeddings.

Nothing else in the library imports this package. Its operators follow these conventions:

- Documents are rows with an integer `doc_id` and a `text` column. Operators that return documents pass other columns
  through regardless of name, except that a result column replaces an input column of the same name.
- Groups, neighbours, clusters and proofs are separate tables, to be joined by id. They ignore other input columns.
- Each input row produces one output row, so duplicates are preserved unless the operator is meant to drop rows.
- Null text is treated as an empty string, text is never truncated, and empty input produces empty output.
"""
