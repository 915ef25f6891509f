"""An in-memory, pure-Python reference implementation of the Merkle manifest."""

import hashlib
from itertools import groupby


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(record: tuple) -> str:
    """Return the leaf hash of a `doc_id, source, lang, n_chars, text` record."""
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in record
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's proof path of `(left, right)` sibling hashes."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, pos in zip(paths, positions):
            start = pos - pos % arity
            path.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            sha256("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], paths


def build_proofs(records: list[tuple], arity: int = 3) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a `record, subroot, proof` tuple for every record."""
    records = sorted(
        records,
        key=lambda r: (
            r[1] is not None,
            (r[1] or "").encode(),
            r[0] is not None,
            r[0],
            leaf(r),
        ),
    )
    source_groups = [
        list(group) for _, group in groupby(records, key=lambda record: record[1])
    ]
    subtrees = [tree(list(map(leaf, group)), arity) for group in source_groups]
    root, upper_paths = tree([subroot for subroot, _ in subtrees], arity)
    return root, [
        (record, subroot, (*path, *upper_path))
        for group, (subroot, paths), upper_path in zip(
            source_groups, subtrees, upper_paths
        )
        for record, path in zip(group, paths)
    ]


def expected_audit_rows(records: list[tuple], get_copy_text) -> list[tuple]:
    """Return the expected audit rows when each record's copy has the text `get_copy_text(record)`."""
    root, proofs = build_proofs(records)
    rows = []
    for record, subroot, proof in proofs:
        computed_hash = leaf((*record[:-1], get_copy_text(record)))
        for left, right in proof:
            computed_hash = sha256(left + computed_hash + right)
        siblings_hash = sha256("".join(map("".join, proof)))
        rows.append(
            (
                record[0],
                leaf(record),
                subroot,
                root,
                siblings_hash,
                computed_hash,
                computed_hash == root,
            )
        )
    return rows
