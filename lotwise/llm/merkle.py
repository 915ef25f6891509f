"""Merkle tree layout for manifests, and Octopus multiproofs (Aumasson and Endignoux, 2018) for sets of leaves.

A node's coordinates are `tree, level, place`, where `place` is its index in the level and leaves are at level 0. Source
trees are numbered from 0. The root of tree t is leaf t of the `TOP` tree, and is addressed only by those coordinates.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa

TOP = -1

Node = tuple[int, int, int]


@dataclass(frozen=True)
class Multiproof:
    """The union of the leaf-to-root paths for a set of leaves, each given as `(tree, index, tree width)`."""

    leaves: list[tuple[int, int, int]]
    trees: int
    arity: int

    def missing(self) -> list[Node]:
        """Return the minimal set of nodes to fetch: siblings that are neither given leaves nor derivable from them."""
        known = {*self._starts, *self._runs}
        return [
            child
            for children in self._runs.values()
            for child in children
            if child not in known
        ]

    def expand(
        self, leaf_digests: list[str], fetched: Mapping[Node, str]
    ) -> tuple[list[str], pa.ListArray]:
        """Return each leaf's subroot and inclusion proof, which holds the `left` and `right` sibling digests per level.

        A node shared by several paths is hashed only once, and its proof step is built only once.
        """
        digests = {**fetched, **dict(zip(self._starts, leaf_digests, strict=True))}
        for parent, children in self._runs.items():
            digests[parent] = hash_children(digests[child] for child in children)

        lefts, rights, paths = [], [], {}
        for parent, children in reversed(self._runs.items()):
            child_digests = [digests[child] for child in children]
            parent_path = paths.get(parent, [])
            for index, child in enumerate(children):
                if child not in fetched:
                    paths[child] = [len(lefts), *parent_path]
                    lefts.append("".join(child_digests[:index]))
                    rights.append("".join(child_digests[index + 1 :]))
        steps = pa.StructArray.from_arrays(
            [pa.array(side, pa.string()) for side in (lefts, rights)], ["left", "right"]
        )
        step_indices = pa.array(
            [paths.get(leaf, []) for leaf in self._starts], pa.list_(pa.int32())
        )
        proofs = pa.ListArray.from_arrays(
            step_indices.offsets, steps.take(step_indices.values)
        )
        return [digests[TOP, 0, tree] for tree, _, _ in self.leaves], proofs

    @cached_property
    def _starts(self) -> list[Node]:
        return [node_at(tree, 0, index, width) for tree, index, width in self.leaves]

    @cached_property
    def _runs(self) -> dict[Node, list[Node]]:
        """Map each internal node on a path to its children, in bottom-up order."""
        by_tree = {}
        for tree, index, width in self.leaves:
            by_tree.setdefault((tree, width), set()).add(index)
        by_tree[TOP, self.trees] = {tree for tree, _ in by_tree}
        return dict(
            entry
            for (tree, width), indices in by_tree.items()
            for entry in self._climb(tree, width, indices)
        )

    def _climb(
        self, tree: int, width: int, indices: set[int]
    ) -> Iterator[tuple[Node, list[Node]]]:
        level = 0
        while width > 1:
            indices, parent_width = {
                index // self.arity for index in indices
            }, parent_level_width(width, self.arity)
            for parent in indices:
                children = range(
                    parent * self.arity, min((parent + 1) * self.arity, width)
                )
                yield node_at(tree, level + 1, parent, parent_width), [
                    (tree, level, child) for child in children
                ]
            level, width = level + 1, parent_width


def node_at(tree: int, level: int, index: int, width: int) -> Node:
    """Return the canonical coordinates of a node in a level of `width` nodes."""
    return (TOP, 0, tree) if width == 1 and tree != TOP else (tree, level, index)


def parent_level_width(width: int, arity: int) -> int:
    """Return the number of parents for a level of `width` nodes. The last may have fewer than `arity` children."""
    return -(-width // arity)


def hash_children(children: Iterable[str]) -> str:
    """Return the SHA-256 of the concatenated hex digests."""
    return hashlib.sha256("".join(children).encode()).hexdigest()
