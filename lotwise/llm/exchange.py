"""Exchange clustering (Kneser and Ney, 1993), distributed as in Uszkoreit and Brants (ACL 2008).

A unit is a word or a group of words that are reassigned together. Each unit is greedily moved to the class that most
increases the likelihood of the class bigram model. Each task processes a slice of the units without seeing moves made
in other slices. To limit the effect of stale counts, only some units may move in each round, and a round that lowers
the likelihood is rolled back.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwise.workspace import materialize

ROUNDS = 12
SLICE_UNITS = 128

# One in this many units may move per round. The fraction shrinks after each rollback.
TURNS = 2


@dataclass(frozen=True)
class WordClasses:
    """Unit-to-class assignments and class-to-class transition counts. Class 0 is reserved for unit 0."""

    of_unit: np.ndarray
    transitions: np.ndarray

    def likelihood(self) -> float:
        """Return the class-dependent part of the training log-likelihood."""
        return (
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


def exchange_classes(
    bigrams: DataFrame, n_units: int, classes: int, rounds: int = ROUNDS
) -> WordClasses:
    """Cluster zero-indexed units using the `left, right, count` bigrams of a text that is treated as circular.

    Only class assignments and transition counts are collected to the driver; their size is independent of the corpus.
    """
    slices = _build_slices(bigrams, n_units)

    def build_clustering(of_unit: np.ndarray) -> WordClasses:
        counts = _sum_over_slices(
            slices,
            partial(BigramSlice.transitions, of_unit=of_unit, classes=classes),
            classes**2,
        )
        return WordClasses(of_unit, counts.reshape(classes, classes))

    best = build_clustering(np.append(0, 1 + np.arange(n_units - 1) % (classes - 1)))
    n_subsets = TURNS
    for round_idx in range(rounds):
        may_move = (np.arange(n_units) > 0) & (
            np.arange(n_units) // classes % n_subsets == round_idx % n_subsets
        )
        candidate = build_clustering(
            best.of_unit
            + _sum_over_slices(
                slices,
                partial(BigramSlice.moves, start=best, may_move=may_move),
                n_units,
            )
        )
        if candidate.likelihood() >= best.likelihood():
            best = candidate
        else:
            n_subsets += 1
    return best


@dataclass(frozen=True)
class BigramSlice:
    """Bigram counts for a slice of units, sorted by `unit`. `side` is 0 if `unit` precedes `other`, 1 if it follows."""

    unit: np.ndarray
    side: np.ndarray
    other: np.ndarray
    count: np.ndarray

    def transitions(self, of_unit: np.ndarray, classes: int) -> np.ndarray:
        """Return flattened class transition counts for the bigrams whose left unit is in this slice."""
        return np.bincount(
            of_unit[self.unit] * classes + of_unit[self.other],
            self.count * (1 - self.side),
            classes**2,
        )

    def moves(self, start: WordClasses, may_move: np.ndarray) -> np.ndarray:
        """Reassign this slice's units one at a time and return the change in each unit's class id."""
        unit_classes = start.of_unit.copy()
        transitions = start.transitions.astype(float)
        offsets = np.flatnonzero(np.diff(self.unit, prepend=-1))
        for unit_rows in map(slice, offsets, [*offsets[1:], None]):
            unit = self.unit[unit_rows.start]
            neighbours = self.other[unit_rows]
            counts = self.count[unit_rows]
            if not may_move[unit]:
                continue
            bins = self.side[unit_rows] * len(transitions) + unit_classes[neighbours]
            class_counts = np.bincount(
                bins, counts * (neighbours != unit), 2 * len(transitions)
            )
            context = UnitContext(
                *class_counts.reshape(2, -1), counts[neighbours == unit].sum() / 2
            )
            context.add_to(transitions, unit_classes[unit], -1)
            gains = context.gains(transitions)
            best_class = 1 + gains[1:].argmax()
            if gains[best_class] > gains[unit_classes[unit]]:
                unit_classes[unit] = best_class
            context.add_to(transitions, unit_classes[unit], 1)
        return unit_classes - start.of_unit


@dataclass(frozen=True)
class UnitContext:
    """One unit's successor and predecessor counts per class, with self-transitions counted separately in `repeats`."""

    followers: np.ndarray
    leaders: np.ndarray
    repeats: float

    def add_to(self, transitions: np.ndarray, class_id: int, sign: int) -> None:
        """Add the unit's bigram counts to a class in place, or subtract them if `sign` is -1."""
        transitions[class_id] += sign * self.followers
        transitions[:, class_id] += sign * self.leaders
        transitions[class_id, class_id] += sign * self.repeats

    def gains(self, transitions: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gain from adding the unit to each class. `transitions` must exclude the unit."""
        baseline = _x_log_x(transitions)
        diagonal = transitions.diagonal()
        totals = transitions.sum(axis=1) + self.leaders
        deltas = (
            _x_log_x(transitions + self.followers)
            - baseline
            + _x_log_x(transitions.T + self.leaders)
            - baseline.T
        )
        np.fill_diagonal(
            deltas,
            _x_log_x(diagonal + self.followers + self.leaders + self.repeats)
            - baseline.diagonal(),
        )
        return deltas.sum(axis=1) - 2 * (
            _x_log_x(totals + self.followers.sum() + self.repeats) - _x_log_x(totals)
        )


def _build_slices(bigrams: DataFrame, n_units: int) -> DataFrame:
    """Pack bigrams into one row per slice, with at most two entries per pair of units regardless of corpus size."""
    n_slices = math.ceil(n_units / SLICE_UNITS)
    entries = bigrams.selectExpr(
        "stack(2, left, 0, right, right, 1, left) AS (unit, side, other)", "count"
    )
    n_partitions = min(n_slices, bigrams.sparkSession.sparkContext.defaultParallelism)

    def pack_slice(rows: pa.Table) -> pa.Table:
        rows = (
            rows.drop_columns("slice").sort_by("unit").combine_chunks().to_batches()[0]
        )
        return pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(rows)], rows[name])
                for name in rows.column_names
            }
        )

    schema = "unit ARRAY<INT>, side ARRAY<INT>, other ARRAY<INT>, count ARRAY<BIGINT>"
    by_slice = (
        entries.withColumn("slice", col("unit") % n_slices)
        .repartitionById(n_partitions, "slice")
        .groupBy("slice")
    )
    return materialize(by_slice.applyInArrow(pack_slice, schema))


def _sum_over_slices(
    slices: DataFrame, map_func: Callable[[BigramSlice], np.ndarray], size: int
) -> np.ndarray:
    """Apply `map_func` to each slice and sum the resulting integer vectors of length `size`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for row in (row for batch in batches for row in batch.to_struct_array()):
            total += map_func(
                BigramSlice(*(column.values.to_numpy() for column in row.values()))
            ).astype(np.int64)
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        np.frombuffer(row.total, np.int64)
        for row in slices.mapInArrow(sum_partition, "total BINARY").collect()
    )
    return sum(partial_sums, np.zeros(size, np.int64))


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
