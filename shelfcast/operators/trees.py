"""Regression trees grown from histograms of sparse vectors.

MLlib's learners unpack every vector and look at all its slots for every tree, so one-hot
blocks make them slow and fill the executors' memory.  The estimators here take the same
parameters and return MLlib's models, but their work follows a vector's non-zero entries:

* neighbouring slots of which no row sets two share one column of small codes, so a one-hot
  block of any width is a single number a row;
* each level of all trees takes one pass: tasks count rows and add up labels and their squares per
  node and code, and the sums of a tree are shuffled together to choose its splits;
* columns with few combinations of codes are counted together, and their own sums follow from those;
* without bootstrap samples, rows of equal codes are added up once, and trees grow on these sums.

Codes are read from the columns that the vectors were put together from where these are known (``with_layout``),
which saves unpacking the vectors.  Thresholds of numeric slots come from a random sample of some 10,000 rows, as in MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.linear import SlotLayout

SAMPLE_ROWS = 10_000
#: Fewest and most rows that one task goes through, where the cluster's size leaves a choice.
TASK_ROWS = (50_000, 4_000_000)

#: Rows of a block: enough to outweigh a tree's sums, few enough for a processor's cache.
BLOCK_ROWS = 60_000
#: Rows whose equal codes are looked for together, before those of all tasks are.
GATHERED_ROWS = 2_000_000
#: Columns are counted together while they have at most so many combinations of codes.
MOST_COMBINATIONS = 4096

#: Deeper trees are left to MLlib: a row's ways through a tree are held in 63 bits.
MOST_LEVELS = 6

#: How often a row is drawn into a bootstrap sample: Poisson with mean 1, by 16 random bits.
_DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(65536) + 0.5) / 65536).astype(float)


class Slots:
    """Thresholds of every slot, and the columns of codes that stand for the vectors.
    Code 0 of a column means that all its slots are zero."""

    def __init__(self, thresholds: Sequence[np.ndarray], columns: np.ndarray, flags: np.ndarray):
        self.thresholds, self.column = thresholds, columns
        bins = np.array([len(t) + 1 for t in thresholds])
        self.sizes = 1 + np.bincount(columns, weights=bins).astype(int)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        before = np.cumsum(bins) - bins
        first = np.searchsorted(columns, np.arange(len(self.sizes)))
        self.code = 1 + before - before[first][columns]
        self.zero_bin = np.array([np.searchsorted(t, 0.0) for t in thresholds])
        # Every possible split: a slot and the last of its bins that goes left.
        self.split_slot = np.repeat(np.arange(len(bins)), bins - 1)
        self.split_bin = np.arange(len(self.split_slot)) - np.repeat(np.cumsum(bins - 1) - (bins - 1), bins - 1)
        # An indicator that is set is never in its lower bin, so that code does not occur.
        occurs = np.ones(self.offsets[-1], bool)
        occurs[(self.offsets[columns] + self.code)[flags]] = False
        self.codes = [np.flatnonzero(x) for x in np.split(occurs, self.offsets[1:-1])]
        self.rank = [np.cumsum(x) - 1 for x in np.split(occurs, self.offsets[1:-1])]
        self.groups: list[list[int]] = []
        for column, codes in enumerate(self.codes):
            if self.groups and self.combinations(self.groups[-1]) * len(codes) <= MOST_COMBINATIONS:
                self.groups[-1].append(column)
            else:
                self.groups.append([column])

    def combinations(self, group: Sequence[int]) -> int:
        return math.prod(len(self.codes[column]) for column in group)

    def encode(self, rows: np.ndarray, slots: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
        codes = np.zeros((len(self.sizes), count), np.min_scalar_type(int(self.sizes.max())))
        order = np.argsort(slots, kind="stable")
        ends = np.searchsorted(slots[order], np.arange(len(self.thresholds) + 1))
        for s in np.flatnonzero(np.diff(ends)):
            at = order[ends[s]:ends[s + 1]]
            codes[self.column[s], rows[at]] = self.code[s] + np.searchsorted(self.thresholds[s], values[at])
        return codes

    def encode_columns(self, columns: Sequence[np.ndarray], indexed: Sequence[bool]) -> np.ndarray:
        """As ``encode``, from the numbers and category indices that the vectors were put together from."""
        codes = np.zeros((len(self.sizes), len(columns[0])), np.min_scalar_type(int(self.sizes.max())))
        for column, (values, is_index) in enumerate(zip(columns, indexed)):
            slots = np.flatnonzero(self.column == column)
            if is_index:
                # Categories without a slot, which come last, leave the whole block zero.
                codes[column] = np.append(self.code[slots] + 1, 0).take(values.astype(np.int64), mode="clip")
            else:
                if np.isnan(values).any():
                    raise ValueError("a predictor is not a number")
                codes[column] = np.where(values != 0, self.code[slots[0]] + np.searchsorted(self.thresholds[slots[0]], values), 0)
        return codes

    def combine(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each group of columns, the number of every row's combination of codes."""
        found = []
        for group in self.groups:
            number = np.zeros(codes.shape[1], np.int64)
            for column in group:
                number *= len(self.codes[column])
                number += self.rank[column].take(codes[column])
            found.append(number)
        return found

    def numbers(self, codes: bytes) -> list[np.ndarray]:
        """``combine`` for a stored block.  Kept small, as a task holds all its blocks while it goes from tree to tree."""
        codes = np.frombuffer(codes, np.min_scalar_type(int(self.sizes.max())))
        return [x.astype(np.int32) for x in self.combine(codes.reshape(len(self.sizes), -1))]

    def separate(self, group: Sequence[int], sums: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The sums by code of each column in ``group``, from those by combination."""
        apart = sums.reshape(*sums.shape[:-1], *(len(self.codes[column]) for column in group))
        axes = range(sums.ndim - 1, apart.ndim)
        for column, own in zip(group, axes):
            found = np.zeros((*sums.shape[:-1], self.sizes[column]))
            found[..., self.codes[column]] = apart.sum(axis=tuple(x for x in axes if x != own))
            yield column, found

    def goes_right(self, splits: np.ndarray) -> list[np.ndarray]:
        """For each group and combination of codes, a bit per node that tells whether such rows go
        right.  Rows of nodes without a split (slot -1) go left."""
        right = [np.zeros(size, np.int32 if len(splits) < 32 else np.int64) for size in self.sizes]
        for node in np.flatnonzero(splits[:, 0] >= 0):
            slot, last = splits[node]
            bins, first = len(self.thresholds[slot]) + 1, self.code[slot]
            there = np.full(self.sizes[self.column[slot]], self.zero_bin[slot] > last)
            there[first:first + bins] = np.arange(bins) > last
            right[self.column[slot]] |= there.astype(right[0].dtype) << node
        found = []
        for group in self.groups:
            bits = np.zeros(1, right[0].dtype)
            for column in group:
                bits = (bits[:, None] | right[column][self.codes[column]]).ravel()
            found.append(bits)
        return found

    @staticmethod
    def leaf(numbers: Sequence[np.ndarray], right: Sequence[np.ndarray], depth: int) -> np.ndarray:
        """The node that each row reaches after ``depth`` splits, counted from the left."""
        node = np.zeros(len(numbers[0]), right[0].dtype)
        if depth:
            bits = right[0].take(numbers[0], mode="wrap")
            for number, there in zip(numbers[1:], right[1:]):
                if there.any():
                    bits |= there.take(number, mode="wrap")
            for _ in range(depth):
                node += node + 1 + ((bits >> node) & 1)
        return node - (2**depth - 1)

    def best_splits(self, sums: np.ndarray, allowed: Sequence[np.ndarray], min_rows: int) -> Iterator[tuple]:
        """For each node its best split among the allowed slots, as node, slot, bin and gain, and the sums of
        the left side and of the whole node.  The slot is -1 if no split helps.  ``sums`` holds rows, labels and
        squares by node and code."""
        slot, last = self.split_slot, self.split_bin
        start = (self.offsets[self.column] + self.code)[slot]
        end = start + np.array([len(t) + 1 for t in self.thresholds], int)[slot]
        run = np.concatenate([np.zeros((*sums.shape[:2], 1)), np.cumsum(sums, axis=2)], axis=2)
        for node, slots in enumerate(allowed):
            whole = sums[:, node, :self.sizes[0]].sum(axis=1)
            zeros = whole[:, None] - (run[:, node, end] - run[:, node, start])
            left = run[:, node, start + last + 1] - run[:, node, start] + zeros * (self.zero_bin[slot] <= last)
            right, tried = whole[:, None] - left, np.zeros(len(self.thresholds), bool)
            tried[slots] = True
            fits = (left[0] >= min_rows) & (right[0] >= min_rows) & tried[slot]
            found = -1, -1, 0.0, [0.0] * 3
            if fits.any():
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
                best = int(np.argmax(np.where(fits, gain, -np.inf)))
                if gain[best] > 1e-12 * whole[2]:
                    found = int(slot[best]), int(last[best]), float(gain[best] / whole[0]), left[:, best].tolist()
            yield node, *found, whole.tolist()


@dataclass
class Tree:
    """Nodes are numbered by level; those below node i are 2i + 1 and 2i + 2."""

    splits: np.ndarray
    gains: np.ndarray
    sums: np.ndarray

    def leaf_means(self) -> np.ndarray:
        """The prediction at each place of the deepest level."""
        means = self.sums[:, 1] / np.maximum(self.sums[:, 0], 1)
        for i in np.flatnonzero(self.splits[:, 0] < 0):
            means[2 * i + 1] = means[i]
        return means[len(self.splits):]


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of all non-zero entries, in that order."""
    values, counts = vectors.field("values"), vectors.field("values").value_lengths().to_numpy()
    rows, flat = np.repeat(np.arange(len(counts)), counts), values.flatten().to_numpy()
    slots = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    sparse = np.repeat(vectors.field("type").to_numpy() == 0, counts)
    slots[sparse] = vectors.field("indices").flatten().to_numpy()
    kept = flat != 0
    return rows[kept], slots[kept], flat[kept]


def _survey(vectors: DataFrame, rows: int, width: int, seed: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """From one pass over all vectors: the number of rows in a random sample, the slots and values of its
    non-zero entries, and the column of each slot: a run of neighbours of which no row sets two."""

    def look(batches):
        before, sampled, entries = np.full(width, -1), 0, [(np.zeros(0, int), np.zeros(0))]
        for batch in batches:
            row, slots, values = _entries(batch.column(0))
            same = np.flatnonzero(row[1:] == row[:-1])
            np.maximum.at(before, slots[same + 1], slots[same])
            chosen = batch.column(1).to_numpy(zero_copy_only=False)
            sampled += int(chosen.sum())
            entries.append((slots[chosen[row]], values[chosen[row]]))
        slots, values = map(np.concatenate, zip(*entries))
        yield pa.RecordBatch.from_pydict({"before": [before.tobytes()], "sampled": [sampled], "slots": [slots.astype(int).tobytes()],
                                          "values": [values.astype(float).tobytes()]})

    drawn = vectors.select("vector", (F.rand(seed) < SAMPLE_ROWS / rows).alias("chosen"))
    found = drawn.mapInArrow(look, "before binary, sampled bigint, slots binary, values binary").collect()
    before = np.max([np.frombuffer(r["before"], int) for r in found], axis=0)
    columns, first = np.zeros(width, int), 0
    for slot in range(1, width):
        if before[slot] >= first:
            first = slot
            columns[slot:] += 1
    slots, values = (np.concatenate([np.frombuffer(r[c], kind) for r in found]) for c, kind in (("slots", int), ("values", float)))
    return sum(r["sampled"] for r in found), slots, values, columns


def _thresholds(values: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """At most ``bins - 1`` thresholds that part the sampled rows evenly; ``values`` lacks their zeros."""
    found, counts = np.unique(np.concatenate([values, np.zeros(rows - len(values))]), return_counts=True)
    middles = (found[1:] + found[:-1]) / 2
    if len(middles) < bins:
        return middles
    chosen, seen, target = [], np.cumsum(counts), rows / bins
    for i, middle in enumerate(middles):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            chosen.append(middle)
            target += rows / bins
    return np.array(chosen)


def _add_equal(codes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Make one of all rows (here: columns) that have equal ``codes``, with their ``sums`` added up."""
    order = np.lexsort(codes)
    codes, sums = codes[:, order], sums[:, order]
    first = np.flatnonzero(np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0)))
    return codes[:, first], np.add.reduceat(sums, first, axis=1)


def _equal_rows(blocks: DataFrame, slots: Slots, tasks: int) -> DataFrame:
    """Rows, labels and their squares for every combination of codes that occurs in ``blocks``."""
    stored, width, shares = np.min_scalar_type(int(slots.sizes.max())), len(slots.sizes), 8 * tasks

    def deal(batches):
        part, chunk, held, count = TaskContext.get().partitionId(), 0, [], 0

        def dealt():
            labels = np.concatenate([y for _, y in held])
            codes, sums = _add_equal(np.concatenate([c for c, _ in held], axis=1), np.stack([np.ones(len(labels)), labels, labels**2]))
            share = (np.array([pow(31, i, 1_000_003) for i in range(width)]) @ codes.astype(np.int64)) % shares
            for i in np.unique(share):
                own = share == i
                yield pa.RecordBatch.from_pydict({"share": [i], "part": [part], "chunk": [chunk], "codes": [codes[:, own].tobytes()],
                                                  "sums": [sums[:, own].tobytes()]})

        for row in (row for batch in batches for row in batch.to_pylist()):
            labels = np.frombuffer(row["labels"])
            held.append((np.frombuffer(row["codes"], stored).reshape(width, -1), labels))
            count += len(labels)
            if count >= GATHERED_ROWS:
                yield from dealt()
                chunk, held, count = chunk + 1, [], 0
        if held:
            yield from dealt()

    def merge(table: pa.Table) -> pa.Table:
        # In a fixed order, so that sums come out the same every time.
        rows = table.sort_by([("part", "ascending"), ("chunk", "ascending")]).to_pylist()
        codes, sums = _add_equal(np.concatenate([np.frombuffer(r["codes"], stored).reshape(width, -1) for r in rows], axis=1),
                                 np.concatenate([np.frombuffer(r["sums"]).reshape(3, -1) for r in rows], axis=1))
        return pa.table({"codes": [codes.tobytes()], "sums": [sums.tobytes()]})

    parts = blocks.mapInArrow(deal, "share bigint, part bigint, chunk bigint, codes binary, sums binary")
    return parts.repartition(tasks, "share").groupBy("share").applyInArrow(merge, "codes binary, sums binary")


@dataclass
class Binned:
    """Training rows as blocks of codes and labels, and the sums over rows of equal codes, both kept
    while trees grow on them."""

    slots: Slots
    blocks: DataFrame
    equal: DataFrame
    tasks: int

    def _leveled(self, rows: DataFrame, read, splits: np.ndarray, depth: int, last: bool) -> DataFrame:
        """One row per tree and task: rows, labels and squares by node and code.  ``read`` makes of a task's rows
        pairs: the numbers of combinations, and a function that gives a tree's three sums for each of them."""
        slots, nodes = self.slots, 2**depth

        def add_up(batches):
            blocks = [read(row) for batch in batches for row in batch.to_pylist()]
            task = TaskContext.get().partitionId()
            for tree, split in enumerate(splits):
                went = slots.goes_right(split)
                sums = [np.zeros((3, nodes * slots.combinations(group))) for group in slots.groups]
                for numbers, powers_of in blocks:
                    node, powers = slots.leaf(numbers, went, depth).astype(np.int64), powers_of(tree)
                    for i, (group, number, total) in enumerate(zip(slots.groups, numbers, sums)):
                        key = node * slots.combinations(group) + number
                        # A node's squares can be had from any column; those of a split's sides matter for leaves only.
                        for power, added in zip(powers if last or not i else powers[:2], total):
                            added += np.bincount(key, power, len(added))
                found = np.zeros((3, nodes, slots.offsets[-1]))
                for group, total in zip(slots.groups, sums):
                    for column, own in slots.separate(group, total.reshape(3, nodes, -1)):
                        found[:, :, slots.offsets[column]:slots.offsets[column + 1]] = own
                yield pa.RecordBatch.from_pydict({"tree": [tree], "task": [task], "sums": [found.tobytes()]})

        return rows.mapInArrow(add_up, "tree bigint, task bigint, sums binary")

    def sampled_sums(self, splits: np.ndarray, depth: int, last: bool, seed: int) -> DataFrame:
        """The sums of trees that each draw a bootstrap sample of their own."""
        slots = self.slots

        def read(row):
            labels = np.frombuffer(row["labels"])

            def powers(tree):
                random = np.random.Generator(np.random.SFC64([seed % 2**63, tree, row["part"], row["block"]]))
                bits = random.integers(0, 2**64, len(labels) // 4 + 1, np.uint64).view(np.uint16)
                weights = _DRAWS.take(bits[:len(labels)], mode="wrap")
                drawn = weights * labels
                return weights, drawn, drawn * labels

            return slots.numbers(row.pop("codes")), powers

        return self._leveled(self.blocks.coalesce(self.tasks), read, splits, depth, last)

    def sums(self, splits: np.ndarray, depth: int, last: bool, earlier: Sequence[tuple[Tree, float]]) -> DataFrame:
        """The sums over all rows.  After ``earlier`` trees, labels are twice what these leave over."""
        slots = self.slots
        past = [(slots.goes_right(t.splits), t.leaf_means() * w) for t, w in earlier]

        def read(row):
            numbers, (count, total, squares) = slots.numbers(row["codes"]), np.frombuffer(row["sums"]).reshape(3, -1)
            if past:
                known = sum(means[slots.leaf(numbers, went, int(math.log2(len(means))))] for went, means in past)
                left = total - known * count
                # Equal rows differ in their labels only, so what these vary by stays.
                spread = np.maximum(squares - total**2 / count, 0)
                total, squares = 2 * left, 4 * (spread + left**2 / count)
            return numbers, lambda tree: (count, total, squares)

        return self._leveled(self.equal, read, splits, depth, last)

    def grow(self, trees: int, depth: int, seed: int, bootstrap: bool = False, tried: int | None = None,
             min_rows: int = 1, earlier: Sequence[tuple[Tree, float]] = ()) -> list[Tree]:
        """Grow ``trees`` together, each node trying all slots or ``tried`` random ones."""
        slots, inner = self.slots, 2**depth - 1
        width = len(slots.thresholds)
        grown = [Tree(np.full((inner, 2), -1), np.zeros(inner), np.zeros((2 * inner + 1, 3))) for _ in range(trees)]
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level

            def choose(table: pa.Table) -> pa.Table:
                tree = table["tree"][0].as_py()
                parts = table.sort_by("task")["sums"]
                total = sum(np.frombuffer(p.as_buffer()) for p in parts).reshape(3, nodes, -1)
                allowed = [np.arange(width) if tried is None else
                           np.random.default_rng([seed % 2**63, tree, first + n]).choice(width, tried, replace=False) for n in range(nodes)]
                found = list(slots.best_splits(total, allowed, min_rows))
                names = ("node", "slot", "bin", "gain", "left", "whole")
                return pa.table({"tree": [tree] * len(found)} | dict(zip(names, map(list, zip(*found)))))

            splits = np.array([t.splits for t in grown])
            last = level == depth - 1
            sums = self.sampled_sums(splits, level, last, seed) if bootstrap else self.sums(splits, level, last, earlier)
            chosen = sums.groupBy("tree").applyInArrow(
                choose, "tree bigint, node bigint, slot bigint, bin bigint, gain double, left array<double>, whole array<double>").collect()
            for r in chosen:
                tree, i = grown[r["tree"]], first + r["node"]
                if level and tree.splits[(i - 1) // 2, 0] < 0:
                    continue
                tree.sums[i] = r["whole"]
                if r["slot"] >= 0:
                    tree.splits[i], tree.gains[i] = (r["slot"], r["bin"]), r["gain"]
                    tree.sums[2 * i + 1] = r["left"]
                    tree.sums[2 * i + 2] = np.subtract(r["whole"], r["left"])
        return grown

    def mllib_tree(self, tree: Tree, uid: str):
        """The tree as MLlib's own model."""
        gateway = self.blocks.sparkSession.sparkContext._gateway
        jvm, thresholds = gateway.jvm, self.slots.thresholds
        nodes, double = jvm.org.apache.spark.ml.tree, jvm.double
        leaf, inner, threshold = nodes.LeafNode, nodes.InternalNode, nodes.ContinuousSplit
        variance = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

        def build(i: int):
            rows, total, squares = map(float, tree.sums[i])
            # A small bootstrap sample may be empty.
            mean = total / max(rows, 1.0)
            impurity, stats = max(squares / max(rows, 1.0) - mean**2, 0.0), gateway.new_array(double, 3)
            stats[0], stats[1], stats[2] = rows, total, squares
            held = variance(stats, int(rows))
            if i >= len(tree.splits) or tree.splits[i, 0] < 0:
                return leaf(mean, impurity, held)
            slot, last = map(int, tree.splits[i])
            split = threshold(slot, float(thresholds[slot][last]))
            return inner(mean, impurity, float(tree.gains[i]), build(2 * i + 1), build(2 * i + 2), split, held)

        return jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel(uid, build(0), len(thresholds))

    def mllib_trees(self, trees: Sequence[Tree], uid: str):
        gateway = self.blocks.sparkSession.sparkContext._gateway
        array = gateway.new_array(gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
        for i, tree in enumerate(trees):
            array[i] = self.mllib_tree(tree, f"{uid}_{i}")
        return array


def _from_vectors(df: DataFrame, features: str, rows: int, bins: int, seed: int):
    """The columns to read, the slots, and how a batch of these columns turns into codes."""
    attributes = df.schema[features].metadata.get("ml_attr", {}).get("attrs", {})
    vectors = df.select(F.unwrap_udt(features).alias("vector"))
    width = len(df.select(features).first()[0])
    sampled, slots, values, columns = _survey(vectors, rows, width, seed)
    flags = np.isin(np.arange(width), [a["idx"] for a in attributes.get("binary", ())])
    found = [np.array([0.5]) if flags[s] else _thresholds(values[slots == s], sampled, bins) for s in range(width)]
    layout = Slots(found, columns, flags)
    return [F.unwrap_udt(features).alias("vector")], layout, lambda batch: layout.encode(*_entries(batch.column(0)), batch.num_rows)


def _from_columns(df: DataFrame, source: SlotLayout, rows: int, bins: int, seed: int):
    """As ``_from_vectors``, without the vectors: a number or a category index stands for each block of slots."""
    index = {column: name for column, name, _ in source.indexes}
    indexed = [c in index for c in source.columns]
    read = [F.col(index.get(c, c)).cast("double").alias(f"c{i}") for i, c in enumerate(source.columns)]
    numbers = [x for x, is_index in zip(read, indexed) if not is_index]
    drawn = df.select(*numbers, (F.rand(seed) < SAMPLE_ROWS / rows).alias("chosen")).where("chosen").drop("chosen").collect()
    values = iter(np.array(drawn, float).reshape(len(drawn), len(numbers)).T)
    places = {c: i for i, c in enumerate(source.columns)}
    columns, found = np.array([places[c] for _, c, _ in source.slots]), []
    flags = np.array(indexed)[columns]
    for flag in flags:
        if flag:
            found.append(np.array([0.5]))
        else:
            own = next(values)
            found.append(_thresholds(own[own != 0], len(own), bins))
    layout = Slots(found, columns, flags)
    return read, layout, lambda batch: layout.encode_columns([c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]], indexed)


@contextmanager
def binned(df: DataFrame, features: str = "features", label: str = "label", bins: int = 32, seed: int = 0,
           source: SlotLayout | None = None):
    """The rows of ``df`` made ready for growing any number of trees, released on exit.  ``source``
    tells which columns the vectors were put together from."""
    rows = df.count()
    if not rows:
        raise ValueError("there are no rows to grow a tree on")
    if source is None:
        read, layout, codes_of = _from_vectors(df, features, rows, bins, seed)
    else:
        read, layout, codes_of = _from_columns(df, source, rows, bins, seed)

    def encode(batches):
        part, block, held = TaskContext.get().partitionId(), 0, []

        def joined():
            labels, codes = zip(*held)
            return pa.RecordBatch.from_pydict({"part": [part], "block": [block], "labels": [np.concatenate(labels).tobytes()],
                                               "codes": [np.concatenate(codes, axis=1).tobytes()]})

        for batch in batches:
            held.append((batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False), codes_of(batch)))
            if sum(len(labels) for labels, _ in held) >= BLOCK_ROWS:
                yield joined()
                block, held = block + 1, []
        if held:
            yield joined()

    inputs = df.select(*read, F.col(label).cast("double").alias("label"))
    blocks = inputs.mapInArrow(encode, "part bigint, block bigint, labels binary, codes binary").persist(StorageLevel.MEMORY_AND_DISK)
    least, most = (math.ceil(rows / n) for n in reversed(TASK_ROWS))
    cores = df.sparkSession.sparkContext.defaultParallelism
    equal = _equal_rows(blocks, layout, max(least, min(most, cores))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield Binned(layout, blocks, equal, min(most, max(least, 3 * cores)))
    finally:
        equal.unpersist()
        blocks.unpersist()


class HistogramLearner:
    """Makes an estimator of MLlib grow its trees from histograms."""

    source: SlotLayout | None = None

    def with_layout(self, source: SlotLayout):
        """Read the vectors' slots from the columns that ``source`` names, with an index for every categorical one."""
        self.source = source
        return self

    def binned(self, df: DataFrame):
        return binned(df, self.getFeaturesCol(), self.getLabelCol(), self.getMaxBins(), self.getSeed(), self.source)

    def fit_binned(self, rows: Binned):
        """Fit on rows that were made ready before, by an estimator with the same columns and bins."""
        return self._copyValues(self._model(rows))

    def _fit(self, dataset: DataFrame):
        if self.getMaxDepth() > MOST_LEVELS:
            return super()._fit(dataset)
        with self.binned(dataset) as rows:
            return self.fit_binned(rows)

    def _grow(self, rows: Binned, trees: int = 1, **kw) -> list[Tree]:
        return rows.grow(trees, self.getMaxDepth(), self.getSeed(), min_rows=self.getMinInstancesPerNode(), **kw)


class TreeRegressor(HistogramLearner, DecisionTreeRegressor):
    def _model(self, rows):
        return DecisionTreeRegressionModel(rows.mllib_tree(self._grow(rows)[0], self.uid))


class ForestRegressor(HistogramLearner, RandomForestRegressor):
    """Each node tries a third of the slots."""

    def _model(self, rows):
        width = len(rows.slots.thresholds)
        trees = self._grow(rows, self.getNumTrees(), bootstrap=self.getBootstrap(), tried=math.ceil(width / 3))
        jvm = rows.blocks.sparkSession._jvm
        return RandomForestRegressionModel(
            jvm.org.apache.spark.ml.regression.RandomForestRegressionModel(self.uid, rows.mllib_trees(trees, self.uid), width))


class BoostedRegressor(HistogramLearner, GBTRegressor):
    def _model(self, rows):
        grown: list[tuple[Tree, float]] = []
        for _ in range(self.getMaxIter()):
            grown.append((self._grow(rows, earlier=grown)[0], self.getStepSize() if grown else 1.0))
        gateway = rows.blocks.sparkSession.sparkContext._gateway
        weights = gateway.new_array(gateway.jvm.double, len(grown))
        for i, (_, weight) in enumerate(grown):
            weights[i] = weight
        trees = rows.mllib_trees([t for t, _ in grown], self.uid)
        return GBTRegressionModel(gateway.jvm.org.apache.spark.ml.regression.GBTRegressionModel(self.uid, trees, weights))
