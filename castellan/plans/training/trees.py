"""Random forests grown to full depth over tables of any size.

Features are cut into bins first, and rows of equal bins and label are kept once with their number. Each
tree draws its bootstrap sample from them by a seeded hash, so a forest doesn't depend on how rows are
partitioned. Nodes with many rows are split by counts that all tasks add up. As soon as a node has few enough
rows, these are brought together and one task grows everything below it; no pass over the table is spent on small nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.session import written

# Rows (of different bins or label) below a node that one task may hold.
ROWS_PER_TASK = 400_000
# Counts of a Poisson distribution that are told apart, and its largest mean; larger means are drawn in parts.
_COUNTS, _MEAN = 256, 64
_BIN_BITS = 6
# Places of a full table of counts, for each row, up to which it is faster than sorting the rows.
CELLS_PER_ROW = 4
# Nodes whose counts a task keeps before it passes them on.
_NODES_HELD = 4096


@dataclass
class Forest:
    """Trees as pairs of arrays. A split holds feature and bin in ``value`` and the place of its left child in
    ``child``, with the right one after it; a leaf holds -1 - label in ``value``."""

    cuts: list[np.ndarray]
    trees: list[tuple[np.ndarray, np.ndarray]]
    importances: np.ndarray
    names: tuple[str, ...] = ()

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """The label that most trees give to each row of bins, the smallest of equally frequent ones."""
        rows = np.arange(len(bins))
        labels = np.stack([-1 - value[_places(value, child, bins)] for value, child in self.trees])
        votes = np.zeros((len(bins), int(labels.max(initial=0)) + 1), np.int32)
        for given in labels:
            votes[rows, given] += 1
        return votes.argmax(axis=1)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [("cuts", i, cuts.tobytes(), b"") for i, cuts in enumerate(self.cuts)]
        rows += [("tree", i, value.tobytes(), child.tobytes()) for i, (value, child) in enumerate(self.trees)]
        rows.append(("importances", 0, self.importances.tobytes(), b""))
        rows += [("name", i, name.encode(), b"") for i, name in enumerate(self.names)]
        spark.createDataFrame(rows, "part string, number int, value binary, child binary").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: (r["part"], r["number"]))
        parts = {part: [r for r in rows if r["part"] == part] for part in ("cuts", "tree", "importances", "name")}
        return cls([np.frombuffer(r["value"]) for r in parts["cuts"]],
                   [(np.frombuffer(r["value"], np.int32), np.frombuffer(r["child"], np.int32)) for r in parts["tree"]],
                   np.frombuffer(parts["importances"][0]["value"]), tuple(r["value"].decode() for r in parts["name"]))


# ---------------------------------------------------------------- rows as bins

@dataclass
class BinnedRows:
    """Rows that are alike to every tree, once each: bins, label, is_test, copies (their number) and id."""

    groups: DataFrame
    cuts: list[np.ndarray]
    classes: int


def cut_points(rows: DataFrame, width: int, max_bins: int) -> list[np.ndarray]:
    """Upper ends of all bins but the last, near-equal in rows, for each of the ``width`` features."""
    shares = [i / (max_bins - 1) for i in range(max_bins - 1)]
    found = rows.agg(*[F.percentile_approx(F.col("features")[i], shares, 1000).alias(f"f{i}") for i in range(width)]).first()
    return [np.unique(np.array(values or [], dtype=np.float64)) for values in found]


def binned(features: pa.Array, cuts: list[np.ndarray]) -> np.ndarray:
    values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
    return np.stack([np.searchsorted(own, values[:, i]) for i, own in enumerate(cuts)], axis=1).astype(np.uint8)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of bins from binary values of ``width`` bytes each."""
    if isinstance(column, pa.ChunkedArray):
        return np.concatenate([_matrix(chunk, width) for chunk in column.chunks] or [np.zeros((0, width), np.uint8)])
    if not len(column):
        return np.zeros((0, width), np.uint8)
    _, ends, data = column.buffers()
    start = np.frombuffer(ends, np.int32)[column.offset]
    return np.frombuffer(data, np.uint8, len(column) * width, start).reshape(-1, width)


def _binary(bins: np.ndarray) -> pa.Array:
    """The reverse of :func:`_matrix`."""
    ends = np.arange(len(bins) + 1, dtype=np.int32) * bins.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(bins), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(bins))])


def _combined(bins: np.ndarray, weight: np.ndarray, *also: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows that are alike in their bins and in ``also``, once each with the sum of their weights."""
    whole = np.ascontiguousarray(np.column_stack([bins, *(a.astype("<i4").view(np.uint8).reshape(-1, 4) for a in also)]))
    _, first, group = np.unique(whole.view(f"V{whole.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return bins[first], np.bincount(group, weight, len(first)).astype(np.int64), *(a[first] for a in also)


def binned_rows(rows: DataFrame, width: int, max_bins: int) -> BinnedRows:
    """``features``, ``label`` and ``is_test`` with each feature in bins of the training rows; stored."""
    cuts = cut_points(rows.where("not is_test"), width, max_bins)

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _binary(binned(batch.column(0), cuts))
            yield pa.RecordBatch.from_arrays([bins, batch.column(1), batch.column(2)], ["bins", "label", "is_test"])

    groups = written(rows.select("features", F.col("label").cast("int"), "is_test")
                     .mapInArrow(to_bins, "bins binary, label int, is_test boolean")
                     .groupBy("bins", "label", "is_test").agg(F.count("*").alias("copies"))
                     .withColumn("id", F.xxhash64("bins", "label")), "binned-rows")
    return BinnedRows(groups, cuts, 1 + (groups.agg(F.max("label")).first()[0] or 0))


# ---------------------------------------------------------------- bootstrap samples

def _poisson_steps() -> np.ndarray:
    """Distribution functions of the means 1.._MEAN, one after the other, each raised by its place."""
    k = np.arange(_COUNTS)
    log_factorial = np.cumsum(np.log(np.maximum(k, 1)))
    steps = [np.minimum(np.cumsum(np.exp(k * math.log(m) - m - log_factorial)), 1.0) for m in range(1, _MEAN + 1)]
    for own in steps:
        own[-1] = 1.0
    return np.concatenate([place + own for place, own in enumerate(steps)])


_STEPS = _poisson_steps()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn(ids: np.ndarray, copies: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a bootstrap sample holds rows that stand for so many copies."""
    total, rows, left, turn = np.zeros(len(ids), np.int64), np.arange(len(ids)), copies.astype(np.int64), 0
    while len(rows):
        mean = np.minimum(left, _MEAN)
        salt = _mixed(np.array([(seed << 40) + (tree << 24) + turn], np.uint64))
        chance = (_mixed(_mixed(ids[rows].view(np.uint64) + salt) ^ salt) >> np.uint64(32)) / 2.0 ** 32
        total[rows] += np.searchsorted(_STEPS, mean - 1 + chance, side="right") - (mean - 1) * _COUNTS
        left = left - mean
        rows, left, turn = rows[left > 0], left[left > 0], turn + 1
    return total


# ---------------------------------------------------------------- splits

def _places(value: np.ndarray, child: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    at, live = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(live):
        split = value[at[live]]
        live, split = live[split >= 0], split[split >= 0]
        right = bins[live, split >> _BIN_BITS] > (split & (1 << _BIN_BITS) - 1)
        at[live] = child[at[live]] + right
    return at


def _cell_order(node: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Places of the rows by node and bin. Numbers of 16 bits are sorted without comparing them."""
    order = np.argsort(bins.astype(np.uint16), kind="stable")
    for shift in range(0, int(node.max(initial=0)).bit_length(), 16):
        order = order[np.argsort((node[order] >> shift).astype(np.uint16), kind="stable")]
    return order


def _cells(node: np.ndarray, bins: np.ndarray, label: np.ndarray, weight: np.ndarray, nodes: int,
           classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The bins that each node has rows in, in order, and their class counts.

    Rows are sorted only when there are so many nodes that most places of a full table of counts would be empty.
    """
    cell = (node << _BIN_BITS) | bins
    if nodes << _BIN_BITS <= CELLS_PER_ROW * len(cell):
        counts = np.bincount(cell * classes + label, weight, (nodes << _BIN_BITS) * classes).reshape(-1, classes)
        filled = np.flatnonzero(counts @ np.ones(classes))
        return filled, counts[filled]
    order = _cell_order(node, bins)
    cell = cell[order]
    new = np.r_[True, cell[1:] != cell[:-1]]
    filled = cell[new]
    counts = np.bincount((np.cumsum(new) - 1) * classes + label[order], weight[order], len(filled) * classes)
    return filled, counts.reshape(-1, classes)


def best_cuts(node: np.ndarray, bins: np.ndarray, label: np.ndarray, weight: np.ndarray, nodes: int,
              classes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the best bin to end the left side with, and its purity: the sum over both sides
    of squared class counts by size. Nodes whose rows share one bin have purity 0."""
    cell, counts = _cells(node, bins, label, weight, nodes, classes)
    left = np.cumsum(counts, axis=0)
    owner = cell >> _BIN_BITS
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    sizes = np.diff(np.r_[starts, len(owner)])
    ends = np.repeat(left[starts + sizes - 1], sizes, axis=0)
    before = np.vstack([np.zeros((1, classes)), left])[np.repeat(starts, sizes)]
    left, right = left - before, ends - left
    each = np.ones(classes)
    rest = right @ each
    purity = np.where(rest > 0, np.einsum("ij,ij->i", left, left) / (left @ each)
                      + np.einsum("ij,ij->i", right, right) / np.maximum(rest, 1), 0.0)
    best = np.maximum.reduceat(purity, starts)
    first = np.flatnonzero(purity == np.repeat(best, sizes))
    found, at = np.unique(owner[first], return_index=True)
    result, cut = np.zeros(nodes), np.zeros(nodes, np.int64)
    result[found], cut[found] = best, cell[first[at]] & (1 << _BIN_BITS) - 1
    return result, cut


def _purity(counts: np.ndarray) -> np.ndarray:
    return (counts ** 2).sum(axis=-1) / np.maximum(counts.sum(axis=-1), 1)


def grow(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, features: np.ndarray, tried: int,
         classes: int, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(value, child, importances) of the tree over these rows, all nodes of one level at a time."""
    values, children, importances = [], [], np.zeros(bins.shape[1])
    # Rows stay in place; ``start`` tells where the bins of those in open nodes begin.
    flat, start = np.ascontiguousarray(bins).ravel(), np.arange(len(bins)) * bins.shape[1]
    node, nodes, placed = np.zeros(len(bins), np.int64), 1, 1
    while nodes:
        counts = np.bincount(node * classes + label, weight, nodes * classes).reshape(nodes, classes)
        own = _purity(counts)
        value, child = -1 - counts.argmax(axis=1), np.zeros(nodes, np.int64)
        mixed = (counts > 0).sum(axis=1) > 1 if depth > 0 else np.zeros(nodes, bool)
        kept = mixed[node]
        start, label, weight, node = start[kept], label[kept], weight[kept], node[kept]
        best, feature, cut = own * (1 + 1e-12), np.full(nodes, -1), np.zeros(nodes, np.int64)
        if len(node):
            chosen = features[np.argsort(rng.random((nodes, len(features))), axis=1)[:, :tried]]
            for column in chosen.T:
                purity, end = best_cuts(node, flat[start + column[node]].astype(np.int64), label, weight, nodes, classes)
                better = purity > best
                best, cut = np.where(better, purity, best), np.where(better, end, cut)
                feature = np.where(better, column, feature)
        split = np.flatnonzero(feature >= 0)
        np.add.at(importances, feature[split], (best - own)[split])
        value[split] = (feature[split] << _BIN_BITS) | cut[split]
        following = np.full(nodes, -1)
        following[split] = 2 * np.arange(len(split))
        child[split] = placed + following[split]
        values.append(value)
        children.append(child)
        kept = following[node] >= 0
        start, label, weight, node = start[kept], label[kept], weight[kept], node[kept]
        node = following[node] + (flat[start + feature[node]] > cut[node])
        nodes, depth = 2 * len(split), depth - 1
        placed += nodes
    return np.concatenate(values).astype(np.int32), np.concatenate(children).astype(np.int32), importances


# ---------------------------------------------------------------- fitting

def _batch(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    return (_matrix(batch.column(0), width), *(batch.column(i).to_numpy() for i in (1, 2, 3)))


def _tried(features: np.ndarray, number: int, *seed: int) -> np.ndarray:
    return np.random.default_rng(seed).permutation(features)[:number]


def fit(rows: BinnedRows, settings, features: list[int] | None = None, rows_per_task: int = ROWS_PER_TASK) -> Forest:
    """A forest over the training rows by all features or those at the given positions."""
    groups, cuts, classes = rows.groups, rows.cuts, rows.classes
    width, seed, n_trees = len(cuts), settings.seed, settings.num_trees
    usable = np.array(range(width) if features is None else features)
    tried = math.ceil(math.sqrt(len(usable)))
    training = groups.where("not is_test").select("bins", "label", "copies", "id")
    # Trees as far as they are known; open nodes are leaves that still have to be grown: node -> (rows, depth).
    tops = [([-1], [0]) for _ in range(n_trees)]
    importances = np.zeros((n_trees, width))
    n_rows = training.count()
    if not n_rows:
        raise ValueError("there are no training rows")
    waiting = {(tree, 0): (n_rows, 0) for tree in range(n_trees)}

    def crowded():
        return {key for key, (rows, depth) in waiting.items() if rows > rows_per_task and depth < settings.max_depth}

    while large := crowded():
        for tree, node, feature, cut, gain, left, right in _splits(training, tops, large, usable, tried, classes, width, seed):
            value, child = tops[tree]
            _, depth = waiting.pop((tree, node))
            value[node], child[node] = (feature << _BIN_BITS) | cut, len(value)
            waiting |= {(tree, len(value)): (left, depth + 1), (tree, len(value) + 1): (right, depth + 1)}
            value += [-1, -1]
            child += [0, 0]
            importances[tree, feature] += gain
            large.discard((tree, node))
        # No tried feature tells the rows of these nodes apart: they stay leaves of their most frequent label.
        for tree, node in large:
            waiting[tree, node] = (0, settings.max_depth)

    arrays = [(np.array(value), np.array(child)) for value, child in tops]
    depths = {key: depth for key, (_, depth) in waiting.items()}
    # Rows that differ in other features only are alike to these trees.
    combined = _combined if len(usable) < width else lambda *columns: columns

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, label, copies, ids = _batch(batch, width)
            for tree, (value, child) in enumerate(arrays):
                weight = drawn(ids, copies, tree, seed)
                rows = np.flatnonzero(weight)
                places = _places(value, child, bins[rows]).astype(np.int32)
                own, weight, places, labels = combined(bins[np.ix_(rows, usable)], weight[rows], places, label[rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), tree, np.int32)), pa.array(places), _binary(own), pa.array(labels),
                     pa.array(weight)], ["tree", "node", "bins", "label", "weight"])

    def grown(key: tuple, rows: pa.Table) -> pa.Table:
        tree, node = (k.as_py() for k in key)
        bins = np.zeros((len(rows), width), np.uint8)
        bins[:, usable] = _matrix(rows.column("bins"), len(usable))
        bins, weight, label = combined(bins, rows.column("weight").to_numpy(), rows.column("label").to_numpy())
        label = label.astype(np.int64)
        value, child, gains = grow(bins, label, weight, usable, tried, classes, settings.max_depth - depths[tree, node],
                                   np.random.default_rng((seed, tree, node)))
        return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()),
                         "value": [value.tobytes()], "child": [child.tobytes()], "gains": [gains.tobytes()]})

    tasks = max(groups.sparkSession.sparkContext.defaultParallelism * 4, len(waiting) // 4)
    found = (training.mapInArrow(spread, "tree int, node int, bins binary, label int, weight long")
             .repartition(tasks, "tree", "node").groupBy("tree", "node")
             .applyInArrow(grown, "tree int, node int, value binary, child binary, gains binary").collect())
    below = {}
    for part in sorted(found, key=lambda r: (r["tree"], r["node"])):
        below.setdefault(part["tree"], []).append(part)
    trees = []
    for tree, (value, child) in enumerate(arrays):
        values, children, placed = [value], [child], len(value)
        for part in below.get(tree, ()):
            importances[tree] += np.frombuffer(part["gains"])
            own, places = np.frombuffer(part["value"], np.int32), np.frombuffer(part["child"], np.int32)
            # The root takes the open node's place, the others follow at the end.
            value[part["node"]], child[part["node"]] = own[0], places[0] + placed - 1
            values.append(own[1:])
            children.append(places[1:] + placed - 1)
            placed += len(own) - 1
        trees.append((np.concatenate(values).astype(np.int32), np.concatenate(children).astype(np.int32)))
    shares = importances / np.maximum(importances.sum(axis=1, keepdims=True), 1e-300)
    return Forest(cuts, trees, shares.sum(axis=0) / max(shares.sum(), 1e-300))


def _splits(training: DataFrame, tops: list, large: set, usable: np.ndarray, tried: int, classes: int, width: int,
            seed: int) -> list:
    """(tree, node, feature, cut, gain, rows left, rows right) of the large nodes that can be split."""
    arrays = [(np.array(value), np.array(child)) for value, child in tops]
    schema = "tree int, node int, feature int, bin int, label int, weight long, n long"
    shape = (1 << _BIN_BITS, classes)

    def cells(held: dict) -> pa.RecordBatch:
        parts = []
        for (tree, node, feature), (weight, n) in held.items():
            at = np.flatnonzero(n)
            place = np.broadcast_to(np.array([tree, node, feature])[:, None], (3, len(at)))
            parts.append(np.vstack([place, at // classes, at % classes, weight[at], n[at]]))
        columns = np.concatenate(parts, axis=1) if parts else np.zeros((7, 0))
        kinds = [pa.int32()] * 5 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)).cast(kind) for c, kind in zip(columns, kinds)],
                                          ["tree", "node", "feature", "bin", "label", "weight", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            bins, label, copies, ids = _batch(batch, width)
            for tree, (value, child) in enumerate(arrays):
                weight = drawn(ids, copies, tree, seed)
                places = np.where(weight > 0, _places(value, child, bins), -1)
                for node in np.unique(places).tolist():
                    if (tree, node) not in large:
                        continue
                    rows = np.flatnonzero(places == node)
                    for feature in _tried(usable, tried, seed, tree, node).tolist():
                        cell = bins[rows, feature].astype(np.int64) * classes + label[rows]
                        both = held.setdefault((tree, node, feature), np.zeros((2, shape[0] * classes)))
                        both[0] += np.bincount(cell, weight[rows], both.shape[1])
                        both[1] += np.bincount(cell, minlength=both.shape[1])
            if len(held) > _NODES_HELD:
                yield cells(held)
                held = {}
        yield cells(held)

    def chosen(key: tuple, rows: pa.Table) -> pa.Table:
        feature, end, label, weight, n = (rows.column(c).to_numpy().astype(np.int64)
                                          for c in ("feature", "bin", "label", "weight", "n"))
        names, slot = np.unique(feature, return_inverse=True)
        purity, cut = best_cuts(slot, end, label, weight, len(names), classes)
        best = int(purity.argmax())
        own = slot == best
        gain = purity[best] - _purity(np.bincount(label[own], weight[own], classes))
        left = int(n[own & (end <= cut[best])].sum())
        result = pa.table({"tree": pa.array([key[0].as_py()], pa.int32()), "node": pa.array([key[1].as_py()], pa.int32()),
                           "feature": pa.array([names[best]], pa.int32()), "cut": pa.array([cut[best]], pa.int32()),
                           "gain": [float(gain)], "lower": [left], "upper": [int(n[own].sum()) - left]})
        return result if gain > 1e-12 * purity[best] else result.slice(0, 0)

    found = (training.mapInArrow(counted, schema).groupBy("tree", "node", "feature", "bin", "label")
             .agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).groupBy("tree", "node")
             .applyInArrow(chosen, "tree int, node int, feature int, cut int, gain double, lower long, upper long"))
    return sorted(tuple(r) for r in found.collect())


def accuracies(rows: BinnedRows, forest: Forest) -> dict[bool, float]:
    """Share of training and of test rows whose label the forest predicts."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = forest.predict(_matrix(batch.column(0), len(forest.cuts))) == batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(3), pa.array(right)], ["is_test", "copies", "correct"])

    found = (rows.groups.select("bins", "label", "is_test", "copies")
             .mapInArrow(scored, "is_test boolean, copies long, correct boolean").groupBy("is_test")
             .agg((F.sum(F.when(F.col("correct"), F.col("copies")).otherwise(0)) / F.sum("copies")).alias("share")))
    return {r["is_test"]: float(r["share"]) for r in found.collect()}
