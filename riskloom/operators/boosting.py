"""Boosted trees for binary log-loss, grown until validation rows gain no more.

The rows are cut into bins once and held in memory by the executors. For every level of a tree each
partition counts its rows by bin; the sums of these counts tell the best cuts. They are taken of
whole multiples of one small step, so they don't depend on how the table is cut.
"""

from __future__ import annotations

import gc
import json
import os
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.sources.tables import KEY, LABEL
from riskloom.storage import stored

# Functions that run in tasks travel with the job: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Learning rate, share of the rows that each tree sees, and the settings of a tree: depth, rows per leaf, feature sampling.
LEARNING_RATE = 0.05
ROW_SHARE = 0.8
TREE_PARAMS = {"maxDepth": 6, "minInstancesPerNode": 100, "featureSubsetStrategy": "0.8"}
SEED = 42
MAX_TREES = 1000
PATIENCE = 50
KEPT = 10  # trees between two times that the margins are stored
BINS, CUT_SAMPLE = 32, 10_000  # the cuts between bins are chosen on about so many rows
ROWS_PER_SMALL_PART, ROWS_PER_PART = 20_000, 200_000
ROWS_AT_ONCE = 1024  # so many rows of flags are turned into numbers at once

NODES = """treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class Tree(NamedTuple):
    """A tree as a heap: the root is node 1, nodes 2i and 2i + 1 are the children of node i."""

    feature: np.ndarray  # -1 for leaves
    cut: np.ndarray  # rows go left up to this bin
    sums: np.ndarray  # of each node's rows: weight, weighted target, number
    gain: np.ndarray  # squared error that the cut removes

    def values(self) -> np.ndarray:
        return np.divide(self.sums[:, 1], self.sums[:, 0], out=np.zeros(len(self.sums)), where=self.sums[:, 0] > 0)


def early_stopping(aucs: list[tuple[int, float]], patience: int = PATIENCE, max_trees: int = MAX_TREES) -> tuple[int, int]:
    """(best iteration, last grown iteration) under the patience rule; earliest best on ties."""
    best_i, best = 0, float("-inf")
    last = 0
    for i, a in sorted(aucs):
        last = i
        if a is not None and a > best:
            best_i, best = i, a
        if i - best_i >= patience or i >= max_trees:
            break
    return best_i, last


def cuts_between(values: np.ndarray, weights: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Up to ``bins - 1`` cuts midway between neighbouring values that leave about equal weights between them."""
    distinct, which = np.unique(values, return_inverse=True)
    middles = (distinct[1:] + distinct[:-1]) / 2
    if len(middles) < bins:
        return middles
    total = np.bincount(which, weights).cumsum()
    nearer, chosen = (total[1:] + total[:-1]) / 2, []
    for target in total[-1] / bins * np.arange(1, bins):
        at = max(int(np.searchsorted(nearer, target, side="right")), chosen[-1] + 1 if chosen else 0)
        if at >= len(middles):
            break
        chosen.append(at)
    return middles[chosen]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten() if isinstance(column, pa.Array) else column.combine_chunks().flatten()).reshape(-1, width)


def _binned(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """The rows with one byte for each feature: the number of cuts below its value."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["values"], len(cuts))
            codes = np.empty(values.shape, np.uint8)
            for i, cut in enumerate(cuts):
                codes[:, i] = np.searchsorted(cut, values[:, i])
            yield pa.RecordBatch.from_arrays([batch["pick"], batch["label"], batch["weight"], pa.array([c.tobytes() for c in codes], pa.binary())],
                                             ["pick", "label", "weight", "codes"])

    return rows.mapInArrow(bin_rows, "pick long, label double, weight double, codes binary")


def _picked(keys: np.ndarray, turn: int, share: float) -> np.ndarray:
    """Which rows a tree sees: a share of them that depends on their keys alone."""
    x = keys + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) / 2.0**64 < share


def _histograms(codes: np.ndarray, rows: np.ndarray, slot: np.ndarray, slots: int, weight: np.ndarray, target: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """[slot, weight or weighted target or number, bins of one feature after the other] of the rows, whose weights and weighted targets are given."""
    found, first = np.zeros((slots, 3, bins.sum())), bins.cumsum() - bins
    order = slot.argsort(kind="stable")
    slot, values, taken = slot[order], np.stack([weight, target, np.ones(len(rows))])[:, order], codes.T[rows[order]]
    wide = np.flatnonzero(bins > 2)
    for i, column in zip(wide, np.ascontiguousarray(taken[:, wide].T)):
        at, size = slot * bins[i] + column, slots * bins[i]
        for k, counted in enumerate((np.bincount(at, values[0], size), np.bincount(at, values[1], size), np.bincount(at, minlength=size))):
            found[:, k, first[i]:first[i] + bins[i]] = counted.reshape(slots, -1)
    # Flags have two bins or one: the sum over the set ones is a product of matrices, and the rest is in the lower bin.
    flags, ends = np.flatnonzero(bins <= 2), slot.searchsorted(np.arange(slots + 1))
    two = bins[flags] == 2
    for s in range(slots):
        for start in range(ends[s], ends[s + 1], ROWS_AT_ONCE):
            part = slice(start, min(start + ROWS_AT_ONCE, ends[s + 1]))
            upper = (values[:, part] @ taken[part].astype(float))[:, flags]
            found[s][:, first[flags]] += values[:, part].sum(axis=1)[:, None] - upper
            found[s][:, first[flags[two]] + 1] += upper[:, two]
    return found


def _padded(found: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """[slot, feature, weight or weighted target or number, bin] with as many bins for each feature."""
    whole = np.zeros((*found.shape[:2], len(bins), BINS))
    whole[:, :, np.arange(BINS) < bins[:, None]] = found
    return whole.transpose(0, 2, 1, 3)


def _gains(sums: np.ndarray, least: float) -> np.ndarray:
    """[node, feature, bin]: how much of the squared error a cut behind the bin removes; 0 if a side has too few rows."""
    left = sums.cumsum(axis=-1)
    whole = left[..., -1:]
    right = whole - left
    fit = [s[:, :, 1] ** 2 / np.maximum(s[:, :, 0], np.finfo(float).tiny) for s in (left, right, whole)]  # without weight there is no target either
    return np.where(np.minimum(left[:, :, 2], right[:, :, 2]) >= max(least, 1), fit[0] + fit[1] - fit[2], 0.0)


def _descend(codes: np.ndarray, tree: Tree, rows: np.ndarray | None = None) -> np.ndarray:
    """The node where each row ends, of all rows or the given ones."""
    rows = np.arange(codes.shape[1]) if rows is None else rows
    at = np.ones(len(rows), int)
    moving = np.arange(len(rows))
    while len(moving := moving[tree.feature[at[moving]] >= 0]):
        node = at[moving]
        at[moving] = 2 * node + (codes[tree.feature[node], rows[moving]] > tree.cut[node])
    return at


def _add_margins(codes: np.ndarray, margin: np.ndarray, trees: list[Tree], first: int, rows: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The margins of all rows or the given ones after each of the trees, which are number ``first`` and following."""
    for i, tree in enumerate(trees, first):
        margin = margin + (LEARNING_RATE if i else 1.0) * tree.values()[_descend(codes, tree, rows)]
        yield margin


def _last(found: Iterator[np.ndarray], otherwise: np.ndarray) -> np.ndarray:
    for otherwise in found:
        pass
    return otherwise


def _codes(column: list[bytes], width: int) -> np.ndarray:
    """[feature, row], with the codes of a row side by side in memory."""
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, width).T


def _parts(binned: DataFrame, width: int) -> RDD:
    """Each partition as arrays: codes by feature, hashed keys, classes as -1 and 1, weights, margins."""

    def arrays(rows: Iterator[tuple]) -> Iterator[tuple]:
        found = list(rows)
        if found:
            keys, label, weight, codes = zip(*found)
            yield _codes(codes, width), np.array(keys, np.int64).astype(np.uint64), 2 * np.array(label) - 1, np.array(weight), np.zeros(len(found))

    return binned.rdd.mapPartitions(arrays)


def _with_margins(parts: RDD, trees: list[Tree]) -> RDD:
    return parts.map(lambda part: (*part[:4], _last(_add_margins(part[0], part[4], trees, 0), part[4])))


def _grow_tree(parts: RDD, earlier: list[Tree], number: int, drawn: np.ndarray, bins: np.ndarray, step: float, depth: int, least: int, share: float, seed: int) -> Tree:
    """Tree ``number`` on top of the parts' margins and the ``earlier`` trees not yet in them; ``drawn`` are the features that each node may use, ``bins`` their numbers of bins."""
    size = 2 << depth
    tree = Tree(np.full(size, -1), np.zeros(size, int), np.zeros((size, 3)), np.zeros(size))
    nodes, known = np.array([1]), None

    def counts(counted: np.ndarray) -> np.ndarray:
        slots = np.full(size, -1)
        slots[counted] = np.arange(len(counted))

        def count(part: tuple) -> np.ndarray:
            # Python workers search all objects for garbage after each task, which takes longer than a short task itself: leave out the imported modules.
            if not gc.get_freeze_count():
                gc.freeze()
            codes, keys, sign, weight, margin = part
            seen = np.flatnonzero(_picked(keys, seed + number, share))
            slot = slots[_descend(codes, tree, seen)]
            # Margins and targets are only worked out for the rows that are counted, in later levels less than half of them.
            seen, slot = seen[slot >= 0], slot[slot >= 0]
            margin = _last(_add_margins(codes, margin[seen], earlier, number - len(earlier), seen), margin[seen])
            # The first tree learns the classes themselves, the others the gradient of the log-loss.
            target = 4 * sign[seen] / (1 + np.exp(2 * sign[seen] * margin)) if number else sign[seen]
            weight, goal = (np.rint(v / step) * step for v in (weight[seen], weight[seen] * target))
            return _histograms(codes, seen, slot, len(counted), weight, goal, bins)

        return _padded(parts.map(count).reduce(np.add), bins)

    for _ in range(depth):
        # Only the smaller child of a node is counted; the other one is the rest.
        if known is None:
            known = counts(nodes)
            tree.sums[1] = known[0, 0].sum(axis=-1)
        else:
            smaller = np.where(tree.sums[nodes[::2], 2] <= tree.sums[nodes[1::2], 2], nodes[::2], nodes[1::2])
            sums, first = counts(smaller), (smaller == nodes[::2])[:, None, None, None]
            known = np.stack([np.where(first, sums, known - sums), np.where(first, known - sums, sums)], axis=1).reshape(-1, *sums.shape[1:])
        gains = np.where(drawn[nodes][:, :, None], _gains(known, least), 0.0).reshape(len(nodes), -1)
        best = gains.argmax(axis=1)
        split = np.flatnonzero(gains[np.arange(len(nodes)), best] > 0)
        if not len(split):
            break
        feature, cut, cutting = best[split] // BINS, best[split] % BINS, nodes[split]
        tree.feature[cutting], tree.cut[cutting], tree.gain[cutting] = feature, cut, gains[split, best[split]]
        tree.sums[2 * cutting] = known[split, feature].cumsum(axis=-1)[np.arange(len(split)), :, cut]
        tree.sums[2 * cutting + 1] = tree.sums[cutting] - tree.sums[2 * cutting]
        known, nodes = known[split], (2 * cutting[:, None] + [0, 1]).ravel()
    return tree


def _checked_margins(binned: DataFrame, trees: list[Tree], start: int, width: int) -> DataFrame:
    """Validation rows with their margins after each tree from ``start`` on."""

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(batch["codes"].to_pylist(), width)
            found = np.stack(list(_add_margins(codes, np.zeros(len(batch)), trees, 0))[start:], axis=1)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.ListArray.from_arrays(ends, found.ravel())], ["label", "margins"])

    return binned.select("label", "codes").mapInArrow(margins, "label double, margins array<double>")


def _classifier(spark: SparkSession, trees: list[Tree], cuts: list[np.ndarray], path: str) -> GBTClassificationModel:
    """The trees as MLlib's classifier, by way of its file format."""
    nodes = []
    for number, tree in enumerate(trees):
        used = [1]
        for node in used:
            used += [2 * node, 2 * node + 1] if tree.feature[node] >= 0 else []
        place, values = {node: i for i, node in enumerate(used)}, tree.values()
        for node in used:
            feature, (weight, total, count) = int(tree.feature[node]), tree.sums[node].tolist()
            inner = feature >= 0
            # Impurities aren't kept: neither scores nor importances need them.
            nodes.append((number, (place[node], float(values[node]), 0.0, [weight, total, 0.0], int(count), float(tree.gain[node]) / weight if inner else -1.0,
                                   place[2 * node] if inner else -1, place[2 * node + 1] if inner else -1,
                                   (feature, [float(cuts[feature][tree.cut[node]])] if inner else [], -1))))

    def described(kind: str, uid: str, **more: int) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid, "paramMap": {},
                           "defaultParamMap": {"impurity": "variance"}, **more})

    whole = described("classification.GBTClassificationModel", f"boosted_{len(trees)}", numFeatures=len(cuts), numTrees=len(trees))
    each = [(i, described("regression.DecisionTreeRegressionModel", f"tree_{i}"), LEARNING_RATE if i else 1.0) for i in range(len(trees))]
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "metadata"))
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "treesMetadata"))
    spark.createDataFrame(nodes, NODES).write.mode("overwrite").parquet(os.path.join(path, "data"))
    return GBTClassificationModel.load(path)


def grow(train: DataFrame, valid: DataFrame, folder: str, patience: int = PATIENCE, max_trees: int = MAX_TREES, params: dict = TREE_PARAMS,
         row_share: float = ROW_SHARE, seed: int = SEED) -> tuple[GBTClassificationModel, int, list[tuple[int, float]]]:
    """Grow trees on ``train`` until ``patience`` in a row bring no AUC gain on ``valid``.

    Both have the label and ``features``, ``train`` also the key and ``weight``. Returns the model up to
    the best tree, its number of trees, and the AUC after each tree. Which rows a tree sees
    depends on their keys, not on how the table is cut. The binned rows and the model are written to ``folder``.
    """
    spark = train.sparkSession
    values = vector_to_array("features").alias("values")
    label = F.col(LABEL).cast("double").alias("label")
    rows = train.select(F.xxhash64(KEY).alias("pick"), label, F.col("weight").cast("double").alias("weight"), values)
    width, n = train.select("features").first()[0].size, train.count()
    share = F.pmod(F.xxhash64("pick", F.lit(seed)), F.lit(n)) < CUT_SAMPLE
    sample = rows.where(share).select("weight", "values").toArrow()
    found, weights = _matrix(sample["values"], width), sample["weight"].to_numpy()
    cuts = [cuts_between(found[:, i], weights) for i in range(width)]
    checked = valid.select(F.lit(0).cast("long").alias("pick"), label, F.lit(None).cast("double").alias("weight"), values)
    path = os.path.join(folder, "binned")
    _binned(rows.unionByName(checked), cuts).write.mode("overwrite").parquet(path)
    binned = spark.read.parquet(path)
    count = max(min(spark.sparkContext.defaultParallelism, 1 + n // ROWS_PER_SMALL_PART), n // ROWS_PER_PART)
    base = _parts(binned.where("weight IS NOT NULL").repartition(count), width).persist(StorageLevel.MEMORY_AND_DISK)
    step = 2.0 ** (np.ceil(np.log2(4 * base.map(lambda part: float(part[3].sum())).sum() + 1)) - 51)
    bins = np.array([len(cut) + 1 for cut in cuts])
    depth, least = params.get("maxDepth", 5), params.get("minInstancesPerNode", 1)
    used = int(np.ceil(float(params.get("featureSubsetStrategy", 1.0)) * width))

    trees: list[Tree] = []
    aucs: list[tuple[int, float]] = []
    parts, kept, best = base, 0, 0
    while True:
        # Growth can't end before the best tree so far has had its turns, so the validation rows are only looked at then.
        start, stop = len(trees), min(best + max(patience, 1), max_trees)
        for i in range(start, stop):
            if i - kept == KEPT:
                before, parts, kept = parts, _with_margins(base, list(trees)).persist(StorageLevel.MEMORY_AND_DISK), i
                if before is not base:
                    before.unpersist()
            drawn = np.random.default_rng([seed, i]).random((2 << depth, width)).argsort(axis=1) < used
            trees.append(_grow_tree(parts, trees[kept:], i, drawn, bins, step, depth, least, row_share, seed))
        margins = stored(_checked_margins(binned.where("weight IS NULL"), trees, start, width), "validation_margins")
        scored = margins.select(F.col("label").alias(LABEL), F.posexplode("margins").alias("turn", metrics.PROB))
        found_aucs = {r["turn"]: r["auc"] for r in metrics.roc_auc(scored, ["turn"]).collect()}
        aucs += [(i + 1, found_aucs.get(i - start)) for i in range(start, stop)]
        best, last = early_stopping(aucs, patience, max_trees)
        if last - best >= patience or last >= max_trees:
            parts.unpersist()
            base.unpersist()
            best = max(best, 1)
            return _classifier(spark, trees[:best], cuts, os.path.join(folder, "grown")), best, aucs[:last]
