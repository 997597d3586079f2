"""Random forests of regression trees, grown on all executors.

Values become small codes: the place among a numeric feature's thresholds, or the index of a category.
A tree needs only weights and label sums by code to choose a split, so:

1. Training rows are packed into blocks. Every tree draws its bootstrap sample block by block from a
   seed, so each pass over the blocks sees the same samples.
2. Nodes of more than ``REGION_ROWS`` rows are split one level per pass, for all trees at once: tasks
   count their blocks, the counts are added up by node, and the best split of each comes back.
3. What remains are regions: nodes whose rows fit a task. Their rows are shuffled together, and each
   region's subtree is grown to its end on its own.

Rows are scored the same way: dealt to the regions that they fall into, one per tree, scored there,
and averaged. No task holds the whole table or the whole forest, and only splits above the regions
reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.config import stored_step

# Most rows of a bootstrap sample whose subtree one task grows.
REGION_ROWS = 2**20
# Rows of all samples together for each task, so that cores finish growing at about the same time.
ROWS_A_TASK = 2**19
# Nodes and rows counted at once inside a task, so that they stay in the processor's cache.
NODES_AT_ONCE = 256
ROWS_AT_ONCE = 4096
CODES = "forest_codes"


class Splits:
    """All splits a node can try, numbered: one per threshold or category of each feature.

    The first ``n_ordered`` features are split into codes up to a value and the rest, the others into one
    category and the rest.
    """

    def __init__(self, sizes: list[int], n_ordered: int):
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.n_ordered = n_ordered
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.cut = np.arange(self.starts[-1]) - self.starts[self.feature]
        # One code more than the categories seen in training stands for all others.
        self.code_type = np.min_scalar_type(max(sizes))
        self.split_type = np.min_scalar_type(-sum(sizes))

    def counts(self, codes, node, n_nodes: int, weight, total) -> np.ndarray:
        """Weights and label sums of every node by feature and code."""
        n_splits = self.starts[-1]
        found = np.zeros((2, n_nodes * n_splits))
        offsets = self.starts[:-1].astype(np.min_scalar_type(n_splits))
        for first in range(0, len(node), ROWS_AT_ONCE):
            rows = slice(first, first + ROWS_AT_ONCE)
            place = np.repeat(node[rows] * n_splits, len(codes))
            place += (codes[:, rows].T + offsets).ravel()
            for counted, values in zip(found, (weight, total)):
                counted += np.bincount(place, np.repeat(values[rows], len(codes)), len(counted))
        return found.reshape(2, n_nodes, n_splits)

    def best(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The split of each node that lessens its squared error most, or -1, and the weight on its left."""
        weight, total = counts
        all_weight, all_total = (x[:, : self.starts[1]].sum(axis=1, keepdims=True) for x in counts)
        for start, end in zip(self.starts[: self.n_ordered], self.starts[1:]):
            if end - start > 2:
                np.cumsum(counts[:, :, start:end], axis=2, out=counts[:, :, start:end])
        # Nothing is above the last code.
        counts[:, :, self.starts[1 : self.n_ordered + 1] - 1] = 0
        rest = all_weight - weight
        with np.errstate(divide="ignore", invalid="ignore"):
            score = total * total / weight + (all_total - total) ** 2 / rest
        np.copyto(score, -np.inf, where=(weight == 0) | (rest == 0))
        chosen = score.argmax(axis=1)
        at = np.arange(len(chosen)), chosen
        unsplit = (all_total**2 / all_weight)[:, 0]
        return np.where(score[at] > unsplit * (1 + 1e-12), chosen, -1), weight[at]

    def parting(self, one, other) -> np.ndarray:
        """The first split of each node of two rows that parts them, or -1 if their codes are the same."""
        differs = one != other
        feature = differs.argmax(axis=1)
        code = np.minimum(one, other)[np.arange(len(one)), feature]
        return np.where(differs.any(axis=1), self.starts[feature] + code, -1)

    def goes_left(self, codes, split, row) -> np.ndarray:
        """Whether each ``row`` of the codes is on the left of its split."""
        feature, cut = self.feature[split], self.cut[split]
        code = codes[feature, row]
        return np.where(feature < self.n_ordered, code <= cut, code == cut)

    def walk(self, codes, node, split, child) -> np.ndarray:
        """The last node that each row reaches from its ``node``; right children follow left ones."""
        moving = np.flatnonzero(split[node] >= 0)
        while len(moving):
            here = node[moving]
            node[moving] = child[here] + ~self.goes_left(codes, split[here], moving)
            moving = moving[split[node[moving]] >= 0]
        return node

    def grow(self, codes, weight, label, max_depth: int) -> tuple[np.ndarray, np.ndarray]:
        """A whole subtree, level by level: the split of every node, -1 for leaves, and the leaves' means."""
        # The rows of open nodes, sorted by node. The codes of a row are neighbours in memory and move
        # with it, because gathering them from all over the table takes longer than counting them.
        by_row, node, n_nodes = np.ascontiguousarray(codes.T), np.zeros(len(label), np.int64), 1
        total = weight * label
        splits, means = [], []
        while n_nodes:
            mean = np.bincount(node, total, n_nodes) / np.bincount(node, weight, n_nodes)
            first = np.searchsorted(node, np.arange(n_nodes))
            varied = np.maximum.reduceat(label, first) > np.minimum.reduceat(label, first)
            tried = np.flatnonzero(varied & (len(splits) < max_depth))
            split = np.full(n_nodes, -1)
            rank = np.full(n_nodes, -1)
            rank[tried] = np.arange(len(tried))
            held = np.flatnonzero(rank[node] >= 0)
            by_row, weight, total, label, node = (x.take(held, axis=0) for x in (by_row, weight, total, label, node))
            split[tried] = self._best_of_sorted(by_row, rank[node], len(tried), weight, total)
            splits.append(split)
            means.append(mean[split < 0])

            held = np.flatnonzero(split[node] >= 0)
            node = node[held]
            inner = split >= 0
            node = 2 * (np.cumsum(inner) - 1)[node] + ~self.goes_left(by_row.T, split[node], held)
            n_nodes = 2 * int(inner.sum())
            # Small types sort in linear time.
            order = np.argsort(node.astype(np.min_scalar_type(n_nodes)), kind="stable")
            held, node = held[order], node[order]
            by_row, weight, total, label = (x.take(held, axis=0) for x in (by_row, weight, total, label))
        return np.concatenate(splits), np.concatenate(means)

    def _best_of_sorted(self, by_row, node, n_nodes: int, weight, total) -> np.ndarray:
        first = np.searchsorted(node, np.arange(n_nodes + 1))
        # Many nodes near the leaves have two rows, which need no counts.
        is_pair = np.diff(first) == 2
        pairs = first[:-1][is_pair]
        found = np.empty(n_nodes, np.int64)
        found[is_pair] = self.parting(by_row[pairs], by_row[pairs + 1])
        if len(pairs):
            more = np.flatnonzero(~is_pair[node])
            by_row, node, weight, total = (x.take(more, axis=0) for x in (by_row, node, weight, total))
            node = (np.cumsum(~is_pair) - 1)[node]
        n_counted = n_nodes - len(pairs)
        best = [np.empty(0, np.int64)]
        for start in range(0, n_counted, NODES_AT_ONCE):
            end = min(start + NODES_AT_ONCE, n_counted)
            rows = slice(*np.searchsorted(node, [start, end]))
            counts = self.counts(by_row[rows].T, node[rows] - start, end - start, weight[rows], total[rows])
            best.append(self.best(counts)[0])
        found[~is_pair] = np.concatenate(best)
        return found


class TopNodes:
    """The nodes above and at the regions of all trees; the first ones are the roots."""

    def __init__(self, n_trees: int, rows: float):
        self.n_trees = n_trees
        self.split, self.child, self.depth, self.rows = [-1] * n_trees, [0] * n_trees, [0] * n_trees, [rows] * n_trees

    def add(self, node: int, split: int, left: float) -> None:
        self.split[node], self.child[node] = split, len(self.split)
        for rows in (left, self.rows[node] - left):
            self.split.append(-1)
            self.child.append(0)
            self.depth.append(self.depth[node] + 1)
            self.rows.append(rows)

    def regions(self, splits: Splits, codes, tree: int) -> np.ndarray:
        start = np.full(codes.shape[1], tree)
        return splits.walk(codes, start, np.array(self.split), np.array(self.child))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _codes_of(batches, code_type) -> tuple[np.ndarray, list]:
    """Codes by feature of all rows of a task, and its batches."""
    batches = [b for b in batches if b.num_rows]
    parts = [b.column(0).flatten().to_numpy().reshape(b.num_rows, -1).astype(code_type).T for b in batches]
    return (np.concatenate(parts, axis=1) if parts else None), batches


def _pack_blocks(splits: Splits):
    def pack(batches):
        codes, batches = _codes_of(batches, splits.code_type)
        if codes is not None:
            label = np.concatenate([b.column(1).to_numpy() for b in batches])
            block = TaskContext.get().partitionId()
            yield _batch(block=[block], codes=[codes.tobytes()], label=[label.tobytes()])

    return pack


def _samples(batches, splits: Splits, top: TopNodes, seed: int):
    """(block, tree, codes, weight, label, region) of every tree's sample of every block."""
    for batch in batches:
        for row in batch.to_pylist():
            label = np.frombuffer(row["label"])
            codes = np.frombuffer(row["codes"], splits.code_type).reshape(-1, len(label))
            for tree in range(top.n_trees):
                drawn = np.random.default_rng([seed, row["block"], tree]).integers(0, len(label), len(label))
                weight = np.bincount(drawn, minlength=len(label))
                rows = np.flatnonzero(weight)
                held = codes[:, rows]
                yield row["block"], held, weight[rows], label[rows], top.regions(splits, held, tree)


def _count_nodes(splits: Splits, top: TopNodes, seed: int, wanted: list[int]):
    def count(batches):
        is_wanted = np.isin(np.arange(len(top.split)), wanted)
        for _, codes, weight, label, region in _samples(batches, splits, top, seed):
            rows = is_wanted[region]
            nodes, place = np.unique(region[rows], return_inverse=True)
            if len(nodes):
                weight = weight[rows]
                counts = splits.counts(codes[:, rows], place, len(nodes), weight, weight * label[rows])
                yield _batch(node=nodes, counts=[counts[:, i].tobytes() for i in range(len(nodes))])

    return count


def _choose_split(splits: Splits):
    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that sums are the same on every run.
        counts = sum(np.frombuffer(x).reshape(2, 1, -1) for x in sorted(parts["counts"]))
        split, left = splits.best(counts)
        return pd.DataFrame({"node": parts["node"][:1], "split": split, "left_rows": left})

    return choose


def _by_region(region: np.ndarray):
    """(region, its rows) for every region."""
    order = np.argsort(region, kind="stable")
    found, first = np.unique(region[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:]))


def _deal_samples(splits: Splits, top: TopNodes, seed: int):
    def deal(batches):
        for block, codes, weight, label, region in _samples(batches, splits, top, seed):
            for node, rows in _by_region(region):
                yield _batch(
                    node=[node],
                    block=[block],
                    codes=[codes[:, rows].tobytes()],
                    weight=[weight[rows].astype(np.uint8).tobytes()],
                    label=[label[rows].tobytes()],
                )

    return deal


def _grow_region(splits: Splits, top: TopNodes, max_depth: int, unit: float):
    def grow(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("block")
        label = np.frombuffer(b"".join(parts["label"]))
        weight = np.frombuffer(b"".join(parts["weight"]), np.uint8).astype(float)
        n_features = len(splits.starts) - 1
        codes = [np.frombuffer(x, splits.code_type).reshape(n_features, -1) for x in parts["codes"]]
        node = int(parts["node"].iloc[0])
        split, mean = splits.grow(np.concatenate(codes, axis=1), weight, label, max_depth - top.depth[node])
        # Multiples of one power of two add up to the same sum in any order.
        mean = np.round(mean / unit) * unit
        return pd.DataFrame({"node": [node], "split": [split.astype(splits.split_type).tobytes()], "mean": [mean.tobytes()]})

    return grow


def _deal_rows(splits: Splits, top: TopNodes):
    """Rows to score by region, and once more under a number of their block's own, to name them at the end."""

    def deal(batches):
        # Every batch is a block, so that the scores of a block by all trees fit a task.
        for block, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            codes, _ = _codes_of([batch], splits.code_type)
            if codes is None:
                continue
            yield _batch(node=[-1 - block], block=[block], place=[b""], codes=[codes.tobytes()])
            for tree in range(top.n_trees):
                for node, rows in _by_region(top.regions(splits, codes, tree)):
                    place = rows.astype(np.int32).tobytes()
                    yield _batch(node=[node], block=[block], place=[place], codes=[codes[:, rows].tobytes()])

    return deal


def _score_region(splits: Splits):
    def score(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or trees.empty:
            return rows[["block", "place", "codes"]].assign(mean=b"")
        split = np.frombuffer(trees["split"].iloc[0], splits.split_type)
        inner = split >= 0
        child = 2 * np.cumsum(inner) - 1
        mean = np.zeros(len(split))
        mean[~inner] = np.frombuffer(trees["mean"].iloc[0])
        scored = []
        for codes in rows["codes"]:
            codes = np.frombuffer(codes, splits.code_type).reshape(len(splits.starts) - 1, -1)
            scored.append(mean[splits.walk(codes, np.zeros(codes.shape[1], np.int64), split, child)].tobytes())
        return rows[["block", "place"]].assign(codes=b"", mean=scored)

    return score


def _average(splits: Splits, n_trees: int):
    def average(parts: pd.DataFrame) -> pd.DataFrame:
        named = parts["codes"].str.len() > 0
        codes = np.frombuffer(parts["codes"][named].iloc[0], splits.code_type).reshape(len(splits.starts) - 1, -1)
        total = np.zeros(codes.shape[1])
        for place, mean in zip(parts["place"][~named], parts["mean"][~named]):
            total[np.frombuffer(place, np.int32)] += np.frombuffer(mean)
        return pd.DataFrame({CODES: list(codes.T.astype(np.int32)), "mean": total / n_trees})

    return average


class ForestRegressor(Estimator):
    """Bootstrapped regression trees that try every feature at each split.

    ``numericCols`` hold numbers, ``categoricalCols`` indices of categories. Samples are drawn partition by
    partition: the same rows dealt alike give the same trees.
    """

    numericCols = Param(Params._dummy(), "numericCols", "numeric features", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "category indices", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "what to predict", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits above a leaf", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most intervals of a numeric feature", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the samples", TypeConverters.toInt)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], labelCol="label")
        self._set(**params)

    def _thresholds(self, rows: DataFrame) -> list[list[float]]:
        """Where each numeric feature can be split: between its values if they are few, else at quantiles."""
        names, bins = self.getOrDefault("numericCols"), self.getOrDefault("maxBins")
        if not names:
            return []
        pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in names])
        values = rows.select(F.inline(pairs)).distinct()
        counted = {r["name"]: r["count"] for r in values.groupBy("name").count().collect()}
        few = [c for c in names if counted[c] <= bins]
        found = {c: [] for c in few}
        for r in values.where(F.col("name").isin(few)).orderBy("value").collect():
            found[r["name"]].append(r["value"])
        thresholds = {c: [(a + b) / 2 for a, b in zip(v, v[1:])] for c, v in found.items()}
        many = [c for c in names if c not in found]
        if many:
            # One sketch per partition: merging sketches would depend on the order in which they arrive.
            points = [(i + 0.5) / (8 * bins) for i in range(8 * bins)]
            sketches = rows.groupBy(F.spark_partition_id()).agg(
                F.count(F.lit(1)).alias("n"), *[F.percentile_approx(c, points, 10_000).alias(c) for c in many]
            )
            found = sketches.collect()
            weight = np.repeat([float(r["n"]) for r in found], len(points))
            for c in many:
                value = np.concatenate([r[c] for r in found])
                order = np.lexsort([weight, value])
                below = np.cumsum(weight[order])
                at = np.searchsorted(below, below[-1] * np.arange(1, bins) / bins)
                thresholds[c] = np.unique(value[order][at]).tolist()
        return [thresholds[c] for c in names]

    def _fit(self, dataset: DataFrame) -> ForestModel:
        names, label = self.getOrDefault("categoricalCols"), F.col(self.getOrDefault("labelCol"))
        n_trees, max_depth, seed = (self.getOrDefault(p) for p in ("numTrees", "maxDepth", "seed"))
        found = dataset.agg(
            F.count(F.lit(1)), F.min(label), F.max(label), *[F.max(c).cast("int") for c in names]
        ).first()
        n_rows, low, high, *last = found
        shape = {
            "numeric": self.getOrDefault("numericCols"),
            "thresholds": self._thresholds(dataset),
            "categorical": names,
            "categories": [n + 1 for n in last],
            "low": low,
            "high": high,
        }
        splits = _splits(shape)
        blocks = dataset.select(_codes(shape), label.cast("double").alias("label")).mapInArrow(
            _pack_blocks(splits), "block long, codes binary, label binary"
        )
        blocks = blocks.persist()
        top = TopNodes(n_trees, n_rows)
        wanted = list(range(n_trees)) if n_rows > REGION_ROWS else []
        while wanted:
            counts = blocks.mapInArrow(_count_nodes(splits, top, seed, wanted), "node long, counts binary")
            best = counts.groupBy("node").applyInPandas(_choose_split(splits), "node long, split int, left_rows double")
            before = len(top.split)
            for r in sorted(best.where("split >= 0").collect()):
                top.add(*r)
            wanted = [
                i for i in range(before, len(top.split)) if top.rows[i] > REGION_ROWS and top.depth[i] < max_depth
            ]
        samples = blocks.mapInArrow(
            _deal_samples(splits, top, seed), "node long, block long, codes binary, weight binary, label binary"
        )
        # So that sums of as many leaves are exact.
        unit = 2.0 ** (math.frexp(max(abs(low), abs(high)) * n_trees)[1] - 52)
        trees = _dealt_by_node(samples, top).groupBy("node").applyInPandas(
            _grow_region(splits, top, max_depth, unit), "node long, split binary, mean binary"
        )
        trees = stored_step(trees)
        blocks.unpersist()
        return ForestModel(shape | {"n_trees": n_trees, "top": vars(top)}, trees)


def _splits(shape: dict) -> Splits:
    sizes = [len(t) + 1 for t in shape["thresholds"]] + [n + 1 for n in shape["categories"]]
    return Splits(sizes, len(shape["thresholds"]))


def _code(value: Column, thresholds: list[float], below: int = 0) -> Column:
    """``below`` plus the number of sorted thresholds that are less than the value, found by halving."""
    if not thresholds:
        return F.lit(below)
    middle = len(thresholds) // 2
    above = _code(value, thresholds[middle + 1 :], below + middle + 1)
    return F.when(value > thresholds[middle], above).otherwise(_code(value, thresholds[:middle], below))


def _codes(shape: dict) -> Column:
    """The codes of a row: thresholds below each number, then the categories; all unseen ones are alike."""
    numbers = [_code(F.col(c), thresholds) for c, thresholds in zip(shape["numeric"], shape["thresholds"])]
    categories = [
        F.least(F.col(c).cast("int"), F.lit(n)) for c, n in zip(shape["categorical"], shape["categories"])
    ]
    return F.array(*numbers, *categories).alias(CODES)


def _dealt_by_node(parts: DataFrame, top: TopNodes) -> DataFrame:
    """Few regions to a task, and all cores busy."""
    tasks = int(top.rows[0]) * top.n_trees // ROWS_A_TASK
    return parts.repartition(max(parts.sparkSession.sparkContext.defaultParallelism, tasks), "node")


class ForestModel(Model, MLWritable, MLReadable):
    """A grown forest: ``shape`` describes the features and the top of the trees, ``trees`` holds a row per region."""

    def __init__(self, shape: dict, trees: DataFrame):
        super().__init__()
        self.shape, self.trees = shape, trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean of all trees. Rows with the same codes are scored once."""
        splits, n_trees = _splits(self.shape), self.shape["n_trees"]
        top = TopNodes(0, 0)
        vars(top).update(self.shape["top"])
        coded = dataset.withColumn(CODES, _codes(self.shape))
        # Sorted, so that a task that runs again gives the same blocks.
        asked = coded.select(CODES).distinct().sortWithinPartitions(CODES)
        dealt = asked.mapInArrow(_deal_rows(splits, top), "node long, block long, place binary, codes binary")
        scored = (
            _dealt_by_node(dealt, top)
            .groupBy("node")
            .cogroup(_dealt_by_node(self.trees, top).groupBy("node"))
            .applyInPandas(_score_region(splits), "block long, place binary, codes binary, mean binary")
        )
        means = scored.groupBy("block").applyInPandas(_average(splits, n_trees), f"{CODES} array<int>, mean double")
        within = F.greatest(F.lit(self.shape["low"]), F.least(F.lit(self.shape["high"]), F.col("mean")))
        return coded.join(means, CODES, "left").select(*dataset.columns, within.alias("prediction"))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"shape": self.model.shape})
        self.model.trees.write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ForestModel(metadata["shape"], self.sparkSession.read.parquet(f"{path}/trees"))
        model._resetUid(metadata["uid"])
        return model
