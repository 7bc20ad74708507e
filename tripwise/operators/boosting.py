"""Gradient-boosted regression trees for squared loss, fitted on rows that are kept as small codes.

The trees are those of MLlib's ``GBTRegressor``: the same candidate splits, gains and steps, over
numbers followed by one-hot blocks. Here a category stays one code instead of a block of zeros and
ones, and a row takes one byte for each input and eight for what is left to explain. Each task sums
its rows by tree node and code; only these sums, whose size does not depend on the rows, are merged.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.workspace import remove_own_folder, workspace

#: Candidate splits of a number come from at most about this many rows, as in MLlib.
SPLIT_ROWS = 10_000
BINS = 32
#: Rows that are coded as one block; a task has at least one.
BLOCK_ROWS = 10_000
#: Partial sums of more partitions than this are merged by tasks before they reach the driver.
DIRECT_PARTS = 64
#: Gains below this share of a node's squared sum are rounding.
ROUNDING = 1e-13


@dataclass(frozen=True)
class Codes:
    """How inputs become codes: thresholds for numbers, the count of known values for categories."""

    thresholds: tuple[np.ndarray, ...]
    categories: tuple[int, ...]

    @property
    def widths(self) -> list[int]:
        """Codes of each input; a category has one more for values that have no column."""
        return [len(t) + 1 for t in self.thresholds] + [k + 1 for k in self.categories]

    @property
    def type(self) -> np.dtype:
        return np.min_scalar_type(max(self.widths))


@dataclass(frozen=True)
class Split:
    """A test of one input's code: over ``code`` goes right, or equal to it for a category.

    ``column`` and ``threshold`` are the same test on the feature vector.
    """

    input: int
    code: int
    category: bool
    column: int
    threshold: float
    gain: float


Level = list[Split | None]


@dataclass(frozen=True)
class Tree:
    """The splits of each depth, None where a leaf was reached, and the leaves' moments.

    ``moments`` has the number, sum and sum of squares of the rows in each place of the last depth.
    Rows of a leaf that was reached earlier go to the left from there on.
    """

    levels: list[Level]
    moments: np.ndarray

    @property
    def values(self) -> np.ndarray:
        """What the tree predicts at each place of the last depth."""
        out = np.zeros(self.moments.shape[1])
        for places in self.leaves():
            number, total, _ = self.moments[:, places].sum(axis=1)
            out[places] = total / number
        return out

    def leaves(self, depth: int = 0, node: int = 0) -> Iterator[slice]:
        if depth == len(self.levels) or self.levels[depth][node] is None:
            yield self.places(depth, node)
        else:
            yield from self.leaves(depth + 1, 2 * node)
            yield from self.leaves(depth + 1, 2 * node + 1)

    def places(self, depth: int, node: int) -> slice:
        """The places of the last depth that lie under a node."""
        size = 2 ** (len(self.levels) - depth)
        return slice(node * size, (node + 1) * size)


def split_candidates(values: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Thresholds between neighbouring values that part them into about equally full bins."""
    found, counts = np.unique(values, return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < bins:
        return middles
    stride = len(values) / bins
    reached, target, chosen = np.cumsum(counts), stride, []
    for i in range(1, len(found)):
        if abs(reached[i - 1] - target) < abs(reached[i] - target):
            chosen.append(middles[i - 1])
            target += stride
    return np.array(chosen)


def _encode(batches: Iterator[pa.RecordBatch], codes: Codes) -> Iterator[pa.RecordBatch]:
    """Each batch of inputs and label as one row: its codes, input by input, and its labels."""
    for batch in (b for whole in batches for b in pa.Table.from_batches([whole]).to_batches(
            max_chunksize=BLOCK_ROWS)):
        *inputs, label = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if any(np.isnan(c).any() for c in inputs) or not np.isfinite(label).all():
            raise ValueError("model inputs and labels must not be null or NaN")
        numbers = [np.searchsorted(t, c) for t, c in zip(codes.thresholds, inputs)]
        packed = np.stack([*numbers, *inputs[len(numbers):]]).astype(codes.type)
        yield pa.RecordBatch.from_arrays(
            [pa.array([packed.tobytes()], pa.binary()), pa.array([label.tobytes()], pa.binary())],
            ["codes", "labels"])


def _places(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The node that each row reaches after the given levels."""
    node = np.zeros(codes.shape[1], np.uint16)
    for level in levels:
        right = np.zeros(len(node), bool)
        for i, split in enumerate(level):
            if split:
                own = codes[split.input]
                right |= (node == i) & (own == split.code if split.category else own > split.code)
        node = 2 * node + right
    return node


def _sums(blocks: Iterator[tuple], levels: list[Level], widths: list[int],
          moments: int) -> Iterator[np.ndarray]:
    """Number, sum and, with three ``moments``, squares of the targets by node and code."""
    nodes = 2 ** len(levels)
    sums = np.zeros((moments, nodes, sum(widths)))
    # Keys are made in the smallest type that holds them, which takes far less time.
    small = np.min_scalar_type(nodes * max(widths))
    for codes, target in blocks:
        node = _places(codes, levels).astype(small)
        weights = (None, target, target * target)[:moments]
        start = 0
        for code, width in zip(codes, widths):
            key = (node * small.type(width) + code).astype(np.intp)
            for i, weight in enumerate(weights):
                sums[i, :, start:start + width] += np.bincount(
                    key, weight, nodes * width).reshape(nodes, width)
            start += width
    yield sums


def _left_side(sums: np.ndarray, codes: Codes) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The moments left of every candidate split, with its input and code, in feature order.

    A number goes left up to a threshold. A category's column goes left where it is 0.
    """
    sides, candidates, start = [], [], 0
    for i, width in enumerate(codes.widths):
        own = sums[:, :, start:start + width]
        left = np.cumsum(own, axis=2) if i < len(codes.thresholds) else (
            own.sum(axis=2, keepdims=True) - own)
        sides.append(left[:, :, :-1])
        candidates += [(i, code) for code in range(width - 1)]
        start += width
    return np.concatenate(sides, axis=2), candidates


def _grow(state: RDD, codes: Codes, depth: int) -> Tree:
    """One tree for the targets in ``state``, level by level, each in one pass over the rows."""
    levels, widths, numbers = [], codes.widths, len(codes.thresholds)
    merging = 1 if state.getNumPartitions() <= DIRECT_PARTS else 2
    for d in range(depth):
        known, moments = list(levels), 3 if d == depth - 1 else 2
        sums = state.mapPartitions(lambda blocks: _sums(blocks, known, widths, moments)).treeReduce(
            np.add, merging)
        whole = sums[:, :, :widths[0]].sum(axis=2)
        left, candidates = _left_side(sums, codes)
        below = np.zeros((moments, 2 ** (d + 1)))
        below[:, ::2] = whole
        level: Level = [None] * 2 ** d
        for node in np.flatnonzero(whole[0]) if candidates else ():
            n, total = whole[:2, node]
            nl, sl = left[:2, node]
            nr, sr = n - nl, total - sl
            apart = sl / np.maximum(nl, 1) - sr / np.maximum(nr, 1)
            gains = nl * nr * apart ** 2 / n ** 2
            best = int(np.argmax(gains))
            if gains[best] <= ROUNDING * (total / n) ** 2:
                continue
            i, code = candidates[best]
            column = i if i < numbers else numbers + sum(codes.categories[:i - numbers]) + code
            level[node] = Split(i, code, i >= numbers, column, float(
                codes.thresholds[i][code]) if i < numbers else 0.5, float(gains[best]))
            below[:, 2 * node] = left[:, node, best]
            below[:, 2 * node + 1] = whole[:, node] - left[:, node, best]
        levels.append(level)
    return Tree(levels, below)


def _nodes(tree: Tree, number: int) -> list[tuple]:
    """The tree's nodes as MLlib stores them: numbered from the top, the left side first."""
    rows = []

    def add(depth: int, node: int) -> int:
        own, split = len(rows), tree.levels[depth][node] if depth < len(tree.levels) else None
        n, total, squares = map(float, tree.moments[:, tree.places(depth, node)].sum(axis=1))
        rows.append(None)
        sides, gain, test = (-1, -1), -1.0, (-1, [], -1)
        if split:
            sides = add(depth + 1, 2 * node), add(depth + 1, 2 * node + 1)
            gain, test = split.gain, (split.column, [split.threshold], -1)
        spread = max(squares / n - (total / n) ** 2, 0.0)
        rows[own] = (number, (own, total / n, spread, [n, total, squares], int(n), gain, *sides,
                              test))
        return own

    add(0, 0)
    return rows


NODES = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats "
         "array<double>, rawCount bigint, gain double, leftChild int, rightChild int, split struct<"
         "featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>")


def as_mllib_model(spark: SparkSession, trees: list[Tree], weights: list[float], features: int,
                   params: dict) -> GBTRegressionModel:
    """The trees as a regular MLlib model, by way of the format in which MLlib stores models."""
    path = f"{workspace(spark)}/fitted-trees/{uuid.uuid4().hex}"

    def about(kind: str, **more) -> str:
        return json.dumps({
            "class": f"org.apache.spark.ml.regression.{kind}", "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version, "uid": f"{kind}_{uuid.uuid4().hex[:12]}",
            "defaultParamMap": {}, **more})

    def write(rows: list[tuple], schema: str, name: str) -> None:
        table = spark.createDataFrame(rows, schema).coalesce(1).write
        table.text(f"{path}/{name}") if name == "metadata" else table.parquet(f"{path}/{name}")

    try:
        write([(about("GBTRegressionModel", paramMap=params, numFeatures=features,
                      numTrees=len(trees)),)], "value string", "metadata")
        single = {k: v for k, v in params.items() if k not in ("maxIter", "stepSize", "lossType")}
        write([(i, about("DecisionTreeRegressionModel", paramMap=single, numFeatures=features), w)
               for i, w in enumerate(weights)], "_1 int, _2 string, _3 double", "treesMetadata")
        write([row for i, tree in enumerate(trees) for row in _nodes(tree, i)], NODES, "data")
        return GBTRegressionModel.load(path)
    finally:
        remove_own_folder(spark, path)


def _explain(block: tuple, tree: Tree, scale: float, weight: float) -> tuple:
    """A block whose targets are twice what is left of them after the tree's part."""
    codes, target = block
    return codes, scale * target - 2 * weight * tree.values[_places(codes, tree.levels)]


def fit_trees(rows: DataFrame, encoders: PipelineModel, numeric: list[str], categories: list[str],
              label: str, partitions: int, rounds: int, depth: int, step: float, seed: int,
              prediction: str = "prediction") -> GBTRegressionModel:
    """Boosted trees over the features that ``encoders`` (indexer first) make of ``rows``.

    The first tree learns the label, each later one twice the error so far and counts ``step``.
    """
    spark, indexer = rows.sparkSession, encoders.stages[0]
    count = rows.count()
    if not count:
        raise ValueError("there are no rows to learn from")
    numbers = [F.col(c).cast("double").alias(c) for c in numeric]
    sample = rows if count <= SPLIT_ROWS else rows.sample(SPLIT_ROWS / count, seed)
    found = sample.select(*numbers).toPandas()
    codes = Codes(tuple(split_candidates(found[c].dropna().to_numpy()) for c in numeric),
                  tuple(len(values) for values in indexer.labelsArray))
    coded = indexer.transform(rows).select(
        *numbers, *[F.col(c) for c in indexer.getOutputCols()], F.col(label).cast("double"))
    blocks = coded.mapInArrow(lambda batches: _encode(batches, codes),
                              "codes binary, labels binary").repartition(
        min(partitions, -(-count // BLOCK_ROWS)))
    inputs, kind = len(codes.widths), codes.type
    state = blocks.rdd.map(lambda r: (np.frombuffer(r[0], kind).reshape(inputs, -1),
                                      np.frombuffer(r[1]))).persist(StorageLevel.MEMORY_AND_DISK)
    trees, weights, before = [], [], None
    try:
        for i in range(rounds):
            tree = _grow(state, codes, depth)
            if before is not None:
                before.unpersist()
            trees.append(tree)
            weights.append(step if i else 1.0)
            before, scale, weight = state, 1.0 if i else 2.0, weights[-1]
            state = before.map(lambda block, tree=tree, scale=scale, weight=weight: _explain(
                block, tree, scale, weight)).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        state.unpersist()
        if before is not None:
            before.unpersist()
    return as_mllib_model(
        spark, trees, weights, len(numeric) + sum(codes.categories),
        {"featuresCol": "features", "labelCol": label, "predictionCol": prediction,
         "maxIter": rounds, "maxDepth": depth, "stepSize": step, "lossType": "squared",
         "seed": seed, "impurity": "variance"})
