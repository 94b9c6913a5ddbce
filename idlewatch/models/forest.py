"""The isolation forest (Liu, Ting and Zhou, 2008): random splits isolate anomalies early."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log1p

from idlewatch import limits
from idlewatch.functions.lots import lot
from idlewatch.models import vectors
from idlewatch.models.training_set import TrainingSet
from idlewatch.operators.ranking import top_k
from idlewatch.sensors import FRAME_KEY
from idlewatch.sources.tables import SCHEMAS

DEFAULT_NUM_TREES = 100
SAMPLES_PER_TREE = 256
MAX_DEPTH = 8
# The whole forest is serialized to every task, so its size is checked on load.
MAX_TREES = 2000

_ROWS_PER_CHUNK = 16_384
_NODE = pa.struct(
    {
        "sensor": pa.string(),
        "threshold": pa.float64(),
        "left_pos": pa.int32(),
        "right_pos": pa.int32(),
        "sample_count": pa.int32(),
    }
)


class Node(NamedTuple):
    """A tree node. Sensor values <= ``threshold`` go to ``left_pos``. A leaf has no sensor."""

    sensor: str | None
    threshold: float | None
    left_pos: int | None
    right_pos: int | None
    sample_count: int


def average_path_length(size: int) -> float:
    """Return the expected number of further splits needed to isolate one of ``size`` frames."""
    if size <= 2:
        return size - 1.0
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


@dataclass(frozen=True)
class Forest:
    """An isolation forest model. Each tree is a list of nodes with the root first."""

    features: Sequence[str]
    trees: Sequence[Sequence[Node]]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        trees: int = DEFAULT_NUM_TREES,
        tree_rows: int = SAMPLES_PER_TREE,
        seed: int = limits.SEED,
    ) -> "Forest":
        """Fit the trees in parallel, each on its own uniform sample of the training set.

        Each row is a candidate for each tree with a small probability. One hash per row determines
        how many trees it skips first, which filters out most rows early. For a given seed, sampling
        depends only on the frame keys.
        """
        if not (0 < trees <= MAX_TREES and tree_rows > 0):
            raise ValueError(
                f"a forest needs 1 to {MAX_TREES} trees of at least one row"
            )
        features = training.features
        fraction = min((2 * tree_rows + 64) / training.size, 1 - 1e-15)
        skipped = floor(
            log1p(-lot("first tree", seed, *FRAME_KEY)) / math.log1p(-fraction)
        )
        is_sampled = lot("later trees", seed, "tree_id", *FRAME_KEY) < fraction
        sort_key = lot("tree sample", seed, "tree_id", *FRAME_KEY)
        candidates = (
            training.vectors.withColumn("skipped", skipped)
            .where(col("skipped") < trees)
            .withColumn("tree_id", expr(f"explode(sequence(skipped, {trees - 1}L))"))
            .where(expr("tree_id = skipped") | is_sampled)
        )

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["tree_id"][0].as_py()
            matrix = vectors.to_matrix(sample.sort_by("place")["vector"])
            nodes = _build_subtree(
                matrix, features, np.random.default_rng([seed, tree_id])
            )
            return pa.table(
                {"tree_id": [tree_id], "nodes": pa.array([nodes], pa.list_(_NODE))}
            )

        samples = top_k(candidates, ["tree_id"], [sort_key], tree_rows)
        trees_df = samples.groupBy("tree_id").applyInArrow(
            fit_tree, SCHEMAS["forest_trees"]
        )
        return cls.from_table(trees_df, features)

    @classmethod
    def from_table(cls, trees_df: DataFrame, features: Sequence[str]) -> "Forest":
        """Load the model from a table with one row per tree."""
        rows = trees_df.orderBy("tree_id").limit(MAX_TREES + 1).collect()
        if len(rows) > MAX_TREES:
            raise ValueError(f"a forest may have at most {MAX_TREES} trees")
        return cls.from_parameters(list(features), [row.nodes for row in rows])

    @classmethod
    def from_parameters(cls, features: Sequence[str], trees: Sequence) -> "Forest":
        """Rebuild the model from its saved fields. Raise ``ValueError`` for a malformed tree."""
        for tree_id, tree in enumerate(trees):
            if error := _find_tree_error(tree or [], features):
                raise ValueError(f"tree {tree_id} {error}")
        return cls(features, [[Node(*node) for node in tree] for tree in trees])

    def summary(self) -> dict:
        """Return the model settings to record with a training run."""
        return {"trees": len(self.trees), "tree_rows": self.trees[0][0].sample_count}

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``mean_path_length`` and a ``score`` from 0 to 1; higher is more anomalous."""
        expected_length = average_path_length(self.trees[0][0].sample_count)
        normalized = (
            col("mean_path_length") / expected_length if expected_length else lit(1.0)
        )
        lengths = vectors.map_vectors(self.path_lengths)(vectors.vector(self.features))
        return df.withColumn("mean_path_length", lengths).withColumn(
            "score", F.pow(2, -normalized)
        )

    def path_lengths(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's mean path length across all trees."""
        trees, leaf_offsets, lengths = self._numbered

        def average_leaf_lengths(leaves: np.ndarray) -> np.ndarray:
            return lengths.take(np.ascontiguousarray(leaves) + leaf_offsets).mean(
                axis=1
            )

        def traverse_trees(chunk: np.ndarray) -> np.ndarray:
            columns = list(np.ascontiguousarray(chunk.T))
            leaves = np.empty((len(trees), len(chunk)), np.uint8)
            for tree_id, tree in enumerate(trees):
                leaves[tree_id] = _find_leaves(tree, columns)
            return vectors.apply_in_chunks(average_leaf_lengths, leaves.T, 256)

        return vectors.apply_in_chunks(traverse_trees, matrix, _ROWS_PER_CHUNK)

    @cached_property
    def _numbered(self) -> tuple:
        """The trees as nested tuples, their leaf offsets, and a flat array of leaf path lengths.

        Each leaf is encoded as its left-to-right index, which fits in a byte at ``MAX_DEPTH``.
        """
        column_index = {name: column for column, name in enumerate(self.features)}
        trees, leaf_offsets, lengths = [], [], []

        def encode_subtree(
            tree: Sequence[Node], pos: int, depth: int
        ) -> tuple | np.uint8:
            node = tree[pos]
            if node.sensor is None:
                lengths.append(depth + average_path_length(node.sample_count))
                return np.uint8(len(lengths) - 1 - leaf_offsets[-1])
            children = (
                encode_subtree(tree, child, depth + 1)
                for child in (node.left_pos, node.right_pos)
            )
            return column_index[node.sensor], node.threshold, *children

        for tree in self.trees:
            leaf_offsets.append(len(lengths))
            trees.append(encode_subtree(tree, 0, 0))
        return trees, np.array(leaf_offsets), np.array(lengths)


def _find_leaves(tree: tuple | np.uint8, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's leaf index. Vectorized splits are far cheaper than per-row traversal."""
    if not isinstance(tree, tuple):
        return tree
    column, threshold, left, right = tree
    leaves = (columns[column] > threshold).view(np.uint8)
    left = _find_leaves(left, columns)
    right = _find_leaves(right, columns)
    leaves *= right - left
    leaves += left
    return leaves


def _find_tree_error(
    tree: Sequence, features: Sequence[str], pos: int | None = 0, depth: int = 0
) -> str | None:
    """Return the first validation error in the subtree at ``pos``, or ``None`` if it is valid."""
    if pos not in range(len(tree)) or (not depth and None in tree):
        return "lacks a node"
    node = Node(*tree[pos])
    if (node.sample_count or 0) < 1:
        return "has a node that no frame reached"
    if node.sensor is None:
        return None
    if node.sensor not in features:
        return f"splits on the unknown sensor {node.sensor!r}"
    if node.threshold is None or math.isnan(node.threshold):
        return "has a split without a threshold"
    if depth == MAX_DEPTH:
        return f"has a cycle or is more than {MAX_DEPTH} splits deep"
    left, right = (
        _find_tree_error(tree, features, child, depth + 1) for child in node[2:4]
    )
    return left or right


def _build_subtree(
    matrix: np.ndarray,
    features: Sequence[str],
    rng: np.random.Generator,
    pos=0,
    depth=0,
) -> list[Node]:
    """Build the subtree for ``matrix``, rooted at position ``pos`` in the tree's node list."""
    low, high = matrix.min(axis=0), matrix.max(axis=0)
    varying_columns = np.flatnonzero(low < high)
    if depth == MAX_DEPTH or not len(varying_columns):
        return [Node(None, None, None, None, len(matrix))]
    column = varying_columns[rng.integers(len(varying_columns))]
    max_threshold = np.nextafter(high[column], low[column])
    threshold = float(min(rng.uniform(low[column], high[column]), max_threshold))
    left_mask = matrix[:, column] <= threshold
    left = _build_subtree(matrix[left_mask], features, rng, pos + 1, depth + 1)
    right_pos = pos + 1 + len(left)
    right = _build_subtree(matrix[~left_mask], features, rng, right_pos, depth + 1)
    return [
        Node(features[column], threshold, pos + 1, right_pos, len(matrix)),
        *left,
        *right,
    ]
