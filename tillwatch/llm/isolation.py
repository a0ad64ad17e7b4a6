"""Isolation forests (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tillwatch.llm.chunks import map_partitions, map_column


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as [tree, node] arrays; the root is 1 and node n has children 2n and 2n + 1.

    A row goes right if its `feature` exceeds the `split` threshold. Below a leaf, all rows go left
    to the last level, where `path_length` holds the leaf's depth normalized by the average path
    length. `boxes` holds the bounding box (min, max) of each tree's training sample.
    """

    feature: np.ndarray
    split: np.ndarray
    path_length: np.ndarray
    boxes: list[tuple[np.ndarray, np.ndarray]]

    def leaves(self, points: pa.ListArray) -> Iterator[np.ndarray]:
        """For each tree, yield every point's leaf index within the last level."""
        values = points.flatten().to_numpy()
        offsets = np.arange(len(points)) * (len(values) // len(points))
        for feature, split in zip(self.feature, self.split):
            nodes = np.ones(len(points), np.int64)
            for _ in range(len(split).bit_length() - 1):
                nodes = 2 * nodes + (values[offsets + feature[nodes]] > split[nodes])
            yield nodes - len(split)

    def anomaly_score(self, features: Column) -> Column:
        """Score each row: near 1 for easily isolated outliers, about 0.5 or less for inliers.

        A tree cannot measure how far a row lies outside its bounding box, so the path length is
        discounted by the probability that the first split would have isolated the row.
        """

        def score_batch(points: pa.ListArray) -> pa.Array:
            values = points.flatten().to_numpy().reshape(len(points), -1)
            total = 0
            for depths, leaf, (low, high) in zip(
                self.path_length, self.leaves(points), self.boxes
            ):
                box_distance = np.abs(values - values.clip(low, high)).sum(axis=1)
                extent = np.where(
                    box_distance > 0, box_distance + np.sum(high - low), 1
                )
                total += depths[leaf] * (1 - box_distance / extent)
            return pa.array(2 ** (-total / len(self.boxes)))

        return map_column(score_batch, features, "double")


def fit_isolation_forest(
    df: DataFrame,
    features: Column,
    n_trees: int = 200,
    rows_per_tree: int = 32,
    seed: int = 0,
) -> IsolationForest:
    """Fit an isolation forest on `features`, an array of finite doubles on comparable scales.

    Each tree is built from `rows_per_tree` rows sampled by hash, so at most
    `n_trees * rows_per_tree` rows are collected to the driver. Small samples reduce masking, where
    similar anomalies hide each other. Leaf sizes, which determine the path lengths, are then
    counted over the full dataset.

    Split features are chosen in proportion to their range (Guha et al., 2016). Otherwise, a tiny
    deviation in a feature that is almost always 0 would score as high as an extreme one.
    """
    points = df.select(features.alias("point"), xxhash64(lit(seed), "*").alias("lot"))
    sampled = points.orderBy("lot", "point").limit(n_trees * rows_per_tree).toArrow()
    pool = np.array(sampled["point"].to_pylist())
    rng = np.random.default_rng(seed)
    sample_size = min(rows_per_tree, len(pool))
    shape = n_trees, 1 << max(sample_size - 1, 1).bit_length()
    samples = [
        pool[rng.choice(len(pool), sample_size, replace=False)] for _ in range(n_trees)
    ]
    boxes = [(x.min(axis=0), x.max(axis=0)) if sample_size else (0, 0) for x in samples]
    forest = IsolationForest(
        np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape), boxes
    )
    for tree, sample in enumerate(samples):
        _grow_tree(forest, tree, 1, sample, rng)

    def count_rows_per_leaf(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for chunk in chunks:
            for tree_counts, leaves in zip(counts, forest.leaves(chunk["point"])):
                tree_counts += np.bincount(leaves, minlength=len(tree_counts))
        yield pa.record_batch(
            {"leaf": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    row_counts = map_partitions(
        count_rows_per_leaf, points.select("point"), "leaf long, rows long"
    )
    row_counts = row_counts.groupBy("leaf").agg(F.sum("rows").alias("rows")).toArrow()
    leaf_sizes = np.zeros(shape)
    leaf_sizes.flat[row_counts["leaf"].to_numpy()] = row_counts["rows"].to_numpy()
    depth = forest.path_length + _average_path_length(
        leaf_sizes * sample_size / max(leaf_sizes[0].sum(), 1)
    )
    return replace(
        forest, path_length=depth / _average_path_length(max(sample_size, 2))
    )


def _grow_tree(
    forest: IsolationForest,
    tree: int,
    node: int,
    points: np.ndarray,
    rng: np.random.Generator,
) -> None:
    width = forest.split.shape[1]
    if node >= width or len(points) < 2 or not (ranges := np.ptp(points, axis=0)).any():
        leaf_idx = (node << width.bit_length() - node.bit_length()) - width
        forest.path_length[tree, leaf_idx] = node.bit_length() - 1
        return
    feature = forest.feature[tree, node] = rng.choice(
        len(ranges), p=ranges / ranges.sum()
    )
    values = points[:, feature]
    split = forest.split[tree, node] = rng.uniform(values.min(), values.max())
    _grow_tree(forest, tree, 2 * node, points[values <= split], rng)
    _grow_tree(forest, tree, 2 * node + 1, points[values > split], rng)


def _average_path_length(n: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits to isolate one of `n` rows: 2 H(n) - 2."""
    n = np.maximum(n, 1)
    return np.maximum(2 * (np.log(n) + np.euler_gamma - 1) + 1 / n - 1 / (6 * n**2), 0)
