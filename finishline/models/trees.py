"""NumPy routines for classification trees over binned features, run by each task on its local rows.

A node is identified by its ``path``: the root is 1, and the children are ``2 * path`` (left) and ``2 * path + 1``
(right). User and feature sampling is hash-based and counts are integers, so a split is identical wherever it is computed.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

BINS = 32
LEAF = -1
# ``users`` holds the class counts (non-finishers, finishers). Users whose ``feature`` code is at most ``bin`` go left.
NODE = np.dtype(
    [
        ("path", "<u4"),
        ("users", "<u4", 2),
        ("feature", "<i4"),
        ("bin", "u1"),
        ("gain", "<f4"),
    ]
)
# Chunk size, chosen to fit in the CPU cache.
_VALUES_AT_ONCE = 1 << 16
# Histograms are computed individually for nodes with at least this many rows, and in batches for smaller nodes.
LARGE_NODE_ROWS = 1_500
# A per-user impurity decrease below this threshold is treated as rounding error.
_MIN_GAIN = 1e-12


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash ``keys`` with SplitMix64."""
    keys = keys * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(factor)
    return keys ^ (keys >> np.uint64(31))


class TreeParams(NamedTuple):
    """Hyperparameters shared by all trees in a forest. ``width`` is the number of features."""

    width: int
    class_weights: tuple[float, float]
    min_leaf: int
    max_depth: int
    sample_share: float
    seed: int

    @property
    def choices(self) -> int:
        """The number of candidate features per node."""
        return math.ceil(math.sqrt(self.width))

    def _salt(self, stream: int) -> np.ndarray:
        return _splitmix64(
            _splitmix64(np.array([self.seed % 2**64], np.uint64))
            + np.uint64(stream + 1)
        )

    def drawn(self, tree: int, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the users sampled for ``tree``. Each user must have a unique key in ``keys``."""
        hashes = _splitmix64(keys.view(np.uint64) + self._salt(2 * tree)) >> np.uint64(
            32
        )
        return np.flatnonzero(hashes < round(self.sample_share * 2**32))

    def offered(self, tree: int, paths: np.ndarray) -> np.ndarray:
        """Sample candidate features without replacement using Floyd's algorithm. Return one column per node."""
        limits = np.arange(
            self.width - self.choices + 1, self.width + 1, dtype=np.uint64
        )[:, None]
        hashes = _splitmix64(
            (limits << np.uint64(32))
            + paths.astype(np.uint64)
            + self._salt(2 * tree + 1)
        )
        features = (hashes % limits).astype(np.intp)
        for i in range(1, self.choices):
            features[i, (features[:i] == features[i]).any(axis=0)] = (
                self.width - self.choices + i
            )
        return features

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are eligible for splitting.

        A node needs enough users for two leaves, a depth less than ``max_depth``, and enough of each class to be the
        weighted majority in a minimum-size leaf. If a class falls short, every split below the node would be pruned.
        """
        (negatives, positives), weights = (
            nodes["users"].T.astype(np.int64),
            self.class_weights,
        )
        is_mixed = (negatives > 0) & (
            negatives * weights[0] >= (self.min_leaf - negatives) * weights[1]
        )
        is_mixed &= (positives > 0) & (
            positives * weights[1] >= (self.min_leaf - positives) * weights[0]
        )
        return (
            is_mixed
            & (negatives + positives >= 2 * self.min_leaf)
            & (nodes["path"] < 2**self.max_depth)
        )


class Users(NamedTuple):
    """Bin ``codes`` and labels, with one row per user or per group of duplicates whose size is given by ``copies``.

    A node reads few features of many users, so ``codes`` is copied to column-major order unless already stored that way.
    """

    codes: np.ndarray
    labels: np.ndarray
    copies: np.ndarray | None = None


class Tree:
    """A decision tree stored as an array of nodes sorted by path."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes.take(np.argsort(nodes["path"], kind="stable"))
        self._left = np.searchsorted(self.nodes["path"], 2 * self.nodes["path"]).astype(
            np.int32
        )

    @property
    def depth(self) -> int:
        """The maximum number of splits from the root to a leaf."""
        return int(self.nodes["path"][-1]).bit_length() - 1

    def reached(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the leaf for each of the given ``rows`` of ``codes``."""
        features = self.nodes["feature"]
        bins = self.nodes["bin"]
        flat_codes = codes.ravel("K")
        row_stride, feature_stride = np.array(codes.strides)
        leaf_idx = np.zeros(len(rows), np.intp)
        active = np.arange(len(rows))
        offsets = rows * row_stride
        node_idx = leaf_idx.copy()
        while len(node_idx):
            feature = features[node_idx]
            if len(internal := np.flatnonzero(feature != LEAF)) < len(node_idx):
                leaf_idx[active] = node_idx
                active = active[internal]
                offsets = offsets[internal]
                node_idx = node_idx[internal]
                feature = feature[internal]
            node_idx = np.add(
                self._left[node_idx],
                flat_codes[offsets + feature * feature_stride] > bins[node_idx],
                dtype=np.intp,
            )
        return self.nodes.take(leaf_idx)

    def pruned(self, class_weights: Sequence[float]) -> "Tree":
        """Return a copy in which every subtree whose leaves all predict the same class is collapsed to a leaf."""
        nodes = self.nodes.copy()
        keep_mask = np.ones(len(self.nodes), bool)
        predicted = (nodes["users"] * class_weights).argmax(axis=1)
        features = nodes["feature"]
        internal = np.flatnonzero(features != LEAF)
        for level in reversed(
            np.split(
                internal,
                np.searchsorted(nodes["path"][internal], 2 ** np.arange(1, self.depth)),
            )
        ):
            left = self._left[level]
            right = self._left[level] + 1
            redundant = (
                (features[left] == LEAF)
                & (features[right] == LEAF)
                & (predicted[left] == predicted[right])
            )
            (
                features[level[redundant]],
                nodes["bin"][level[redundant]],
                nodes["gain"][level[redundant]],
            ) = (LEAF, 0, 0)
            keep_mask[left[redundant]] = keep_mask[right[redundant]] = False
        return Tree(nodes.compress(keep_mask))


def compute_bin_codes(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return each value's bin code: the number of its feature's edges that are less than the value."""
    codes = np.empty(values.shape[::-1], np.uint8)
    for feature, thresholds in enumerate(edges):
        (np.ascontiguousarray(values[:, feature]) > thresholds[:, None]).view(
            np.uint8
        ).sum(0, np.uint8, codes[feature])
    return codes.T


def make_leaves(paths: Sequence[int], users: np.ndarray) -> np.ndarray:
    """Create leaf nodes with the given paths and class counts."""
    nodes = np.zeros(len(paths), NODE)
    nodes["path"], nodes["users"], nodes["feature"] = paths, users, LEAF
    return nodes


def _compute_large_node_histogram(
    users: Users, rows: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Count one node's users by bin, class and feature. Features are counted in pairs to halve the work."""
    columns = users.codes.T
    pairs = np.resize(features, ((len(features) + 1) // 2, 2)).tolist()
    joint = np.zeros((len(pairs), 2 * BINS * BINS))
    for start in range(0, len(rows), _VALUES_AT_ONCE):
        chunk = rows[start : start + _VALUES_AT_ONCE]
        class_offsets = users.labels.take(chunk) * np.uint8(BINS)
        weights = None if users.copies is None else users.copies.take(chunk)
        for counts, (first, second) in zip(joint, pairs):
            cells = (
                columns[first].take(chunk, mode="wrap") + class_offsets
            ) * np.uint16(BINS)
            cells += columns[second].take(chunk, mode="wrap")
            counts += np.bincount(cells, weights, len(counts))
    joint = joint.reshape(-1, 2, BINS, BINS)
    ones = np.ones(BINS)
    return (
        np.stack([joint @ ones, ones @ joint], axis=1)
        .reshape(-1, 2, BINS)[: len(features)]
        .T
    )


def compute_histograms(
    users: Users, rows: np.ndarray, node: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Count users by bin, class, candidate feature and node.

    ``node`` holds each row's column index in ``candidates`` and must be sorted in ascending order.
    """
    users = users._replace(codes=np.asfortranarray(users.codes))
    bounds = node.searchsorted(np.arange(candidates.shape[1] + 1))
    sizes = np.diff(bounds)
    is_small = sizes < LARGE_NODE_ROWS
    batch_rows, batch_nodes = (
        array.compress(is_small.repeat(sizes)) for array in (rows, node)
    )
    cells = (candidates * len(users.codes)).repeat(sizes * is_small, axis=1)
    cells += batch_rows
    np.multiply(
        users.codes.ravel("F").take(cells, mode="wrap"),
        np.int32(2 * candidates.size),
        cells,
    )
    cells += batch_nodes + users.labels.take(batch_rows) * candidates.size
    cells += np.arange(0, candidates.size, candidates.shape[1])[:, None]
    weights = (
        None
        if users.copies is None
        else np.tile(users.copies.take(batch_rows), len(candidates))
    )
    counts = (
        np.bincount(cells.ravel(), weights, BINS * 2 * candidates.size)
        .astype(float)
        .reshape(BINS, 2, *candidates.shape)
    )
    for i in np.flatnonzero(~is_small):
        counts[..., i] = _compute_large_node_histogram(
            users, rows[bounds[i] : bounds[i + 1]], candidates[:, i]
        )
    return counts


def split(
    nodes: np.ndarray, candidates: np.ndarray, counts: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the split that most reduces each node's Gini impurity, if any. Return the left and right children.

    ``counts``, from :func:`compute_histograms`, is overwritten in place with its cumulative sums over bins.
    """
    left, node_idx = counts, np.arange(len(nodes))
    for lower, upper in pairwise(left):
        upper += lower
    parent_counts = left[-1, :, 0].T
    left_size = left[:, 0] + left[:, 1]
    is_invalid = (left_size < params.min_leaf) | (
        left_size > left_size[-1] - params.min_leaf
    )
    weight = np.multiply(left[:, 0], params.class_weights[0], left_size)
    deviation = left[:, 1] * params.class_weights[1]
    weight += deviation
    total_weight = weight[-1].copy()
    expected = weight * deviation[-1]
    deviation *= total_weight
    deviation -= expected
    weight *= np.subtract(total_weight, weight, expected)
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = np.divide(np.square(deviation, deviation), weight, deviation)
    np.putmask(scores, is_invalid, 0)
    best_candidate = scores.max(axis=0).argmax(axis=0)
    best_bin = scores[:, best_candidate, node_idx].argmax(axis=0)
    gain = 2 * scores[best_bin, best_candidate, node_idx] / total_weight[0]
    split_idx = np.flatnonzero(gain > _MIN_GAIN * total_weight[0])
    best_candidate = best_candidate[split_idx]
    best_bin = best_bin[split_idx]
    nodes["feature"][split_idx], nodes["bin"][split_idx] = (
        candidates[best_candidate, split_idx],
        best_bin,
    )
    nodes["gain"][split_idx] = gain[split_idx]
    left_paths = 2 * nodes["path"][split_idx]
    left_counts = left[best_bin, :, best_candidate, split_idx]
    return make_leaves(left_paths, left_counts), make_leaves(
        left_paths + 1, parent_counts[split_idx] - left_counts
    )


def grow_subtree(
    users: Users, rows: np.ndarray, tree: int, path: int, params: TreeParams
) -> np.ndarray:
    """Grow the subtree rooted at ``path`` level by level from the ``rows`` that reach it, and return its nodes."""
    root = make_leaves(
        [path],
        np.bincount(
            users.labels[rows], None if users.copies is None else users.copies[rows], 2
        ),
    )
    if not params.may_split(root)[0]:
        return root
    users = users._replace(codes=np.asfortranarray(users.codes))
    completed, level, node_idx = [], root, np.zeros(len(rows), np.intp)
    batch_size = _VALUES_AT_ONCE // (2 * params.choices * BINS) + 1
    while len(level):
        candidates, splits = params.offered(tree, level["path"]), []
        for start in range(0, len(level), batch_size):
            node_slice = slice(start, start + batch_size)
            row_slice = slice(*node_idx.searchsorted([start, start + batch_size]))
            counts = compute_histograms(
                users,
                rows[row_slice],
                node_idx[row_slice] - start,
                np.ascontiguousarray(candidates[:, node_slice]),
            )
            splits.append(
                split(level[node_slice], candidates[:, node_slice], counts, params)
            )
        children = np.concatenate(
            [batch for side in zip(*splits) for batch in side], dtype=NODE
        )
        is_split = level["feature"] != LEAF
        can_split = params.may_split(children)
        completed += [level, children.compress(~can_split)]

        child_idx = np.full((2, len(level)), -1)
        child_idx[:, is_split] = np.where(
            can_split, can_split.cumsum() - 1, -1
        ).reshape(2, -1)
        column_offsets = level["feature"] * np.intp(len(users.codes))
        goes_right = users.codes.ravel("F").take(
            rows + column_offsets.take(node_idx)
        ) > level["bin"].take(node_idx)
        node_idx = child_idx.ravel().take(node_idx + goes_right * len(level))
        # Left children are numbered before right children, so this keeps the rows sorted by node index.
        order = np.concatenate(
            [
                np.flatnonzero((node_idx >= 0) & side)
                for side in (~goes_right, goes_right)
            ]
        )
        level, rows, node_idx = (
            children.compress(can_split),
            rows.take(order),
            node_idx.take(order),
        )
    return (
        Tree(np.concatenate(completed, dtype=NODE)).pruned(params.class_weights).nodes
    )
