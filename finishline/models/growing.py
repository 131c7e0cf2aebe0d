"""Distributed training of a deep random forest on Spark (PLANET; Panda, Herbach, Basu and Bayardo, 2009).

Features are binned to one byte each. Nodes with too many users to fit in a task are split using histograms aggregated
across all partitions. Smaller nodes are assigned to tasks, their users are shuffled to those tasks, and each subtree is
grown locally. The many small nodes of a deep tree therefore need no extra passes over the data, and the fitted forest
is the same regardless of where a node is grown.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.models import trees
from finishline.models.trees import BINS, LEAF, NODE, TreeParams, Tree, Users

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Memory budget per task. Each user needs one byte per feature plus working memory.
TASK_BYTES, WORKING_BYTES_PER_USER = 512 << 20, 64
# Minimum number of users, summed over all trees, that justifies an additional task.
MIN_TASK_USERS = 50_000
# Maximum number of weighted values in a partition's quantile summary of one feature.
SUMMARY_VALUES = 256


@dataclass(frozen=True)
class Forest:
    """A fitted random forest: the trees, each feature's bin ``edges`` and the two class weights."""

    edges: Sequence[np.ndarray]
    class_weights: tuple[float, float]
    trees: Sequence[Tree]

    def probabilities(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the class-weighted fraction of finishers in each feature vector's leaf, averaged over the trees."""
        codes = np.ascontiguousarray(
            trees.compute_bin_codes(_to_matrix(vectors, len(self.edges)), self.edges)
        )
        _, rows, inverse = np.unique(
            codes.view(f"V{len(self.edges)}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        votes = np.zeros(len(rows))
        for tree in self.trees:
            negatives, positives = (
                tree.reached(codes, rows)["users"] * self.class_weights
            ).T
            votes += np.divide(
                positives,
                negatives + positives,
                out=np.zeros(len(rows)),
                where=positives > 0,
            )
        num_nonempty_trees = sum(
            bool(tree.nodes["users"][0].any()) for tree in self.trees
        )
        return votes[inverse] / max(num_nonempty_trees, 1)

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over the trees with at least one split."""
        total = np.zeros(len(self.edges))
        for tree in self.trees:
            if len(
                internal_nodes := tree.nodes.compress(tree.nodes["feature"] != LEAF)
            ):
                gains = np.bincount(
                    internal_nodes["feature"], internal_nodes["gain"], len(total)
                )
                total += gains / gains.sum()
        return total / (total.sum() or 1)


class _PendingNode(NamedTuple):
    """A node that has not been grown yet. ``users`` is an upper bound on its user count."""

    tree: int
    path: int
    users: int


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _quantile_end_indices(counts: np.ndarray, parts: int) -> np.ndarray:
    """Return the last index of each roughly equal-frequency bucket. A frequent value occupies only one bucket."""
    if len(counts) <= parts:
        return np.arange(len(counts))
    for _ in range(8):
        counts = np.minimum(counts, counts.sum() / parts)
    cumulative = counts.cumsum()
    return np.unique(
        [
            *cumulative.searchsorted(np.arange(1, parts) * (cumulative[-1] / parts)),
            len(counts) - 1,
        ]
    )


def compute_bin_edges(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Compute thresholds that divide each feature in the ``values`` array column into at most ``BINS`` bins."""
    return compute_out_of_fold_edges(rows.withColumn("fold", F.lit(0)), width, [None])[
        0
    ]


def compute_out_of_fold_edges(
    rows: DataFrame, width: int, folds: Sequence[int | None]
) -> list[list[np.ndarray]]:
    """Compute bin edges for each of ``folds``, excluding that fold's rows, in a single pass over the data."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches, values, counts = [batch for batch in batches if batch.num_rows], [], []
        if not batches:
            return
        matrices = [_to_matrix(batch["values"], width) for batch in batches]
        fold_ids = np.concatenate(
            [batch["fold"].to_numpy(zero_copy_only=False) for batch in batches]
        )
        holdouts = [np.flatnonzero(fold_ids == fold) for fold in folds]
        for feature in range(width):
            column = np.concatenate([matrix[:, feature] for matrix in matrices])
            distinct, all_freqs = np.unique(column, return_counts=True)
            for holdout in holdouts:
                freqs = all_freqs - np.bincount(
                    distinct.searchsorted(np.sort(column[holdout])), None, len(distinct)
                )
                present = np.flatnonzero(freqs)
                ends = present[_quantile_end_indices(freqs[present], SUMMARY_VALUES)]
                values.append(distinct[ends])
                counts.append(np.diff(freqs.cumsum()[ends], prepend=0))
        yield pa.record_batch(
            {"number": np.arange(len(values)), "values": values, "counts": counts}
        )

    def merge_summaries(summaries: pa.Table) -> pa.Table:
        values, counts = (
            summaries[name].combine_chunks().flatten().to_numpy()
            for name in ("values", "counts")
        )
        distinct, inverse = np.unique(values, return_inverse=True)
        ends = _quantile_end_indices(np.bincount(inverse, counts), BINS)[:-1]
        midpoints = distinct[ends] / 2 + distinct[ends + 1] / 2
        edges = np.where(midpoints < distinct[ends + 1], midpoints, distinct[ends])
        return pa.table(
            {
                "number": summaries["number"][:1],
                "edges": pa.array([edges], pa.list_(pa.float64())),
            }
        )

    edges_df = (
        rows.select("fold", "values")
        .mapInArrow(
            summarize_partition,
            "number bigint, values array<double>, counts array<bigint>",
        )
        .groupBy("number")
        .applyInArrow(merge_summaries, "number bigint, edges array<double>")
    )
    edges = [np.array(row.edges, float) for row in sorted(edges_df.collect())]
    return [edges[fold_idx :: len(folds)] for fold_idx in range(len(folds))]


# Bin codes are stored in column-major order to match how the trees read them.
_BLOCK_SCHEMA = "task int, codes binary, labels binary, keys binary"


def _pack_block(
    task: int, codes: np.ndarray, labels: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    arrays = {
        "codes": [codes.tobytes("F")],
        "labels": [labels.tobytes()],
        "keys": [keys.tobytes()],
    }
    return pa.record_batch({"task": pa.array([task], pa.int32()), **arrays})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for task, *arrays in zip(*batch.columns):
            codes, labels, keys = map(
                np.frombuffer,
                (array.as_buffer() for array in arrays),
                ("u1", "?", "i8"),
            )
            if len(keys):
                yield task.as_py(), codes.reshape(-1, len(keys)).T, labels, keys


def build_binned_blocks(rows: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Bin each user's ``values`` and pack them with the ``label`` into blocks of many users per row.

    User keys are derived from row position, so ``rows`` must have deterministic partitioning and ordering.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = trees.compute_bin_codes(
                _to_matrix(batch["values"], len(edges)), edges
            )
            yield _pack_block(
                0,
                codes,
                batch["label"].to_numpy(zero_copy_only=False),
                batch["key"].to_numpy(),
            )

    return rows.withColumn("key", F.monotonically_increasing_id()).mapInArrow(
        to_blocks, _BLOCK_SCHEMA
    )


def transform_bin_codes(
    blocks: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``transform`` to each partition's matrix of bin codes, which has one row per user."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if unpacked := [block for _, *block in _unpack_blocks(batches)]:
            codes, labels, keys = map(np.concatenate, zip(*unpacked))
            yield _pack_block(0, transform(codes), labels, keys)

    return blocks.mapInArrow(transform_partition, _BLOCK_SCHEMA)


def _build_partial_trees(
    completed: dict[int, list[np.ndarray]], buds: Sequence[_PendingNode]
) -> dict[int, Tree]:
    """Assemble each tree that still has pending nodes, treating those nodes as leaves."""
    return {
        tree: Tree(
            np.concatenate(
                [
                    *completed[tree],
                    trees.make_leaves([node.path for node in tree_nodes], 0),
                ]
            )
        )
        for tree, tree_nodes in groupby(sorted(buds), attrgetter("tree"))
    }


def _rows_by_bud(
    codes: np.ndarray,
    keys: np.ndarray,
    buds: Sequence[_PendingNode],
    partial_trees: dict[int, Tree],
    params: TreeParams,
) -> dict[_PendingNode, np.ndarray]:
    node_rows = {}
    for tree, tree_nodes in groupby(sorted(buds), attrgetter("tree")):
        sampled_rows = params.drawn(tree, keys)
        paths = partial_trees[tree].reached(codes, sampled_rows)["path"]
        node_rows |= {node: sampled_rows[paths == node.path] for node in tree_nodes}
    return node_rows


def _aggregate_histograms(
    blocks: DataFrame,
    buds: Sequence[_PendingNode],
    partial_trees: dict[int, Tree],
    params: TreeParams,
) -> np.ndarray:
    """Compute the histograms of the pending nodes in a single pass over all users."""
    candidates = [params.offered(node.tree, np.array([node.path])) for node in buds]
    shape = len(buds), BINS, 2, params.choices, 1

    def compute_partition_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for _, codes, labels, keys in _unpack_blocks(batches):
            node_rows = _rows_by_bud(codes, keys, buds, partial_trees, params)
            for i, rows in enumerate(map(node_rows.get, buds)):
                counts[i] += trees.compute_histograms(
                    Users(codes, labels), rows, np.zeros_like(rows), candidates[i]
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "users": counts.ravel()[cells]})

    totals = (
        blocks.mapInArrow(compute_partition_histograms, "cell bigint, users double")
        .groupBy("cell")
        .sum("users")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _deal(
    buds: Sequence[_PendingNode], users: int, limit: int, tasks: int
) -> list[list[_PendingNode]]:
    """Assign pending nodes to tasks, with at most ``limit`` users per task. Nodes of different trees share users."""
    if users <= limit:
        tasks = min(tasks, len(buds), math.ceil(users * len(buds) / MIN_TASK_USERS))
        return [list(buds[task::tasks]) for task in range(tasks)]
    assignments, remaining_capacity = [], 0
    for node in sorted(buds):
        if node.users > remaining_capacity:
            assignments.append([])
            remaining_capacity = limit
        assignments[-1].append(node)
        remaining_capacity -= node.users
    return assignments


def _deduplicate_users(users: Users) -> tuple[Users, np.ndarray | None]:
    """Deduplicate users by bin codes and label, returning the distinct users and the inverse index.

    Applies only with few features, where duplicates are common. Otherwise returns ``users`` and ``None``.
    """
    if 2 * BINS ** users.codes.shape[1] > 2**63:
        return users, None
    packed = users.labels.astype(np.int64)
    for column in users.codes.T:
        packed = packed * BINS + column
    _, first_idx, inverse = np.unique(packed, return_index=True, return_inverse=True)
    return Users(users.codes[first_idx], users.labels[first_idx]), inverse


def _grow_subtrees(
    blocks: DataFrame,
    assignments: Sequence[Sequence[_PendingNode]],
    capacity: int,
    partial_trees: dict[int, Tree],
    params: TreeParams,
) -> list[tuple[int, np.ndarray]]:
    """Shuffle users to their pending nodes' tasks and grow the subtrees there. Return (tree index, nodes) pairs."""

    def route_to_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, labels, keys in _unpack_blocks(batches):
            node_rows = _rows_by_bud(
                codes,
                keys,
                [node for pending in assignments for node in pending],
                partial_trees,
                params,
            )
            for task, pending in enumerate(assignments):
                if len(
                    rows := np.flatnonzero(
                        np.bincount(
                            np.concatenate([node_rows[node] for node in pending])
                        )
                    )
                ):
                    yield _pack_block(
                        task, codes.T.take(rows, axis=1).T, labels[rows], keys[rows]
                    )

    def grow_assigned_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codes = np.zeros((capacity, params.width), np.uint8, order="F")
        labels = np.zeros(capacity, bool)
        keys = np.empty(capacity, np.int64)
        pending = []
        num_rows = 0
        for task, *block in _unpack_blocks(batches):
            for buffer, chunk in zip((codes, labels, keys), block):
                buffer[num_rows : num_rows + len(chunk)] = chunk
            pending = assignments[task]
            num_rows = num_rows + len(block[0])
        users, inverse = _deduplicate_users(Users(codes, labels))
        for tree, path, _ in pending:
            rows = params.drawn(tree, keys[:num_rows])
            if inverse is not None:
                users = users._replace(
                    copies=np.bincount(
                        inverse[rows], minlength=len(users.labels)
                    ).astype(float)
                )
                rows = np.flatnonzero(users.copies)
            rows = rows[partial_trees[tree].reached(users.codes, rows)["path"] == path]
            nodes = trees.grow_subtree(users, rows, tree, path, params)
            yield pa.record_batch({"tree": [tree], "nodes": [nodes.tobytes()]})

    if all(node.path == 1 for pending in assignments for node in pending):
        # Whole trees together sample nearly every user, so replicate the blocks to every task without unpacking them.
        routed = blocks.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(len(assignments) - 1)))
        )
    else:
        routed = blocks.mapInArrow(route_to_tasks, _BLOCK_SCHEMA)
    subtrees_rdd = (
        routed.repartitionById(len(assignments), "task")
        .mapInArrow(grow_assigned_nodes, "tree bigint, nodes binary")
        .rdd
    )
    try:
        return [
            (tree, np.frombuffer(nodes, NODE)) for tree, nodes in subtrees_rdd.collect()
        ]
    finally:
        # Selection fits a hundred forests, whose shuffle files would otherwise remain until garbage collection.
        subtrees_rdd.cleanShuffleDependencies()


def grow_trees(
    blocks: DataFrame,
    users: int,
    edges: Sequence[np.ndarray],
    count: int,
    params: TreeParams,
    tasks: int,
) -> Forest:
    """Fit ``count`` trees to the output of :func:`build_binned_blocks`. ``users`` is the total number of users.

    The work is split into ``tasks`` tasks, or more if needed to stay within the per-task memory budget.
    """
    limit = TASK_BYTES // (params.width + WORKING_BYTES_PER_USER)
    completed, pending = defaultdict(list), [
        _PendingNode(tree, 1, users) for tree in range(count)
    ]
    if owns_cache := users > limit and not blocks.is_cached:
        blocks.persist()
    try:
        while large_nodes := [
            pending_node for pending_node in pending if pending_node.users > limit
        ]:
            histograms = _aggregate_histograms(
                blocks, large_nodes, _build_partial_trees(completed, pending), params
            )
            pending = [
                pending_node for pending_node in pending if pending_node.users <= limit
            ]
            for (tree, path, _), counts in zip(large_nodes, histograms):
                node = trees.make_leaves([path], counts[:, :, 0].sum(axis=0).T)
                completed[tree].append(node)
                if params.may_split(node)[0]:
                    children = np.concatenate(
                        trees.split(
                            node, params.offered(tree, node["path"]), counts, params
                        )
                    )
                    can_split = params.may_split(children)
                    completed[tree].append(children[~can_split])
                    pending += [
                        _PendingNode(
                            tree, int(child["path"]), int(child["users"].sum())
                        )
                        for child in children[can_split]
                    ]
        if pending:
            assignments = _deal(pending, users, limit, tasks)
            for tree, nodes in _grow_subtrees(
                blocks,
                assignments,
                min(users, limit),
                _build_partial_trees(completed, pending),
                params,
            ):
                completed[tree].append(nodes)
    finally:
        if owns_cache:
            blocks.unpersist()
    fitted_trees = [
        Tree(np.concatenate(completed.pop(tree))).pruned(params.class_weights)
        for tree in range(count)
    ]
    return Forest(edges, params.class_weights, fitted_trees)
