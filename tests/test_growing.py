"""Tests for forest training: Spark job count, split optimality and independence from task size."""

import uuid

import numpy as np
import pytest

from finishline.models import growing, trees
from finishline.models.forest import ForestSettings, fit_model


def generate_noisy_users(spark, num_users, num_features):
    """Return synthetic users and their feature names. Labels are noisy so that trees grow deep."""
    feature_names = [f"draw_{salt}" for salt in range(num_features)]
    feature_exprs = (
        f"pmod(hash(id, {salt}), 12) AS {name}"
        for salt, name in enumerate(feature_names)
    )
    users = spark.range(num_users).selectExpr("id AS user_id", *feature_exprs)
    return (
        users.selectExpr("*", "draw_0 + pmod(hash(user_id), 30) > 24 AS completed"),
        feature_names,
    )


def test_spark_job_count_is_independent_of_tree_depth(spark):
    sc = spark.sparkContext
    job_counts = []
    depths = []
    for max_depth in (1, 30):
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
        model = fit_model(
            *generate_noisy_users(spark, 3_000, 4),
            ForestSettings(trees=5, max_depth=max_depth),
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
        depths.append(max(tree.depth for tree in model._forest.trees))
    assert depths[0] == 1 and depths[1] > 10 and job_counts[0] == job_counts[1]


@pytest.mark.parametrize("width", [3, 20])
def test_forest_is_identical_when_data_exceeds_task_memory_limit(
    spark, monkeypatch, width
):
    users, feature_names = generate_noisy_users(spark, 4_000, width)
    expected = fit_model(users, feature_names, ForestSettings(trees=3))._forest
    assignments, assign_tasks = [], growing._deal
    monkeypatch.setattr(
        growing,
        "_deal",
        lambda *args: assignments.extend(assign_tasks(*args)) or assignments,
    )
    monkeypatch.setattr(
        growing, "TASK_BYTES", 1_000 * (width + growing.WORKING_BYTES_PER_USER)
    )
    actual = fit_model(users, feature_names, ForestSettings(trees=3))._forest
    assert (
        max(sum(node.users for node in task_nodes) for task_nodes in assignments)
        <= 1_000
    )
    assert [tree.nodes.tobytes() for tree in actual.trees] == [
        tree.nodes.tobytes() for tree in expected.trees
    ]


def test_splits_minimize_impurity_over_candidate_features():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, trees.BINS, (1_500, 9), np.uint8)
    labels = codes[:, 0] + rng.integers(0, 60, 1_500) > 55
    params = trees.TreeParams(
        width=9,
        class_weights=(0.7, 1.75),
        min_leaf=10,
        max_depth=30,
        sample_share=1.0,
        seed=1,
    )

    def weighted_gini(rows):
        negatives, positives = (
            np.bincount(labels[rows], minlength=2) * params.class_weights
        )
        return 2 * negatives * positives / (negatives + positives)

    def split_rows(rows, feature, last_bin):
        return (
            rows[codes[rows, feature] <= last_bin],
            rows[codes[rows, feature] > last_bin],
        )

    rows_by_node = {1: np.arange(1_500)}
    nodes = trees.grow_subtree(
        trees.Users(codes, labels), rows_by_node[1], 0, 1, params
    )
    for path, class_counts, feature, last_bin, gain in nodes.tolist():
        rows = rows_by_node.pop(path)
        assert (
            list(class_counts) == list(np.bincount(labels[rows], minlength=2))
            and len(rows) >= 10
        )
        if feature != trees.LEAF:
            candidate_features = set(params.offered(0, np.array([path])).ravel())
            splits = [
                split_rows(rows, candidate, threshold)
                for candidate in candidate_features
                for threshold in range(trees.BINS)
            ]
            min_impurity = min(
                sum(map(weighted_gini, split))
                for split in splits
                if min(map(len, split)) >= 10
            )
            rows_by_node[2 * path], rows_by_node[2 * path + 1] = chosen_split = (
                split_rows(rows, feature, last_bin)
            )
            assert len(candidate_features) == 3 and sum(
                map(weighted_gini, chosen_split)
            ) == pytest.approx(min_impurity)
            assert gain == pytest.approx(weighted_gini(rows) - min_impurity)
    assert len(nodes) > 50 and not rows_by_node


def test_rare_values_get_separate_bins_in_skewed_features(spark):
    df = spark.range(20_000, numPartitions=3).selectExpr(
        "array(1D, if(id = 7, 1, 0), if(id < 900, id, 0)) AS values"
    )
    constant, flag, sparse = growing.compute_bin_edges(df, 3)
    assert (
        (list(constant), list(flag)) == ([], [0.5])
        and 28 < len(sparse) < trees.BINS
        and sparse[-1] > 800
    )


def generate_binned_users(num_users, num_features):
    """Generate random bin codes, with labels derived from the first feature plus noise."""
    rng = np.random.default_rng(5)
    codes = rng.integers(0, trees.BINS, (num_users, num_features), np.uint8)
    return trees.Users(codes, codes[:, 0] + rng.integers(0, 60, num_users) > 65)


@pytest.mark.parametrize("width", [1, 9, 16])
@pytest.mark.parametrize(
    "copies", [None, np.arange(4_000) % 3 + 1.0], ids=["single", "merged"]
)
def test_tree_is_independent_of_large_node_threshold(monkeypatch, width, copies):
    users = generate_binned_users(4_000, width)._replace(copies=copies)
    serialized_trees = set()
    params = trees.TreeParams(
        width,
        class_weights=(0.6, 2.7),
        min_leaf=10,
        max_depth=30,
        sample_share=1.0,
        seed=1,
    )
    monkeypatch.setattr(trees, "_VALUES_AT_ONCE", 1_024)
    for large_node_rows in (1, 300, 5_000):
        monkeypatch.setattr(trees, "LARGE_NODE_ROWS", large_node_rows)
        serialized_trees.add(
            trees.grow_subtree(users, np.arange(4_000), 0, 1, params).tobytes()
        )
    assert len(serialized_trees) == 1


def test_search_skips_splits_that_would_be_pruned():
    class ExhaustiveParams(trees.TreeParams):
        def may_split(self, nodes):
            return nodes["users"].all(axis=1) & (nodes["path"] < 2**self.max_depth)

    params = trees.TreeParams(
        width=9,
        class_weights=(0.6, 2.7),
        min_leaf=10,
        max_depth=30,
        sample_share=1.0,
        seed=1,
    )
    nodes = trees.make_leaves(
        [4, 5, 6, 7], np.array([[900, 1], [900, 2], [8, 900], [9, 900]])
    )
    assert list(params.may_split(nodes)) == [False, True, False, True]
    users = generate_binned_users(4_000, 9)
    rows = np.arange(4_000)
    optimized, exhaustive = (
        trees.grow_subtree(users, rows, 0, 1, variant)
        for variant in (params, ExhaustiveParams(*params))
    )
    assert len(optimized) > 100 and optimized.tobytes() == exhaustive.tobytes()


def test_per_tree_routing_is_skipped_when_data_fits_one_task(spark, monkeypatch):
    monkeypatch.setattr(growing, "_rows_by_bud", None)
    forest = fit_model(
        *generate_noisy_users(spark, 30_000, 20),
        ForestSettings(trees=4, sample_share=1.0),
    )._forest
    assert [tree.nodes["users"][0].sum() for tree in forest.trees] == [30_000] * 4
