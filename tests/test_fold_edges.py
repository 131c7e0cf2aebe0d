"""Tests that per-fold bin edges, computed in a single pass, do not leak data from the held-out fold."""

import numpy as np
from finishline.models.forest import training_set

FEATURES = ["fine", "rare", "of_fold"]


def users_with_folds(spark):
    """Generate users in three folds with a high-cardinality feature, a sparse feature and one equal to the fold ID."""
    features = (
        "hash(id) / 7 AS fine",
        "if(id % 50 = 0, id, 0) AS rare",
        "id % 3 AS of_fold",
    )
    return spark.range(4_500).selectExpr(
        "id AS user_id", "id % 4 = 0 AS completed", "int(id % 3) AS fold", *features
    )


def test_single_pass_bin_edges_exclude_held_out_fold(spark):
    with training_set(users_with_folds(spark), FEATURES) as training:
        edges_by_fold = training.edges_without([0, 1, 2])
        for fold, edges in edges_by_fold.items():
            expected_edges = training.binned(fold).edges
            assert all(
                np.array_equal(*pair)
                for pair in zip(edges, expected_edges, strict=True)
            )
    assert [edges[2].tolist() for edges in edges_by_fold.values()] == [
        [1.5],
        [1.0],
        [0.5],
    ]
