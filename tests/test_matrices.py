"""Tests for feature matrix and dataset validation, using deliberately invalid input."""

import pytest
from pyspark.sql import functions as F

from finishline import datasets
from finishline.errors import DataError
from finishline.operators import matrices
from finishline.operators.guards import require_disjoint
from finishline.operators.interactions import get_distinct_users
from finishline.plans import stored_features
from finishline.session import create_small_dataframe
from finishline.sources.tables import Tables
from tests.compare import rows_by_key, collect_rows
from tests.made_up import NAN


def users(spark, *ids):
    return create_small_dataframe(spark, [(user,) for user in ids], "user_id bigint")


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (stored_features.restrict_features_to_users, "users have no feature row"),
        (stored_features.join_features_one_to_one, "keys repeat in the feature block"),
    ],
)
def test_strict_mode_raises_on_invalid_input(spark, awkward_dir, job, message):
    with pytest.raises(DataError, match=message):
        job(spark, awkward_dir, strict=True)


def test_rows_with_duplicate_keys_are_quarantined(spark, awkward_dir, workspace):
    stored_features.join_features_one_to_one(spark, awkward_dir, workspace.root)
    ids = [
        row["user_id"]
        for row in collect_rows(Tables(spark, awkward_dir).stored_features())
    ]
    quarantined = [
        row["user_id"] for row in collect_rows(workspace.read("repeated_feature_rows"))
    ]
    assert sorted(quarantined) == sorted(user for user in ids if ids.count(user) > 1)


def test_duplicate_join_key_in_users_always_raises(spark):
    with pytest.raises(DataError, match="keys repeat in the users"):
        matrices.attach_features(users(spark, 1, 1), users(spark, 1))


def test_load_raises_on_missing_requested_feature(spark, awkward_dir):
    with pytest.raises(DataError, match="hint_requests"):
        stored_features.load_features_constant_filled(
            spark, awkward_dir, ["pretest_score", "hint_requests"]
        )


def test_imputes_with_means_from_another_dataframe(spark):
    matrix = create_small_dataframe(
        spark, [(1, None, NAN), (2, 5.0, None)], "user_id bigint, a double, b double"
    )
    source = create_small_dataframe(
        spark, [(1.0, None), (2.0, NAN), (NAN, None)], "a double, b double"
    )
    imputed = rows_by_key(
        matrices.fill_with_means(matrix, learn_from=source), "user_id"
    )
    assert [(row["a"], row["b"]) for _, row in sorted(imputed.items())] == [
        (1.5, 0.0),
        (5.0, 0.0),
    ]


def test_join_rejects_duplicate_columns_across_feature_blocks(spark):
    block = users(spark, 1).withColumn("a", F.lit(1))
    with pytest.raises(DataError, match="several blocks"):
        matrices.join_feature_blocks({"left": block, "right": block})


def test_require_disjoint_raises_on_overlapping_users(spark):
    require_disjoint(users(spark, 1, 1), users(spark, 2))
    with pytest.raises(DataError, match="share users"):
        require_disjoint(users(spark, 1, 2), users(spark, 2))


class TestAssemblyFromStoredMatrices:
    """Assemble datasets from single-feature stub matrices, whose values show that they were not recomputed."""

    @pytest.fixture
    def build(self, spark, awkward_dir, workspace):
        tables = Tables(spark, awkward_dir)

        def build_dataset(transform_series):
            for cohort, interactions in tables.cohorts().items():
                cohort_users = get_distinct_users(interactions)
                workspace.write(
                    f"series_features/{cohort}",
                    transform_series(cohort_users.withColumn("rhythm", F.lit(4.0))),
                )
                workspace.write(
                    f"relational_features/{cohort}",
                    cohort_users.withColumn("depth", F.lit(NAN)),
                )
            return datasets.assemble_dataset(
                tables, workspace, datasets.Recipe(["rhythm"], ["depth"]), "auto"
            )

        return build_dataset

    def test_stored_matrices_are_reused(self, build):
        dataset = build(lambda matrix: matrix)
        assert collect_rows(dataset.table.select(*dataset.features).distinct()) == [
            {"rhythm": 4.0, "depth": -1.0}
        ]

    def test_raises_on_missing_user_row(self, build):
        with pytest.raises(
            DataError, match="'user_id': 7, 'label_rows': 1, 'series_rows': 0"
        ):
            build(lambda matrix: matrix.filter("user_id != 7"))

    def test_raises_on_duplicate_key(self, build):
        with pytest.raises(DataError, match="'series_rows': 2"):
            build(lambda matrix: matrix.union(matrix.filter("user_id = 7")))

    def test_raises_on_missing_feature(self, build):
        with pytest.raises(DataError, match="rhythm"):
            build(lambda matrix: matrix.drop("rhythm"))
