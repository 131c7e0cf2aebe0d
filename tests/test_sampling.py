"""Tests that splits and samples have exact sizes, are unbiased, and are deterministic for a given seed and users."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from finishline.operators import sampling
from finishline.operators.matrices import union_tables
from finishline.plans import splits
from finishline.session import create_small_dataframe
from finishline.sources.tables import Tables
from tests.compare import assert_same_rows, rows_by_key, collect_rows

POPULATIONS = [(0, 0), (1, 0), (3, 1), (10, 10), (15, 4), (1_003, 207)]


def labelled(spark, num_users, num_finishers):
    return spark.range(num_users).selectExpr(
        "id AS user_id", f"id < {num_finishers} AS completed"
    )


@pytest.mark.parametrize(("users", "finishers"), POPULATIONS)
def test_splits_have_exact_sizes(spark, users, finishers):
    users_df = labelled(spark, users, finishers)
    assert (
        sampling.split_users(users_df).filter("side = 'test'").count()
        == 3 * users // 10
    )
    holdout_counts = Counter(
        row["completed"]
        for row in collect_rows(sampling.stratified_split(users_df))
        if row["side"] == "test"
    )
    assert holdout_counts.total() == math.ceil(users / 5)
    assert (
        abs(holdout_counts[True] - finishers / 5) <= 1
        and abs(holdout_counts[False] - (users - finishers) / 5) <= 1
    )


@pytest.mark.parametrize(("users", "finishers"), POPULATIONS)
def test_folds_are_balanced_overall_and_per_class(spark, users, finishers):
    rows = collect_rows(sampling.with_folds(labelled(spark, users, finishers)))
    assert len(rows) == users
    for classes in ({True}, {False}, {True, False}):
        fold_sizes = [
            sum(row["fold"] == fold and row["completed"] in classes for row in rows)
            for fold in range(10)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    "assign", [sampling.split_users, sampling.stratified_split, sampling.with_folds]
)
def test_assignment_depends_on_seed_not_partitioning_or_order(spark, assign):
    users_df = labelled(spark, 500, 100)
    baseline = rows_by_key(assign(users_df), "user_id")
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "50")
    assert (
        rows_by_key(
            assign(labelled(other_session, 500, 100).orderBy(F.desc("user_id"))),
            "user_id",
        )
        == baseline
    )
    assert rows_by_key(assign(users_df, seed=1), "user_id") != baseline


def test_split_is_uniform_across_user_ids(spark):
    test_df = sampling.split_users(labelled(spark, 20_000, 0)).filter("side = 'test'")
    for bucket_expr in ("user_id div 2000", "user_id % 10"):
        assert all(
            520 < row["count"] < 680
            for row in test_df.groupBy(F.expr(bucket_expr)).count().collect()
        )


def test_rows_are_sampled_uniformly(spark):
    counts_df = spark.range(1_251).selectExpr(
        "id AS user_id", "if(id = 0, 1000L, if(id <= 250, 4, 1)) AS total_rows"
    )
    draws_df = union_tables(
        sampling.sample_rows_by_user(counts_df, 600, seed) for seed in range(5)
    ).join(counts_df, "user_id")
    draws_by_row_count = dict(
        draws_df.groupBy("total_rows").agg(F.sum("draws")).collect()
    )
    assert sum(draws_by_row_count.values()) == 3_000
    assert all(910 < num_draws < 1_090 for num_draws in draws_by_row_count.values())
    assert draws_df.filter("draws > total_rows").isEmpty()


def test_sample_larger_than_input_returns_all_rows(spark):
    counts_df = create_small_dataframe(
        spark, [(1, 3), (2, 1)], "user_id bigint, total_rows bigint"
    )
    assert dict(sampling.sample_rows_by_user(counts_df, 200).collect()) == {1: 3, 2: 1}
    assert sampling.sample_distinct_users(counts_df, 1).count() == 1


def test_sample_contains_full_history_of_sampled_users(spark, sample_dir, workspace):
    users = rows_by_key(
        splits.sample_users(spark, sample_dir, workspace.root), "user_id"
    )
    log_df = Tables(spark, sample_dir).interactions()
    assert {user: row["total_rows"] for user, row in users.items()} == dict(
        log_df.groupBy("user_id").count().collect()
    )
    assert sum(row["draws"] for row in users.values()) == 200
    assert all(
        row["sampled_rows"] == (row["total_rows"] if row["draws"] else 0)
        for row in users.values()
    )
    sampled_users = [user for user, row in users.items() if row["draws"]]
    assert_same_rows(
        workspace.read("sampled_interactions"),
        log_df.filter(F.col("user_id").isin(sampled_users)),
    )


def test_train_and_test_logs_cover_input_without_overlap(spark, awkward_dir, workspace):
    users = rows_by_key(
        splits.split_logs_by_user(spark, awkward_dir, workspace.root), "user_id"
    )
    assert sum(row["side"] == "test" for row in users.values()) == 3 * len(users) // 10
    for log_type in ("event", "submission"):
        input_rows = collect_rows(Tables(spark, awkward_dir).log(log_type))
        row_counts = Counter(row["user_id"] for row in input_rows)
        assert all(
            row[f"{log_type}_rows"] == row_counts[user] for user, row in users.items()
        )
        for split in ("train", "test"):
            expected = [
                row for row in input_rows if users[row["user_id"]]["side"] == split
            ]
            assert_same_rows(workspace.read(f"split/{split}_{log_type}s"), expected)


def test_holdout_and_fold_jobs_cover_every_user(spark, sample_dir):
    user_splits = rows_by_key(splits.stratified_holdout(spark, sample_dir), "user_id")
    user_folds = rows_by_key(splits.stratified_folds(spark, sample_dir), "user_id")
    assert (
        user_splits.keys()
        == user_folds.keys()
        == {
            row["user_id"]
            for row in collect_rows(Tables(spark, sample_dir).interactions())
        }
    )
    assert sum(row["side"] == "test" for row in user_splits.values()) == math.ceil(
        len(user_splits) / 5
    )
    assert {row["fold"] for row in user_folds.values()} == set(range(10))
