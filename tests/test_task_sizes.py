"""Tests that partition sizes and shuffle counts stay bounded as the logs grow."""

import re

import pytest
from pyspark.sql import functions as F

from finishline.operators import asof, gaps, ordered, sampling
from finishline.operators.asof import step_history
from finishline.operators.interactions import number_interactions
from finishline.relational import matrix
from finishline.relational.definitions import all_features
from finishline.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.test_skew import get_physical_plan


def test_timeline_from_single_large_file_is_repartitioned(spark, workspace):
    columns = (
        "id AS user_id",
        "id % 50 AS step_id",
        "id * 1000 AS timestamp",
        "'viewed' AS action",
    )
    log_df = workspace.stage(spark.range(20_000, numPartitions=1).selectExpr(*columns))
    partition_counts = (
        step_history(log_df, ["asof_rows"])
        .changes.groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 20_000
        and max(row["count"] for row in partition_counts) < 12_000
    )


def test_low_traffic_hours_are_not_staged_and_gaps_match_burst_path(
    spark, awkward_dir, workspace
):
    log_df = Tables(spark, awkward_dir).interactions()
    staged_dfs = []
    low_traffic_df = gaps.with_traffic_gaps(
        log_df, lambda df: staged_dfs.append(workspace.stage(df)) or staged_dfs[-1]
    )
    assert (
        all(df.isEmpty() for df in staged_dfs)
        and not low_traffic_df.filter("further_copy").isEmpty()
    )
    assert_same_rows(
        low_traffic_df, gaps.with_traffic_gaps(log_df, workspace.stage, burst_rows=1)
    )


def test_numbering_is_independent_of_hot_key_threshold(spark, awkward_dir):
    log_df = Tables(spark, awkward_dir).interactions()
    median_row_count = int(
        log_df.groupBy("user_id").count().agg(F.median("count")).first()[0]
    )
    for hot_key_rows in (0, median_row_count):
        assert_same_rows(
            number_interactions(log_df, hot_key_rows), number_interactions(log_df)
        )


def test_numbering_shuffles_once_without_hot_keys(spark, sample_dir):
    numbered_df = number_interactions(Tables(spark, sample_dir).interactions())
    numbered_df.collect()
    final_plan = get_physical_plan(numbered_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_gaps_are_computed_once_for_all_aggregation_passes(
    spark, sample_dir, workspace, monkeypatch
):
    calls = []
    log_df = Tables(spark, sample_dir).interactions()
    monkeypatch.setattr(
        matrix, "with_user_gaps", lambda df: calls.append(df) or gaps.with_user_gaps(df)
    )
    features = [
        feature
        for feature in all_features([])
        if feature.operand == "gap_by_user" and not feature.condition
    ]
    matrix.feature_matrix(log_df, None, features, workspace.stage)
    assert len(matrix.plan_aggregation_passes(features)) > len(calls) == 1


def test_timeline_has_rows_per_cutoff_and_day_not_per_second(spark, monkeypatch):
    timeline_dfs = []
    original_running_totals = ordered.running_totals
    monkeypatch.setattr(
        ordered,
        "running_totals",
        lambda df, *args: timeline_dfs.append(df) or original_running_totals(df, *args),
    )
    log_df = spark.range(100_000).selectExpr(
        "-id AS user_id", "1L AS step_id", "id AS timestamp", "'viewed' AS action"
    )
    visits_df = spark.range(3).selectExpr("1L AS step_id", "id * 45000 AS cutoff")
    stats_df = asof.with_step_statistics(
        visits_df, step_history(log_df, ["asof_rows", "asof_last_user"])
    )
    assert sorted(stats_df.collect()) == [
        (1, cutoff, cutoff + 1, -cutoff) for cutoff in (0, 45_000, 90_000)
    ]
    assert timeline_dfs[0].count() == 3 + 2
    assert not re.search(
        r"_piece#\d+, \d+\), ENSURE_REQUIREMENTS", get_physical_plan(stats_df)
    )


def test_statistics_match_per_second_timeline_for_any_busy_day_threshold(
    spark, awkward_dir, monkeypatch
):
    log_df = Tables(spark, awkward_dir).interactions()
    stat_names = asof.ASOF_MEASURES + asof.ASOF_USERS + asof.ASOF_ACTION_RANKS
    visits_df = asof.get_steps_before_cutoff(asof.summarize_step_visits(log_df))
    history = step_history(log_df, stat_names)
    per_second_df = asof.with_step_statistics(
        visits_df, history._replace(entries=history.changes, deal=None)
    )
    for busy_day_rows in (3, 1_000_000):
        monkeypatch.setattr(ordered, "BUSY_DAY_ROWS", busy_day_rows)
        assert_same_rows(
            asof.with_step_statistics(visits_df, step_history(log_df, stat_names)),
            per_second_df,
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_train_test_split_does_not_sort_or_recount_log(spark, awkward_dir, workspace):
    log_df = Tables(spark, awkward_dir).interactions()
    counts_df = workspace.stage(log_df.groupBy("user_id").count())
    assignments_df = workspace.stage(sampling.split_users(counts_df.select("user_id")))
    for split, split_df in sampling.split_train_test(
        log_df, assignments_df, counts_df
    ).items():
        assert not re.search(
            r"Sort \[user_id|partial_count", get_physical_plan(split_df)
        )
        assert_same_rows(
            split_df,
            log_df.join(
                assignments_df.filter(F.col("side") == split), "user_id"
            ).select(log_df.columns),
        )
