"""Tests that skew-aware operators match their naive equivalents and that query plans scale to large inputs."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from finishline.errors import DataError
from finishline.operators import gaps, skew
from finishline.operators.activity import labelled_baseline
from finishline.operators.asof import step_history, with_step_statistics
from finishline.operators.early import early_rows
from finishline.operators.interactions import number_interactions
from finishline.operators.ordered import running_totals, totals_asof
from finishline.operators.steps import step_scores
from finishline.plans import activity, series, steps
from finishline.relational.visits import early_visits
from finishline.session import create_small_dataframe
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace
from tests import made_up
from tests.compare import assert_same_rows, rows_by_key, collect_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark, without_broadcasts):
    """Return a skewed DataFrame (a third of its keys are 0, some are null) and a lookup table missing a few keys."""
    skewed_df = spark.range(3_000, numPartitions=6).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 7) AS key"
    )
    return skewed_df, spark.range(490).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys", [3, 10_000])
def test_lookup_join_matches_plain_join_for_any_hot_key_limit(
    lopsided, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    skewed_df, lookup_df = lopsided
    assert_same_rows(
        skew.lookup_join(skewed_df, lookup_df, ["key"], how, hot_key_rows=2),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_key_rows_stay_distributed_across_partitions(lopsided):
    joined_df = skew.lookup_join(*lopsided, ["key"], hot_key_rows=100).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row["task"] for row in collect_rows(joined_df) if row["key"] == 0}) == 6


def test_hot_keys_are_counted_once_for_both_join_branches(lopsided):
    joined_df = skew.lookup_join(*lopsided, ["key"], "left", hot_key_rows=100)
    joined_df.collect()
    assert (
        get_physical_plan(joined_df)
        .partition("== Initial Plan ==")[0]
        .count("partial_count")
        == 1
    )


def test_only_small_tables_are_broadcast(spark):
    assert skew.fits_broadcast(spark.range(1_000))
    assert not skew.fits_broadcast(spark.range(10**9))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(skew.collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(DataError, match="at most 4 things"):
        skew.collect_bounded(spark.range(5), 4, "things")


def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (key, ts, rng.randrange(-9, 9))
        for key in "ab"
        for ts in sorted(rng.sample(range(-50, 200), 40))
    ]
    df = create_small_dataframe(
        spark, rows, "key string, time bigint, total bigint"
    ).withColumn("peak", F.col("total"))
    result_df = running_totals(
        df,
        ["key"],
        ["time"],
        F.floor(F.col("time") / 7),
        {"total": F.sum, "peak": F.max},
    )
    for key in "ab":
        values = [value for row_key, _, value in rows if row_key == key]
        actual = collect_rows(result_df.filter(F.col("key") == key).orderBy("time"))
        assert [row["total"] for row in actual] == list(accumulate(values))
        assert [row["peak"] for row in actual] == list(accumulate(values, max))


def test_totals_asof_before_at_and_long_after_changes(spark):
    rows = [
        (1, 10, 1, 9),
        (1, 20, 2, 3),
        (1, 20, 4, 5),
        (1, 30, 8, None),
        (2, 0, 99, 99),
    ]
    changes_df = create_small_dataframe(
        spark, rows, "key int, timestamp bigint, amount bigint, mark bigint"
    )
    timestamps_df = create_small_dataframe(
        spark, [(1, ts) for ts in (9, 10, 20, 20, 500)], "key int, timestamp bigint"
    )
    totals = rows_by_key(
        totals_asof(
            changes_df,
            timestamps_df,
            "key",
            {"amount": F.sum},
            ["mark"],
            block_seconds=8,
        ),
        "timestamp",
    )
    assert {ts: (row["amount"], row["mark"]) for ts, row in totals.items()} == {
        9: (None, None),
        10: (1, 9),
        20: (7, 5),
        500: (15, 5),
    }


def test_large_duplicate_group_preserves_all_rows(spark):
    num_copies = 2 * skew.COPIES_PER_CHUNK + 17
    log_df = made_up.interactions(
        spark,
        [(1, 10, 0, "viewed"), (1, 10, 5_000, "viewed"), (1, 10, 5_007, "passed")],
    )
    copy_indices = F.sequence(
        F.lit(1),
        F.when(
            F.col("timestamp") == made_up.START_TIMESTAMP + 5_000, num_copies
        ).otherwise(1),
    )
    log_df = log_df.withColumn("copy", F.explode(copy_indices)).drop("copy")

    seq_stats = (
        number_interactions(log_df)
        .agg(F.count("*"), F.count_distinct("seq"), F.max("seq"))
        .first()
    )
    assert tuple(seq_stats) == (num_copies + 2,) * 3
    gap_counts = gaps.with_user_gaps(log_df).groupBy(*gaps.GAPS).count().collect()
    assert set(map(tuple, gap_counts)) == {
        (None, None, 1),
        (5_000, 5_000, 1),
        (0, 0, num_copies - 1),
        (7, 7, 1),
    }


def test_shared_cutoff_triggers_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_df = made_up.interactions(
        session, [(user, 10, 0, "viewed") for user in range(20_000)]
    )
    result_df = with_step_statistics(
        early_visits(early_rows(log_df)), step_history(log_df, ["asof_users"])
    )
    assert {row.asof_users for row in result_df.collect()} == {20_000}
    assert "skew=true" in get_physical_plan(result_df)


def test_label_pushes_down_correct_submission_filter(spark, sample_dir):
    labelled_df = labelled_baseline(Tables(spark, sample_dir).interactions())
    assert "EqualTo(submission_status,correct)" in get_physical_plan(labelled_df)


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_step_is_scored_across_multiple_partitions(spark):
    log_df = spark.range(150_000).selectExpr(
        "'event' AS log",
        "id AS user_id",
        "if(id % 10 = 0, id % 7 + 2, 1) AS step_id",
        "id AS timestamp",
        "'passed' AS action",
    )
    scores_df = step_scores(
        log_df, spark.range(9).selectExpr("id AS step_id", "0.5D AS step_weight")
    )
    partition_counts = (
        scores_df.groupBy(F.spark_partition_id(), "step_id", "score").count().collect()
    )
    assert {row.score for row in partition_counts} == {2.0} and sum(
        row["count"] for row in partition_counts
    ) == 150_000
    assert max(row["count"] for row in partition_counts) < 100_000


@pytest.mark.usefixtures("without_broadcasts")
def test_single_second_burst_is_split_into_blocks_without_changing_gaps(
    spark, workspace, monkeypatch
):
    captured_dfs = []
    original_predecessors = gaps.predecessors
    monkeypatch.setattr(
        gaps,
        "predecessors",
        lambda df, *args: captured_dfs.append(df) or original_predecessors(df, *args),
    )
    users = [user**3 for user in range(3_000)]
    burst = [(user, 10, 0, "viewed") for user in users]
    log_df = made_up.interactions(
        spark, [(-1, 10, -70, "viewed"), *burst, (-2, 10, 1, "viewed")]
    )
    gaps_df = gaps.with_traffic_gaps(log_df, workspace.stage, burst_rows=100)
    expected = [(-1, None, None), (0, 70, -1), (-2, 1, users[-1])]
    expected += [
        (user, 0, previous_user) for previous_user, user in zip(users, users[1:])
    ]
    assert set(
        map(
            tuple,
            gaps_df.select("user_id", "gap_seconds", "previous_user_id").collect(),
        )
    ) == set(expected)
    assert captured_dfs[0].groupBy("block").count().agg(F.max("count")).first()[0] < 30


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job, most",
    [
        (steps.step_stats_asof, 4),
        (steps.approx_step_stats_asof, 4),
        (activity.progress_ratios, 3),
    ],
)
def test_log_scans_per_job_are_bounded(spark, sample_dir, monkeypatch, job, most):
    output_dfs, original_write = [], Workspace.write
    monkeypatch.setattr(
        Workspace,
        "write",
        lambda self, name, df: output_dfs.append(df) or original_write(self, name, df),
    )
    output_dfs.append(job(spark, sample_dir))
    num_scans = 0
    for df in output_dfs:
        df.collect()
        final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
        num_scans += len(
            re.findall(r"FileScan parquet \[[^\]]*\].*step_events", final_plan)
        )
    assert 2 <= num_scans <= most
