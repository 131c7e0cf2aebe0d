"""Tests that streaming jobs converge to the batch result regardless of arrival order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from finishline.datasets import Recipe
from finishline.functions.actions import action_rank, known_action
from finishline.functions.clock import to_utc_date
from finishline.operators.activity import baseline_features
from finishline.operators.early import LOG_CUTOFFS, user_cutoffs
from finishline.operators.labels import label_users
from finishline.operators.steps import funnel
from finishline.plans import activity, ingest, live
from finishline.schema import HOUR
from finishline.sources.tables import Tables
from finishline.streaming import jobs
from finishline.streaming.sources import log_stream
from tests import made_up
from tests.compare import assert_same_rows, run_sql

NUM_BATCHES = 3


@pytest.fixture
def arrived_dir(tmp_path):
    """Write each edge-case table as a single-file streaming source directory and return the parent path."""
    for name, table in made_up.generate_edge_case_tables().items():
        made_up.write_tables(tmp_path / f"{name}.parquet", {"all": table})
    return str(tmp_path)


@pytest.fixture
def replay(spark, tmp_path):
    """Run a job after each batch of files, deleting one commit to simulate a crash so Spark replays that batch."""
    tables = made_up.generate_edge_case_tables()
    input_dir = tmp_path / "inbox"
    work_dir = tmp_path / "work"
    made_up.write_tables(input_dir, {"course_steps": tables.pop("course_steps")})

    def run_job(job, *args):
        for batch_id in range(NUM_BATCHES):
            for name, table in tables.items():
                (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
                row_indices = list(range(batch_id, table.num_rows, NUM_BATCHES))
                # Redeliver one archive with the same delivery ID in every batch.
                row_indices += [1] if name == "log_archives" else []
                pq.write_table(
                    table.take(row_indices),
                    input_dir / f"{name}.parquet" / f"wave-{batch_id}.parquet",
                )
            result_df = job(spark, str(input_dir), str(work_dir), *args)
            if batch_id == 1:
                for commit_file in list(work_dir.glob("live/*/progress/commits/*1*")):
                    commit_file.unlink()
        return result_df

    return run_job


def test_user_summary_matches_batch(spark, awkward_dir, replay):
    assert_same_rows(
        replay(live.refresh_user_summary), activity.user_summary(spark, awkward_dir)
    )


def test_baseline_features_match_batch(spark, awkward_dir, replay):
    log_df = Tables(spark, awkward_dir).interactions()
    expected_df = baseline_features(log_df).join(
        user_cutoffs(log_df).drop("cutoff"), "user_id"
    )
    assert_same_rows(replay(live.refresh_baseline_features), expected_df)


def test_completions_match_reference_sql(awkward_dir, replay):
    completions_sql = """
        SELECT user_id, count(*) AS solved_steps, list(time ORDER BY time)[41] AS completed_at
        FROM (SELECT user_id, step_id, min(timestamp) AS time FROM step_submissions
              WHERE submission_status = 'correct' GROUP BY ALL)
        GROUP BY user_id HAVING count(*) > 40"""
    expected = run_sql(completions_sql, awkward_dir)
    assert expected.num_rows
    assert_same_rows(replay(live.refresh_completions), expected)


def test_step_weights_match_batch(spark, awkward_dir, replay):
    tables = Tables(spark, awkward_dir)
    result_df = replay(live.refresh_step_weights)
    expected_df = funnel(tables.interactions().filter("log = 'event'")).join(
        tables.course(), "step_id", "left"
    )
    assert_same_rows(result_df, expected_df.select(*result_df.columns))


def test_archive_ingest_matches_batch(spark, awkward_dir, replay):
    derived_columns = {
        "action": known_action(),
        "action_rank": action_rank(),
        "day": to_utc_date("timestamp"),
    }
    expected_df = (
        ingest.read_zipped_logs(spark, awkward_dir)
        .drop("member")
        .withColumns(derived_columns)
    )
    assert_same_rows(replay(live.refresh_archive_table), expected_df)


def test_custom_window_or_threshold_does_not_reuse_default_state(
    spark, arrived_dir, workspace
):
    log_df = Tables(spark, arrived_dir).interactions()
    dirs = (arrived_dir, workspace.root)
    two_days_df = live.refresh_baseline_features(spark, *dirs).drop(*LOG_CUTOFFS)
    first_hour_df = live.refresh_baseline_features(spark, *dirs, window=HOUR).drop(
        *LOG_CUTOFFS
    )
    assert not first_hour_df.exceptAll(two_days_df).isEmpty()
    assert_same_rows(first_hour_df, baseline_features(log_df, HOUR))

    default_threshold_df = live.refresh_completions(spark, *dirs)
    low_threshold_df = live.refresh_completions(spark, *dirs, threshold=1).select(
        "user_id", "solved_steps"
    )
    assert low_threshold_df.count() > default_threshold_df.count()
    assert_same_rows(
        low_threshold_df,
        label_users(log_df, 1).filter("completed").select(low_threshold_df.columns),
    )


def test_running_query_deduplicates_users_across_micro_batches(
    spark, awkward_dir, tmp_path, workspace
):
    tables = Tables(spark, awkward_dir)
    tables.log("event").repartition(4, F.col("timestamp")).write.parquet(
        str(tmp_path / "events")
    )
    event_stream = log_stream(
        spark, str(tmp_path / "events"), "event", files_per_batch=1
    )
    job = jobs.track_step_weights(event_stream, tables.course(), workspace)
    query = job.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    columns = ["step_id", "discovered", "passed", "step_weight"]
    assert (
        len(job.table.batches())
        == len(list(Path(tmp_path, "events").glob("part-*")))
        == 4
    )
    expected_df = funnel(tables.interactions().filter("log = 'event'"))
    assert_same_rows(job.table.read().select(columns), expected_df.select(columns))
