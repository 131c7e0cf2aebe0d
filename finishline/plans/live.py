"""Incremental jobs for input tables stored as directories that continually receive new Parquet files.

Each call resumes a streaming job from its checkpoint in ``work_dir``, processes any new files, stops,
and returns the job's output table. Schedule it as often as the table needs refreshing. To run a job
continuously or read from another source, see ``finishline.streaming.jobs``.

State is only valid for the window or threshold it was built with, so each configuration has separate state.
"""

from pyspark.sql import DataFrame, SparkSession

from finishline.datasets import get_settings_workspace, load_model_window
from finishline.operators.labels import CompletionCriteria
from finishline.relational.definitions import FeatureOptions
from finishline.schema import (
    COMPLETION_THRESHOLD,
    EARLY_WINDOW,
    EVENT,
    LOGS,
    SCORING,
    SUBMISSION,
    TRAIN,
)
from finishline.sources.tables import LOG_TABLES, Tables
from finishline.sources.workspace import Workspace
from finishline.streaming import jobs
from finishline.streaming.sources import archive_stream, log_stream


def _read_stream(
    spark: SparkSession, data_dir: str, log: str, cohort: str = TRAIN
) -> DataFrame:
    return log_stream(spark, f"{data_dir}/{LOG_TABLES[cohort, log]}.parquet", log)


def _open_workspace(
    spark: SparkSession,
    work_dir: str,
    name: str,
    *settings: FeatureOptions | CompletionCriteria,
) -> Workspace:
    return get_settings_workspace(Workspace.open(spark, work_dir), *settings).child(
        f"live/{name}"
    )


def _run_and_read(job: jobs.StreamJob) -> DataFrame:
    job.catch_up()
    return job.table.read()


def refresh_archive_table(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Ingest newly delivered archives into the stored interaction table, processing each delivery once."""
    archives = archive_stream(spark, f"{data_dir}/log_archives.parquet")
    return _run_and_read(
        jobs.ingest_archives(archives, _open_workspace(spark, work_dir, "interactions"))
    )


def refresh_user_summary(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Incrementally update each user's action counts, active days and last event time."""
    streams = (_read_stream(spark, data_dir, log) for log in LOGS)
    return _run_and_read(
        jobs.track_user_summary(
            *streams, _open_workspace(spark, work_dir, "user_summary")
        )
    )


def refresh_baseline_features(
    spark: SparkSession, data_dir: str, work_dir: str, window: int = EARLY_WINDOW
) -> DataFrame:
    """Incrementally update the early-window features, correcting windows shifted by late-arriving data."""
    streams = (_read_stream(spark, data_dir, log) for log in LOGS)
    workspace = _open_workspace(
        spark, work_dir, "baseline_features", FeatureOptions(window)
    )
    return _run_and_read(jobs.track_baseline_features(*streams, workspace, window))


def refresh_completions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    threshold: int = COMPLETION_THRESHOLD,
) -> DataFrame:
    """Incrementally update the table of users who completed the course and their completion times."""
    submissions = _read_stream(spark, data_dir, SUBMISSION)
    workspace = _open_workspace(
        spark, work_dir, "completions", CompletionCriteria(threshold=threshold)
    )
    return _run_and_read(jobs.track_completions(submissions, workspace, threshold))


def refresh_step_weights(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Incrementally update each step's pass rate."""
    events = _read_stream(spark, data_dir, EVENT)
    course = Tables(spark, data_dir).course()
    return _run_and_read(
        jobs.track_step_weights(
            events, course, _open_workspace(spark, work_dir, "step_weights")
        )
    )


def refresh_predictions(
    spark: SparkSession, data_dir: str, work_dir: str, model_path: str
) -> DataFrame:
    """Rescore users in the scoring cohort who have new rows, using a saved baseline model."""
    streams = (_read_stream(spark, data_dir, log, SCORING) for log in LOGS)
    workspace = _open_workspace(
        spark,
        work_dir,
        "predictions",
        FeatureOptions(load_model_window(spark, model_path)),
    )
    return _run_and_read(jobs.score_new_users(*streams, model_path, workspace))
