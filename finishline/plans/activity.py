"""Per-user activity jobs: time windows, counts, labels, ratios and gaps between interactions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.functions.clock import calendar_parts, time_to_cutoff
from finishline.functions.ratios import ratio_columns
from finishline.operators import activity, early, gaps, integrity, labels
from finishline.operators.activity import BASELINE_FEATURES
from finishline.operators.asof import user_features_at
from finishline.operators.interactions import number_interactions, with_time_columns
from finishline.operators.labels import CompletionCriteria
from finishline.operators.matrices import feature_quantiles, union_cohorts
from finishline.schema import EARLY_WINDOW, LOG_NUMBERS, SCORING, TRAIN
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace

log = logging.getLogger(__name__)


def _report_users_without_events(users: DataFrame, workspace: Workspace) -> None:
    name = "users_without_events"
    if count := workspace.write(name, users.select("user_id")).count():
        log.warning(
            "%d users have submissions but no events; they are listed in %s",
            count,
            workspace.path(name),
        )


def baseline_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    window: int = EARLY_WINDOW,
    completion: CompletionCriteria = CompletionCriteria(),
) -> DataFrame:
    """Build each training user's early-window features (first two days by default) and completion label.

    The result is written to ``labelled_baseline``. The job fails if the cutoff filter would drop a user. Users
    with submissions but no events are kept and listed in ``users_without_events``.
    """
    interactions = Tables(spark, data_dir).interactions()
    workspace = Workspace.open(spark, work_dir)
    dataset = workspace.write(
        "labelled_baseline",
        activity.labelled_baseline(interactions, window, completion),
    )
    _report_users_without_events(dataset.filter(F.col("day") == 0), workspace)
    return dataset


def completion_labels(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    completion: CompletionCriteria = CompletionCriteria(),
) -> DataFrame:
    """Count the distinct steps each training user solved and label whether they completed the course.

    Fails if there are no correct submissions. Users without events are listed in ``users_without_events``.
    """
    interactions = Tables(spark, data_dir).interactions()
    completion.require_possible(interactions)
    _report_users_without_events(
        integrity.users_without_events(interactions), Workspace.open(spark, work_dir)
    )
    return completion.label(interactions)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training users who did and did not complete the course."""
    return labels.class_sizes(
        labels.completion_flags(Tables(spark, data_dir).interactions())
    )


def label_balance_sweep(
    spark: SparkSession,
    data_dir: str,
    target_actions: Sequence[str] = ("correct", "passed"),
    thresholds: Sequence[int] = (10, 20, 30, 40, 50),
) -> DataFrame:
    """Compute the class balance for each target action and threshold, to help choose the completion criteria."""
    return labels.sweep_label_balance(
        Tables(spark, data_dir).interactions(), target_actions, thresholds
    )


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's full history into one row: last event time, counts per action and active days."""
    return activity.summarize_users(Tables(spark, data_dir).interactions())


def progress_ratios(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    window: int = EARLY_WINDOW,
) -> DataFrame:
    """Compute 18 ratio features from each user's early-window counts, covering success rate, engagement and pace."""
    interactions = Tables(spark, data_dir).interactions()
    workspace = Workspace.open(spark, work_dir)
    early_interactions = early.early_rows_with_shared_cutoff(
        interactions, workspace.stage, window
    )
    return activity.summarize_users(early_interactions).select(
        "user_id", *ratio_columns()
    )


def multi_window_features(
    spark: SparkSession, data_dir: str, window_days: Sequence[int] = (1, 2, 3, 7, 14)
) -> DataFrame:
    """Compute the baseline counts for several window lengths, to assess the value of a longer observation window."""
    return activity.features_per_window(
        Tables(spark, data_dir).interactions(), window_days
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate baseline feature quantiles per cohort, to detect drift before relying on predictions."""
    return union_cohorts(
        {
            cohort: feature_quantiles(
                activity.baseline_features(interactions), BASELINE_FEATURES, percents
            )
            for cohort, interactions in Tables(spark, data_dir).cohorts().items()
        }
    )


def first_two_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each log to each user's first two days in that log. Fails if the filter would drop a user."""
    return early.early_rows_per_log(Tables(spark, data_dir).interactions())


def cutoff_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's inclusive feature cutoff time and the number of rows it excludes."""
    cohorts = Tables(spark, data_dir).cohorts()
    return union_cohorts(
        {
            cohort: early.summarize_cutoffs(interactions)
            for cohort, interactions in cohorts.items()
        }
    )


def interaction_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return early-window interactions with calendar features and the time remaining until the user's cutoff."""
    early_interactions = early.early_rows(Tables(spark, data_dir).interactions())
    time_features = {**calendar_parts(), **time_to_cutoff()}
    return early_interactions.withColumns(time_features).select(
        *LOG_NUMBERS, "action", *time_features
    )


def interaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interaction with the time since the user's previous one, overall and on the same step."""
    return gaps.with_user_gaps(Tables(spark, data_dir).interactions()).select(
        *LOG_NUMBERS, "action", *gaps.GAPS
    )


def build_interaction_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write both logs to a single sorted ``interactions`` table with sequence numbers. Reruns overwrite it."""
    interactions = with_time_columns(
        number_interactions(Tables(spark, data_dir).interactions())
    )
    return Workspace.open(spark, work_dir).write("interactions", interactions)


def features_at_requested_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time count and recency features for each requested user and cutoff."""
    tables = Tables(spark, data_dir)
    return user_features_at(tables.cutoff_requests(), tables.interactions())


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users in both the training and scoring cohorts, whose predictions would be affected by label leakage."""
    tables = Tables(spark, data_dir)
    return integrity.find_overlapping_users(
        tables.interactions(TRAIN), tables.interactions(SCORING)
    )


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of eight data quality checks on the logs, course and stored features, without failing."""
    tables = Tables(spark, data_dir)
    user_ids = union_cohorts(
        {
            cohort: table.select("user_id")
            for cohort, table in tables.stored_cohorts().items()
        }
    )
    return integrity.count_violations(
        tables.interactions(TRAIN),
        tables.interactions(SCORING),
        tables.course(),
        user_ids,
    )
