"""Data integrity audits. These count and list violations of the datasets' assumptions without failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.functions.actions import is_logged_action
from finishline.operators.early import own_log_cutoff, user_cutoffs
from finishline.operators.matrices import union_tables, union_cohorts
from finishline.operators.skew import lookup_join
from finishline.schema import EARLY_WINDOW, EVENT, LOG_ACTIONS, SCORING, TRAIN


def users_without_events(interactions: DataFrame) -> DataFrame:
    """Return the users who appear only in the submission log."""
    users = interactions.groupBy("user_id").agg(
        F.bool_or(F.col("log") == EVENT).alias("has_events")
    )
    return users.filter(~F.col("has_events")).select("user_id")


def find_overlapping_users(train: DataFrame, scoring: DataFrame) -> DataFrame:
    """Return the users present in both interaction logs, with their row count and first timestamp in each."""

    def aggregate_by_user(interactions: DataFrame, cohort: str) -> DataFrame:
        return interactions.groupBy("user_id").agg(
            F.count("*").alias(f"{cohort}_rows"),
            F.min("timestamp").alias(f"{cohort}_first"),
        )

    overlap = aggregate_by_user(train, TRAIN).join(
        aggregate_by_user(scoring, SCORING), "user_id"
    )
    return overlap.select(
        "user_id", "train_rows", "scoring_rows", "train_first", "scoring_first"
    )


def _aggregate_checks(df: DataFrame, **checks: Column) -> DataFrame:
    """Evaluate the violation count aggregates and unpivot them to one row per check."""
    totals = df.agg(
        *(
            F.coalesce(count, F.lit(0)).cast("long").alias(name)
            for name, count in checks.items()
        )
    )
    return totals.unpivot([], list(checks), "check_name", "violations")


def _run_row_checks(logs: DataFrame, course: DataFrame) -> DataFrame:
    is_valid_action = F.lit(False)
    for log, actions in LOG_ACTIONS.items():
        is_valid_action |= (F.col("log") == log) & F.col("action").isin(*actions)
    step_counts = logs.groupBy("step_id").agg(
        F.count("*").alias("rows"),
        F.count_if(is_valid_action).alias("expected"),
        F.count_if((F.col("cohort") == TRAIN) & is_logged_action("correct")).alias(
            "correct"
        ),
    )
    return _aggregate_checks(
        step_counts.join(
            course.select("step_id", F.lit(True).alias("listed")), "step_id", "left"
        ),
        no_correct_submission=(F.count_if(F.col("correct") > 0) == 0).cast("int"),
        unknown_actions=F.sum(F.col("rows") - F.col("expected")),
        unlisted_steps=F.sum(F.when(F.col("listed").isNull(), F.col("rows"))),
    )


def _run_user_checks(logs: DataFrame, features: DataFrame) -> DataFrame:
    is_train = F.col("cohort") == TRAIN
    is_log_row = F.col("log").isNotNull()
    users = (
        union_tables(
            [
                logs.select("cohort", "user_id", "log"),
                features.select("cohort", "user_id"),
            ]
        )
        .groupBy("user_id")
        .agg(
            F.bool_or(is_train & is_log_row).alias("trains"),
            F.bool_or(~is_train & is_log_row).alias("scored"),
            F.bool_or(is_train & F.col("log").eqNullSafe(EVENT)).alias("has_events"),
            F.bool_or(is_train & ~is_log_row).alias("has_features"),
            F.count_if(~is_log_row).alias("stored_rows"),
        )
    )
    return _aggregate_checks(
        users,
        users_without_events=F.count_if(F.col("trains") & ~F.col("has_events")),
        users_in_both_cohorts=F.count_if(F.col("trains") & F.col("scored")),
        users_without_features=F.count_if(F.col("trains") & ~F.col("has_features")),
        repeated_feature_keys=F.count_if(F.col("stored_rows") > 1),
    )


def count_violations(
    train: DataFrame,
    scoring: DataFrame,
    course: DataFrame,
    features: DataFrame,
    window: int = EARLY_WINDOW,
) -> DataFrame:
    """Return one row per check, with its ``violations`` count and an ``ok`` flag.

    ``train`` and ``scoring`` are interaction logs; ``features`` holds both cohorts' feature rows with their ``cohort``.
    """
    logs = union_cohorts({TRAIN: train, SCORING: scoring})
    cutoff_check = _aggregate_checks(
        lookup_join(scoring, user_cutoffs(scoring, window), ["user_id"]),
        scoring_rows_past_window=F.count_if(F.col("timestamp") > own_log_cutoff()),
    )
    checks = union_tables(
        [_run_row_checks(logs, course), _run_user_checks(logs, features), cutoff_check]
    )
    return checks.withColumn("ok", F.col("violations") == 0)
