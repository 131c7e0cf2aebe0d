"""Backtest monthly retraining: score each month's new users with a model trained only on earlier months."""

import calendar
import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions.clock import to_utc_date, period_start
from finishline.models.forest import ForestSettings, fit_model
from finishline.operators.activity import (
    BASELINE_FEATURES,
    action_counts,
    merge_partial_counts,
    event_day,
)
from finishline.operators.early import early_rows_with_shared_cutoff
from finishline.operators.labels import LABEL, CompletionCriteria, class_sizes
from finishline.operators.matrices import union_tables
from finishline.operators.metrics import SCORE, roc_auc
from finishline.operators.skew import lookup_join
from finishline.schema import DAY
from finishline.session import map_concurrently
from finishline.sources.workspace import Workspace, scratch_space

MAX_CONCURRENT_MONTHS = 4


def _get_completion_times(
    interactions: DataFrame, criteria: CompletionCriteria
) -> DataFrame:
    """Return the time each user first met the completion criteria as ``finished_at``, or null if they never did."""
    solves = (
        interactions.filter(criteria.counts())
        .groupBy("user_id", "step_id")
        .agg(F.min("timestamp").alias("at"))
    )
    completion_time = F.get(F.sort_array(F.collect_list("at")), criteria.threshold)
    return solves.groupBy("user_id").agg(completion_time.alias("finished_at"))


def monthly_backtest(
    interactions: DataFrame,
    workspace: Workspace,
    window: int,
    criteria: CompletionCriteria,
    settings: ForestSettings,
) -> DataFrame:
    """Return each user's ``start_month``, score and label, with that month's training set counts and AUC.

    The logs are aggregated once into daily early-activity counts and completion times, from which each month's
    point-in-time training set is derived. Scores are null for a month whose training set is missing a class.
    """
    spark = interactions.sparkSession
    with scratch_space(spark) as scratch:
        early_df = early_rows_with_shared_cutoff(
            interactions, scratch.stage, window
        ).withColumn("start", F.col("cutoff") - window)
        start_month = F.trunc(to_utc_date("start"), "month").alias("start_month")
        day_cols = period_start("timestamp", DAY).alias("at"), event_day().alias(
            "active"
        )
        daily_counts = scratch.stage(
            early_df.groupBy("user_id", start_month, *day_cols).agg(*action_counts())
        )
        completions = scratch.stage(_get_completion_times(interactions, criteria))

        def build_dataset(counts: DataFrame, completion_times: DataFrame) -> DataFrame:
            users = merge_partial_counts(
                counts, ["user_id", "start_month"], F.col("active")
            )
            labelled = users.join(completion_times, "user_id", "left").withColumn(
                LABEL, F.col("finished_at").isNotNull()
            )
            return scratch.stage(labelled)

        all_users = build_dataset(daily_counts, completions)

        def backtest_month(month: datetime.date | None) -> DataFrame:
            as_of = F.lit(calendar.timegm(month.timetuple()) if month else None)
            train_df = build_dataset(
                daily_counts.filter(F.col("at") < as_of),
                completions.filter(F.col("finished_at") < as_of),
            )
            class_counts = dict(class_sizes(train_df).collect())
            cohort = all_users.filter(F.col("start_month").eqNullSafe(month))
            if len(class_counts) == 2:
                scored = fit_model(train_df, BASELINE_FEATURES, settings).score(cohort)
            else:
                scored = cohort.withColumn(SCORE, F.lit(None).cast("double"))
            count_exprs = (
                f"{sum(class_counts.values())}L AS known_users",
                f"{class_counts.get(True, 0)}L AS known_completed",
            )
            return scratch.stage(
                scored.selectExpr("user_id", "start_month", *count_exprs, LABEL, SCORE)
            )

        months = [
            row.start_month
            for row in all_users.select("start_month").distinct().collect()
        ]
        scores = union_tables(
            map_concurrently(
                spark, backtest_month, months or [None], at_once=MAX_CONCURRENT_MONTHS
            )
        )
        aucs = roc_auc(scores.dropna(subset=SCORE), ["start_month"]).selectExpr(
            "start_month", "auc AS month_auc"
        )
        scores_with_auc = lookup_join(
            scores, scratch.stage(aucs), ["start_month"], "left"
        )
        return workspace.write(
            "monthly_backtest", scores_with_auc.select(*scores.columns, "month_auc")
        )
