"""Per-user activity features: action counts and active days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.functions.actions import is_logged_action
from finishline.functions.clock import period_number
from finishline.operators.early import early_rows, early_rows_per_log
from finishline.operators.labels import CompletionCriteria, with_label
from finishline.operators.skew import spread
from finishline.schema import ACTIONS, DAY, EARLY_WINDOW, EVENT

BASELINE_FEATURES = (*ACTIONS, "day")


def action_counts() -> list[Column]:
    """Return aggregate expressions that count each action in its source log, including duplicate rows."""
    return [F.count_if(is_logged_action(action)).alias(action) for action in ACTIONS]


def event_day() -> Column:
    """Return an event's UTC day number. Null for submissions, which do not count towards active days."""
    return F.when(F.col("log") == EVENT, period_number("timestamp", DAY))


def last_event_time() -> Column:
    """Return an aggregate expression for the latest event timestamp, null if there are no events."""
    return F.max(F.when(F.col("log") == EVENT, F.col("timestamp"))).alias(
        "last_timestamp"
    )


def summarize_users(interactions: DataFrame) -> DataFrame:
    """Compute each user's last event time, six action counts and ``day``, the number of dates with an event."""
    return interactions.groupBy("user_id").agg(
        last_event_time(), *action_counts(), F.count_distinct(event_day()).alias("day")
    )


def baseline_features(interactions: DataFrame, window: int = EARLY_WINDOW) -> DataFrame:
    """Compute the seven baseline features over each user's early window in each log."""
    return summarize_users(early_rows_per_log(interactions, window)).select(
        "user_id", *BASELINE_FEATURES
    )


def labelled_baseline(
    interactions: DataFrame,
    window: int = EARLY_WINDOW,
    completion: CompletionCriteria = CompletionCriteria(),
) -> DataFrame:
    """Return the baseline features with the label, which is derived from the full log."""
    return with_label(baseline_features(interactions, window), interactions, completion)


def merge_partial_counts(
    partial_counts: DataFrame, keys: Sequence[str], day: Column
) -> DataFrame:
    """Aggregate partial action counts, each covering part of a ``day``, into the baseline features."""
    return partial_counts.groupBy(*keys).agg(
        *(F.sum(action).alias(action) for action in ACTIONS),
        F.count_distinct(day).alias("day")
    )


def features_per_window(
    interactions: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Compute the baseline features for several window lengths, each starting at the user's first row in either log.

    The log is pre-aggregated by elapsed day, and only those counts are exploded per window. They are first
    repartitioned by user, with a partition count that scales with the log size, so the exploded rows need no shuffle.
    """
    windows = sorted(set(window_days))
    max_window_seconds = max(window_days) * DAY
    days_needed = F.ceil(
        (F.col("timestamp") - F.col("cutoff") + max_window_seconds) / DAY
    )
    daily_counts = (
        early_rows(interactions, max_window_seconds)
        .groupBy(
            "user_id", days_needed.alias("days_needed"), event_day().alias("event_day")
        )
        .agg(*action_counts())
    )
    exploded_counts = (
        spread(daily_counts, "user_id", growth=len(windows))
        .withColumn("window_days", F.explode(F.lit(windows)))
        .filter(F.col("days_needed") <= F.col("window_days"))
    )
    return merge_partial_counts(
        exploded_counts, ["user_id", "window_days"], F.col("event_day")
    )
