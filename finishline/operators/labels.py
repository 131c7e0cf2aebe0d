"""The prediction target: whether a user completes the course. Labels are computed from the full history."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.errors import DataError
from finishline.functions.actions import is_logged_action
from finishline.schema import COMPLETION_THRESHOLD

LABEL = "completed"


@dataclass(frozen=True)
class CompletionCriteria:
    """A user completes the course by having ``target_action`` on more than ``threshold`` distinct steps.

    The action only counts in its expected source log, unless ``in_either_log`` is set.
    """

    target_action: str = "correct"
    threshold: int = COMPLETION_THRESHOLD
    in_either_log: bool = False

    def counts(self) -> Column:
        """Return a predicate matching the rows that count towards completion."""
        return (
            F.col("action") == self.target_action
            if self.in_either_log
            else is_logged_action(self.target_action)
        )

    def label(self, interactions: DataFrame) -> DataFrame:
        """Count each user's distinct qualifying steps as ``solved_steps`` and flag counts above the threshold."""
        solved = F.count_distinct(F.when(self.counts(), F.col("step_id"))).alias(
            "solved_steps"
        )
        return (
            interactions.groupBy("user_id")
            .agg(solved)
            .withColumn(LABEL, F.col("solved_steps") > self.threshold)
        )

    def require_possible(self, interactions: DataFrame) -> None:
        """Raise ``DataError`` if no row qualifies, which indicates the wrong log or a misspelt action."""
        if interactions.filter(self.counts()).isEmpty():
            raise DataError(
                f"no row is '{self.target_action}', so nobody could be labelled as finished"
            )


def label_users(
    interactions: DataFrame,
    threshold: int = COMPLETION_THRESHOLD,
    target_action: str = "correct",
) -> DataFrame:
    """Count each user's distinct steps with the target action as ``solved_steps`` and flag counts above ``threshold``."""
    return CompletionCriteria(target_action, threshold).label(interactions)


def completion_flags(
    interactions: DataFrame, criteria: CompletionCriteria = CompletionCriteria()
) -> DataFrame:
    """Return only ``user_id`` and the label for each user."""
    return criteria.label(interactions).select("user_id", LABEL)


def with_label(
    users: DataFrame,
    interactions: DataFrame,
    criteria: CompletionCriteria = CompletionCriteria(),
) -> DataFrame:
    """Add the label to a DataFrame with one row per user, reading only the interactions with the target action."""
    labels = completion_flags(interactions.filter(criteria.counts()), criteria)
    return users.join(labels, "user_id", "left").fillna({LABEL: False})


def class_sizes(labelled: DataFrame) -> DataFrame:
    """Count the rows per label value, including null. The result has at most three rows."""
    return labelled.groupBy(F.col(LABEL).cast("boolean").alias(LABEL)).agg(
        F.count("*").alias("class_size")
    )


def _own_class_size(sizes: Mapping[bool, int]) -> Column:
    return (
        F.when(F.col(LABEL), sizes.get(True))
        .when(~F.col(LABEL), sizes.get(False))
        .cast("long")
    )


def class_weights(sizes: Mapping[bool, int]) -> dict[bool, float]:
    """Compute balanced class weights: the mean row weight is 1 and every class has the same total weight."""
    return {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }


def class_weight(sizes: Mapping[bool, int]) -> Column:
    """Map each row's label to its weight from :func:`class_weights`."""
    weights = class_weights(sizes)
    return (
        F.when(F.col(LABEL), weights.get(True))
        .when(~F.col(LABEL), weights.get(False))
        .cast("double")
    )


def with_class_weights(labelled: DataFrame) -> DataFrame:
    """Add ``class_size`` and the :func:`class_weight` as ``weight``."""
    sizes = dict(class_sizes(labelled).dropna().collect())
    return labelled.withColumns(
        {"class_size": _own_class_size(sizes), "weight": class_weight(sizes)}
    )


def sweep_label_balance(
    interactions: DataFrame, target_actions: Sequence[str], thresholds: Sequence[int]
) -> DataFrame:
    """Compute the class balance for every combination of target action (in either log) and threshold in one pass."""
    action = F.col("action")
    step_flags = interactions.groupBy(
        "user_id", F.when(action.isin(*target_actions), F.col("step_id"))
    ).agg(*(F.bool_or(action == target).alias(target) for target in target_actions))
    steps_per_user = step_flags.groupBy("user_id").agg(
        *(F.count_if(target).alias(target) for target in target_actions)
    )
    combinations = [
        F.struct(
            F.lit(target).alias("target_action"),
            F.lit(threshold).alias("threshold"),
            F.count_if(F.col(target) > threshold).alias("positives"),
            F.count_if(F.col(target) <= threshold).alias("negatives"),
        )
        for target in target_actions
        for threshold in thresholds
    ]
    return (
        steps_per_user.agg(F.array(*combinations).alias("choices"))
        .select(F.inline("choices"))
        .withColumn(
            "positive_share",
            F.try_divide("positives", F.col("positives") + F.col("negatives")),
        )
    )
