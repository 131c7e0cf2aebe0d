"""Step pass rates and difficulty-weighted scores for steps passed in the early window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.functions.actions import (
    action_bit,
    action_rank,
    has_action,
    known_action,
)
from finishline.operators.early import early_rows, filter_to_cutoff, user_cutoffs
from finishline.operators.interactions import get_distinct_users
from finishline.operators.skew import collect_bounded, lookup_join
from finishline.schema import ACTIONS, EARLY_WINDOW

MAX_MATRIX_STEPS = 100_000


def pass_rate(passed_col: str = "passed", discovered_col: str = "discovered") -> Column:
    """Return a step's weight: users who passed divided by users who discovered, or null if either is null or 0."""
    return F.try_divide(F.nullifzero(passed_col), discovered_col)


def funnel(interactions: DataFrame) -> DataFrame:
    """Count each step's distinct users per action (null if there are none) and add ``step_weight``."""
    return (
        interactions.groupBy("step_id", "user_id")
        .agg(F.bit_or(action_bit()).alias("actions"))
        .groupBy("step_id")
        .agg(
            *(
                F.sum(F.when(has_action("actions", action), 1)).alias(action)
                for action in ACTIONS
            )
        )
        .withColumn("step_weight", pass_rate())
    )


def approximate_funnel(
    interactions: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimate the funnel with HyperLogLog, shuffling a sketch per step and action instead of user IDs.

    ``relative_error`` is an estimate's relative standard deviation. The ``interactions`` column is an exact row count.
    Unlike those of ``hll_sketch_agg``, these estimates do not depend on row order or partitioning.
    """
    estimates = interactions.groupBy("step_id", action_rank().alias("rank")).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("user_id", relative_error).alias("users"),
    )
    user_count = F.greatest("users", F.lit(1))
    return (
        estimates.groupBy("step_id")
        .agg(
            F.sum("rows").alias("interactions"),
            *(
                F.max(F.when(F.col("rank") == rank, user_count)).alias(action)
                for rank, action in enumerate(ACTIONS)
            ),
        )
        .withColumn("step_weight", pass_rate())
    )


def step_weights(interactions: DataFrame) -> DataFrame:
    """Return the pass rate of every step in the log."""
    return funnel(interactions).select("step_id", "step_weight")


def early_step_counts(interactions: DataFrame, window: int = EARLY_WINDOW) -> DataFrame:
    """Count each action per user and step in the early window. Unknown actions are counted in ``other_rows``."""
    return (
        early_rows(interactions, window)
        .groupBy("user_id", "step_id")
        .agg(
            *(
                F.count_if(F.col("action") == action).alias(action)
                for action in ACTIONS
            ),
            F.count_if(known_action().isNull()).alias("other_rows"),
        )
    )


def count_passes(early_interactions: DataFrame) -> DataFrame:
    """Count ``passed`` events per user, step and ``cutoff``. The input must already be filtered to the cutoff."""
    passes = early_interactions.filter(F.col("action") == "passed")
    return passes.groupBy("user_id", "step_id", "cutoff").agg(
        F.count("*").alias("passed")
    )


def early_passes(interactions: DataFrame, window: int = EARLY_WINDOW) -> DataFrame:
    """Count ``passed`` events per user and step in the early window, and include the user's ``cutoff``."""
    passes = interactions.filter(F.col("action") == "passed")
    cutoffs = user_cutoffs(interactions, window).select("user_id", "cutoff")
    return count_passes(filter_to_cutoff(passes, cutoffs))


def pass_score() -> Column:
    """Return the pass count divided by the step weight, so harder steps score higher, or 0 if there is no weight."""
    return F.coalesce(F.try_divide("passed", "step_weight"), F.lit(0.0))


def _score_passes(passes: DataFrame, weights: DataFrame) -> DataFrame:
    weighted_passes = lookup_join(passes, weights, ["step_id"], "left")
    return weighted_passes.select(
        "user_id", "step_id", "passed", "step_weight", pass_score().alias("score")
    )


def step_scores(
    interactions: DataFrame, weights: DataFrame, window: int = EARLY_WINDOW
) -> DataFrame:
    """Score every step that a user passed in the early window.

    ``weights`` may come from another cohort and should ideally be materialized.
    """
    return _score_passes(early_passes(interactions, window), weights)


def distinct_steps(df: DataFrame, max_steps: int = MAX_MATRIX_STEPS) -> list[int]:
    """Return the sorted distinct step IDs to use as matrix columns. Raises ``DataError`` above ``max_steps`` steps."""
    step_rows = collect_bounded(
        df.select("step_id").distinct(), max_steps, "steps for a dense matrix"
    )
    return sorted(row.step_id for row in step_rows)


def score_name(step_id: int) -> str:
    """Return the feature name for a step's score."""
    return f"score_{step_id}"


def score_matrix(
    interactions: DataFrame,
    weights: DataFrame,
    steps: Sequence[int],
    window: int = EARLY_WINDOW,
) -> DataFrame:
    """Build a ``scores`` array for every user in the log, with one element for each of ``steps``.

    The column's metadata lists the feature names in the same order under ``features``.
    """
    return dense_scores(
        get_distinct_users(interactions),
        early_passes(interactions, window),
        weights,
        steps,
    )


def dense_scores(
    users: DataFrame, passes: DataFrame, weights: DataFrame, steps: Sequence[int]
) -> DataFrame:
    """Build the :func:`score_matrix` for the given users from their early-window ``passes``."""
    step_ids = F.expr(
        f"cast(array({', '.join(str(int(step)) for step in steps)}) as array<bigint>)"
    )
    scores_by_user = (
        _score_passes(passes.filter(F.col("step_id").isin(list(steps))), weights)
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step_id", "score"))).alias(
                "earned"
            )
        )
    )
    scores = F.transform(
        step_ids, lambda step: F.coalesce(F.try_element_at("earned", step), F.lit(0.0))
    )
    scores_with_metadata = scores.alias(
        "scores", metadata={"features": [score_name(step) for step in steps]}
    )
    return users.join(scores_by_user, "user_id", "left").select(
        "user_id", scores_with_metadata
    )


def expand_score_columns(
    matrix: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Expand the ``scores`` array into one column per step. Any ``names`` beyond the last step are filled with 0."""
    if names is None:
        names = matrix.schema["scores"].metadata["features"]
    return matrix.selectExpr(
        "user_id",
        *(
            f"coalesce(get(scores, {index}), 0D) AS `{name}`"
            for index, name in enumerate(names)
        ),
    )
