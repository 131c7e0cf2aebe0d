"""Visits: early-window rows pre-aggregated to one row per user and step.

Course attributes and step statistics are constant within a visit. Joining and aggregating visits,
weighted by row count, gives the same features from far less data. It also limits skew, since a user
has at most one visit per course step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions.actions import UNKNOWN_RANK, action_order
from finishline.relational.definitions import Condition

# SQL templates for the per-visit aggregates. ``age`` is the number of seconds from a row to the cutoff.
_TOTALS = {
    "rows": "sum(if({age} IS NULL, NULL, 1))",
    "oldest": "max({age})",
    "newest": "min({age})",
    "age_sum": "sum({age})",
    "age_variance": "var_pop({age})",
}
VISIT_TOTALS = tuple(_TOTALS)


def total_column(total: str, condition: Condition | None) -> str:
    """Return the column name of a visit total filtered by the condition. The column is null if no rows match."""
    return f"{total}__{condition.slug}" if condition else total


def early_visits(
    early_df: DataFrame, conditions: Sequence[Condition] = ()
) -> DataFrame:
    """Compute ``VISIT_TOTALS`` per ``user_id``, ``step_id`` and ``cutoff``, unfiltered and for each action condition.

    ``recency`` is a sort key that orders a user's visits by the timestamp and action rank of their last rows.
    """
    age_exprs = {None: "age"}
    age_exprs.update(
        {
            item: f"if(action = '{item.value}', age, NULL)"
            for item in conditions
            if item.kind == "action"
        }
    )
    agg_exprs = [
        F.expr(f"{template.format(age=age_expr)} AS {total_column(total, condition)}")
        for condition, age_expr in age_exprs.items()
        for total, template in _TOTALS.items()
    ]
    return (
        early_df.withColumn("age", F.col("cutoff") - F.col("timestamp"))
        .groupBy("user_id", "step_id", "cutoff")
        .agg(
            F.max(action_order() - F.col("age") * (UNKNOWN_RANK + 1)).alias("recency"),
            *agg_exprs,
        )
    )


def with_block_totals(
    visits: DataFrame, conditions: Sequence[Condition], totals: Sequence[str]
) -> DataFrame:
    """Add totals for each block condition. A visit's rows share one ``step_block_name``, so all or none of them match."""
    return visits.withColumns(
        {
            total_column(total, condition): F.when(condition.holds(), F.col(total))
            for condition in conditions
            if condition.kind == "block"
            for total in totals
        }
    )
