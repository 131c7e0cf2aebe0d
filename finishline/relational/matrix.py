"""Build the relational feature matrix, one row per user, from the logs and the course table."""

from collections import ChainMap
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions.actions import action_order, action_rank
from finishline.functions.clock import calendar_parts, time_to_cutoff
from finishline.operators.asof import StepHistory, step_history, with_step_statistics
from finishline.operators.course import with_course
from finishline.operators.early import early_rows
from finishline.operators.gaps import GAPS, with_traffic_gaps, with_user_gaps
from finishline.operators.interactions import get_distinct_users
from finishline.operators.skew import Stage, lookup_join, spread, unstaged
from finishline.relational.aggregates import (
    MOMENTS,
    AggregationResult,
    aggregate_rows,
    aggregate_visits,
    required_totals,
)
from finishline.relational.definitions import (
    OPERANDS,
    Condition,
    Feature,
    FeatureOptions,
)
from finishline.relational.visits import early_visits, total_column, with_block_totals
from finishline.schema import COURSE_TYPES, DAY, LOG_NUMBERS
from finishline.session import map_concurrently, run_concurrently
from finishline.sources.workspace import Workspace

# A mean needs 2 aggregation buffer fields and a trend up to 12. Code generation is limited to 100 per aggregation.
RUNNING_SUMS_PER_PASS = 90
# The buffers for every user and operand take several times the memory of the visits. Each task runs all passes.
GROWTH_PER_PASS = 6


def _distinct_conditions(features: Iterable[Feature]) -> list[Condition]:
    return list(
        dict.fromkeys(feature.condition for feature in features if feature.condition)
    )


def _with_required_attributes(
    rows: DataFrame, course: DataFrame | None, features: Sequence[Feature]
) -> DataFrame:
    required_columns = {feature.operand for feature in features} - {"step_id"}
    if any(condition.kind == "block" for condition in _distinct_conditions(features)):
        required_columns.add("step_block_name")
    attributes = [name for name in COURSE_TYPES if name in required_columns]
    return with_course(rows, course, attributes).drop("listed") if attributes else rows


def split_by_grain(features: Sequence[Feature]) -> tuple[list[Feature], list[Feature]]:
    """Split the features into those computable at visit grain and those that require row grain."""
    row_features = [
        feature for feature in features if OPERANDS[feature.operand].varies_by_row
    ]
    return [
        feature for feature in features if feature not in row_features
    ], row_features


def _estimate_running_sums(moments: Iterable[Feature]) -> int:
    """Estimate the number of aggregation buffer fields. Operands are unpivoted into rows, so they add none."""
    templates = {(feature.aggregate, feature.condition) for feature in moments}
    buffer_sizes = {
        "trend": 12,
        "skew": 7,
        "std": 3,
        "population_std": 3,
        "percent_true": 1,
    }
    return sum(buffer_sizes.get(aggregate, 2) for aggregate, _ in templates)


def plan_aggregation_passes(features: Sequence[Feature]) -> list[list[Feature]]:
    """Split features of the same grain into batches, one per aggregation pass."""
    moments = [feature for feature in features if feature.aggregate in MOMENTS]
    batches = []
    for condition in dict.fromkeys(feature.condition for feature in moments):
        condition_moments = [
            feature for feature in moments if feature.condition == condition
        ]
        if (
            batches
            and _estimate_running_sums(batches[-1] + condition_moments)
            <= RUNNING_SUMS_PER_PASS
        ):
            batches[-1] += condition_moments
        else:
            batches.append(condition_moments)
    non_moments = [feature for feature in features if feature.aggregate not in MOMENTS]
    return [*batches, non_moments] if non_moments else batches


def build_step_history(
    interactions: DataFrame, features: Sequence[Feature], stage: Stage = unstaged
) -> StepHistory:
    """Build the history of the step statistics that the features require."""
    operands = dict.fromkeys(feature.operand for feature in features)
    return step_history(
        interactions,
        [name for name in operands if OPERANDS[name].source == "step_history"],
        stage,
    )


def prepare_visits(
    early_df: DataFrame,
    history: StepHistory,
    course: DataFrame | None,
    features: Sequence[Feature],
) -> DataFrame:
    """Aggregate early-window rows into visits with only the columns that the features require."""
    conditions = _distinct_conditions(features)
    visits = with_step_statistics(early_visits(early_df, conditions), history)
    visits = with_block_totals(
        _with_required_attributes(visits, course, features),
        conditions,
        required_totals(features),
    )
    totals = {
        total_column(total, feature.condition)
        for feature in features
        for total in required_totals([feature])
    }
    required_columns = {
        "user_id",
        "step_id",
        "recency",
        "rows",
        *(feature.operand for feature in features),
        *totals,
    }
    return visits.select(*(name for name in visits.columns if name in required_columns))


def _needs_gaps(features: Iterable[Feature]) -> bool:
    return any(feature.operand in GAPS for feature in features)


def _with_gaps(early_df: DataFrame) -> DataFrame:
    rows = with_user_gaps(early_df)
    if "traffic_gap" in rows.columns:
        rows = rows.withColumn(
            "gap_by_step",
            F.when(F.col("further_copy"), 0).otherwise(F.col("traffic_gap")),
        )
    return rows


def prepare_rows(
    early_df: DataFrame, course: DataFrame | None, features: Sequence[Feature]
) -> DataFrame:
    """Add the features' operands and condition flags to the early-window rows.

    Any required gaps are computed here unless they are already present.
    """
    if "further_copy" not in early_df.columns:
        early_df = (
            _with_gaps(early_df)
            if _needs_gaps(features)
            else early_df.withColumn("further_copy", F.lit(False))
        )
    rows = _with_required_attributes(early_df, course, features)
    condition_flags = {
        f"meets__{condition.slug}": condition.holds()
        for condition in _distinct_conditions(features)
    }
    ranks = {"action_rank": action_rank(), "action_order": action_order()}
    return rows.withColumns(
        {**ranks, **calendar_parts(), **time_to_cutoff(), **condition_flags}
    )


def join_aggregation_results(
    results: Sequence[AggregationResult], features: Sequence[Feature]
) -> DataFrame:
    """Join the pass results on ``user_id``, with columns in ``features`` order and durations cast to double."""
    joined_df = reduce(
        lambda left, right: left.join(right, "user_id"),
        (result.table for result in results),
    )
    exprs = ChainMap(*(result.columns for result in results))
    columns = {
        item: f"double({exprs[item]})" if item.operand == "date" else exprs[item]
        for item in features
    }
    return AggregationResult(joined_df, columns).unpacked()


def _with_traffic_gap(early_df: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add the seconds since the step's previous row by any user, which :func:`prepare_rows` uses as ``gap_by_step``."""
    traffic = with_traffic_gaps(
        interactions, Workspace.open(early_df.sparkSession).stage
    ).filter("NOT further_copy")
    gaps = traffic.select(
        *LOG_NUMBERS,
        action_order().alias("order"),
        F.col("gap_seconds").alias("traffic_gap"),
    )
    return lookup_join(
        early_df.withColumn("order", action_order()), gaps, [*LOG_NUMBERS, "order"]
    ).drop("order")


def feature_matrix(
    interactions: DataFrame,
    course: DataFrame | None,
    features: Sequence[Feature],
    stage: Stage = unstaged,
    options: FeatureOptions = FeatureOptions(),
    early_df: DataFrame | None = None,
) -> DataFrame:
    """Compute each user's features as of their cutoff. ``course`` may be None if no feature references it.

    For long feature lists, pass a ``stage`` function. Tables shared by several passes are then
    materialised once, and the wide aggregations are planned separately from their upstream joins.
    If the rows for ``options.window`` are already materialised, pass them as ``early_df`` to avoid recomputing them.
    """
    if not features:
        return get_distinct_users(interactions)
    spark = interactions.sparkSession
    early_df, history = run_concurrently(
        spark,
        lambda: (
            stage(early_rows(interactions, options.window).drop("log"))
            if early_df is None
            else early_df.drop("log")
        ),
        lambda: build_step_history(interactions, features, stage)._replace(
            period=options.cutoff_period
        ),
    )
    if options.step_gaps_of_all_users:
        early_df = stage(_with_traffic_gap(early_df, interactions))
    overrides = {"std": "population_std"} if options.population_std else {}
    resolved = [
        item._replace(aggregate=overrides.get(item.aggregate, item.aggregate))
        for item in features
    ]
    visit_features, row_features = split_by_grain(resolved)

    def compute_row_features() -> list[AggregationResult]:
        batches = plan_aggregation_passes(row_features)
        rows = (
            stage(_with_gaps(early_df))
            if sum(map(_needs_gaps, batches)) > 1
            else early_df
        )

        def run_pass(batch: list[Feature]) -> AggregationResult:
            aggregated_df, columns = aggregate_rows(
                prepare_rows(rows, course, batch), batch
            )
            return AggregationResult(stage(aggregated_df), columns)

        return map_concurrently(spark, run_pass, batches)

    def compute_visit_features() -> list[AggregationResult]:
        if not visit_features:
            return []
        batches = plan_aggregation_passes(visit_features)
        staged_df = stage(prepare_visits(early_df, history, course, visit_features))
        visits = spread(staged_df, "user_id", growth=GROWTH_PER_PASS * len(batches))
        return [aggregate_visits(visits, batch) for batch in batches]

    visit_results, row_results = run_concurrently(
        spark, compute_visit_features, compute_row_features
    )
    scale_sql = (
        {}
        if options.trend_seconds == DAY
        else {"trend": f" * {options.trend_seconds} / {DAY}"}
    )
    columns = (
        f"{item.name}{scale_sql.get(item.aggregate, '')} AS {requested.name}"
        for item, requested in zip(resolved, features)
    )
    return join_aggregation_results(visit_results + row_results, resolved).selectExpr(
        "user_id", *columns
    )
