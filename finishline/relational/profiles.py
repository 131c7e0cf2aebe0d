"""Relational features in long format, for analysis rather than training: one row per user and condition or operand."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions import statistics
from finishline.functions.clock import time_to_cutoff
from finishline.operators.early import early_rows
from finishline.operators.gaps import GAPS, with_user_gaps
from finishline.operators.skew import spread
from finishline.relational.aggregates import aggregate_visits, required_totals
from finishline.relational.definitions import Feature, condition_label, build_conditions
from finishline.relational.matrix import build_step_history, prepare_visits
from finishline.relational.visits import total_column
from finishline.schema import EARLY_WINDOW

# Number of values per visit that take about as much memory as the raw log rows.
_VALUES_PER_LOG = 4


def _repartition_by_user(visits: DataFrame, values_per_visit: int) -> DataFrame:
    """Repartition visits by user, sizing the partitions to fit ``values_per_visit`` derived values per visit."""
    return spread(visits, "user_id", growth=2 + values_per_visit // _VALUES_PER_LOG)


def _build_visits(
    interactions: DataFrame,
    course: DataFrame | None,
    features: Sequence[Feature],
    window: int,
) -> DataFrame:
    return prepare_visits(
        early_rows(interactions, window),
        build_step_history(interactions, features),
        course,
        features,
    )


def _visits_by_condition(
    interactions: DataFrame,
    course: DataFrame,
    features: Sequence[Feature],
    window: int,
    padded: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the totals per visit and matching condition, and a lookup table from ``number`` to ``condition``.

    Block names are indexed in Spark instead of being collected to the driver. If ``padded``, the visit containing a
    user's first row also emits a row of null totals for every condition. This gives every user a group for every
    condition without a cross join.
    """
    base_conditions = build_conditions([])
    block_index = F.row_number().over(Window.orderBy("step_block_name")) + (
        len(base_conditions) - 1
    )
    blocks = (
        course.select("step_block_name")
        .dropna()
        .distinct()
        .withColumn("number", block_index)
    )
    labels = course.sparkSession.range(1).select(
        F.posexplode(F.lit(list(map(condition_label, base_conditions))))
    )
    labels = labels.union(
        blocks.select("number", F.concat(F.lit("block="), "step_block_name"))
    )
    indexed_course = course.join(blocks, "step_block_name", "left").withColumn(
        "step_block_name", F.col("number")
    )

    expanded_features = [
        feature._replace(condition=condition)
        for feature in features
        for condition in base_conditions
    ]
    helper_features = [
        Feature("time_since_first", "date"),
        Feature("last", "step_block_name"),
    ]
    visits = _build_visits(
        interactions, indexed_course, [*helper_features, *expanded_features], window
    )
    totals = required_totals(features)

    def build_struct(index: str, values: Iterable[str]) -> str:
        return f"struct({index} AS number, {', '.join(f'{value} AS {name}' for value, name in zip(values, totals))})"

    structs = [
        build_struct(str(i), (total_column(total, item) for total in totals))
        for i, item in enumerate(base_conditions)
    ]
    array_sql = f"filter(array({', '.join(structs)}, {build_struct('step_block_name', totals)}), c -> c.number + c.rows IS NOT NULL)"
    if padded:
        padding = f"transform(sequence(0, {len(base_conditions) + blocks.count() - 1}), n -> {build_struct('n', ['NULL'] * len(totals))})"
        array_sql = (
            f"if(oldest = {window}, concat({array_sql}, {padding}), {array_sql})"
        )
    operands = sorted(
        {feature.operand for feature in features} - {"rows", "date", "step_id"}
    )
    columns = "user_id", "step_id", "recency", *operands, f"inline_outer({array_sql})"
    exploded_df = _repartition_by_user(visits, len(features) * len(totals)).selectExpr(
        *columns
    )
    return exploded_df, labels.toDF("number", "condition")


def features_by_condition(
    interactions: DataFrame,
    course: DataFrame,
    columns: Mapping[str, Feature],
    window: int = EARLY_WINDOW,
) -> DataFrame:
    """Compute the named features per user and condition: ``all``, each action and each of the course's block names."""
    features = list(columns.values())
    keys = ["user_id", "number"]
    visits, labels = _visits_by_condition(
        interactions, course, features, window, padded=True
    )
    aggregated_df = (
        aggregate_visits(visits, features, keys).unpacked(keys).toDF(*keys, *columns)
    )
    return aggregated_df.join(labels, "number").select("user_id", "condition", *columns)


def condition_coverage(
    interactions: DataFrame, course: DataFrame, window: int = EARLY_WINDOW
) -> DataFrame:
    """Count the matching ``early_rows`` and distinct ``users`` per condition, including conditions with no matches."""
    visits, labels = _visits_by_condition(
        interactions, course, [Feature("count", "rows")], window, padded=False
    )
    counts = visits.groupBy("number").agg(
        F.sum("rows").alias("early_rows"), F.count_distinct("user_id").alias("users")
    )
    return labels.join(counts, "number", "left").drop("number").fillna(0)


def _describe(df: DataFrame) -> DataFrame:
    """Compute summary statistics of ``value`` per user and ``operand``, using ``rows`` as the frequency weight."""
    ordered_window = Window.partitionBy("user_id", "operand").orderBy("value")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.when(F.col("value").isNotNull(), F.col("rows"))
    ranked_df = df.withColumns(
        {
            "reached": F.sum(weight).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum(weight).over(unbounded_window),
            "offset": F.col("value") - F.max_by("value", weight).over(unbounded_window),
        }
    )
    formulas = {
        "n": "coalesce(max(total), 0)",
        "sum": f"coalesce({statistics.weighted_sum('value', 'rows')}, 0D)",
        "mean": statistics.weighted_mean("value", "rows"),
        "min": "min(value)",
        "max": "max(value)",
        "median": "(min(if(2 * reached >= total, value, NULL)) + min(if(2 * reached > total, value, NULL))) / 2",
        "std": statistics.weighted_std("offset", "rows"),
        "skew": statistics.weighted_skewness("offset", "rows"),
    }
    return ranked_df.groupBy("user_id", "operand").agg(
        *(F.expr(sql).alias(name) for name, sql in formulas.items())
    )


def _unpivot_operands_sql(operands: Sequence[str]) -> str:
    pairs = ", ".join(f"'{name}', double({name})" for name in operands)
    return f"stack({len(operands)}, {pairs}) AS (operand, value)"


def describe_steps(
    interactions: DataFrame,
    course: DataFrame | None,
    operands: Sequence[str],
    window: int = EARLY_WINDOW,
) -> DataFrame:
    """Compute summary statistics of numeric course attributes or step statistics over each user's early-window rows."""
    features = [Feature("mean", operand) for operand in operands]
    visits = _build_visits(interactions, course, features, window)
    return _describe(
        _repartition_by_user(visits, len(operands)).selectExpr(
            "user_id", "rows", _unpivot_operands_sql(operands)
        )
    )


def describe_pace(early_df: DataFrame) -> DataFrame:
    """Compute summary statistics of both gap columns and ``days_since`` over each user's early-window rows."""
    rows = with_user_gaps(early_df).withColumns(time_to_cutoff())
    long_df = rows.selectExpr("user_id", _unpivot_operands_sql([*GAPS, "days_since"]))
    return _describe(
        long_df.groupBy("user_id", "operand", "value").agg(F.count("*").alias("rows"))
    )
