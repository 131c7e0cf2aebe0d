"""The sixteen aggregates, computed at visit grain for step-level operands and at row grain for the rest.

All ignore nulls except ``percent_true``, which treats null as false, and ``last``, which can return
null. With no values, ``count``, ``sum``, ``num_unique`` and ``percent_true`` return 0 and the rest return
null. ``std`` is the sample standard deviation, ``skew`` is bias-corrected, ``median`` is exact, ``mode``
breaks ties by the smallest value, and ``trend`` is a slope per day.

Most features are numeric ``MOMENTS``. In wide format they would need hundreds of aggregation buffer fields,
too many for whole-stage code generation. Their operands are therefore unpivoted, reduced in one narrow
aggregation, and pivoted back. A short list of visit-level sums and means stays in wide format,
because grouping by operand takes several times the memory.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions import statistics
from finishline.functions.actions import action_name
from finishline.relational.definitions import (
    ACTION_OPERANDS,
    OPERANDS,
    Condition,
    Feature,
)
from finishline.relational.visits import VISIT_TOTALS, total_column
from finishline.schema import DAY

MOMENTS = ("sum", "mean", "percent_true", "std", "population_std", "skew", "trend")
_CENTRAL_MOMENTS = ("std", "population_std", "skew", "trend")
_ZERO_DEFAULT_AGGREGATES = ("sum", "percent_true")
# Maximum number of separate result columns that still fit in whole-stage code generation.
_NARROW_FEATURE_LIMIT = 48

# Visit totals that each aggregate requires in addition to ``rows``.
_EXTRA_TOTALS = {
    "avg_time_between": ("oldest", "newest"),
    "time_since_first": ("oldest",),
    "time_since_last": ("newest",),
    "trend": ("age_sum", "age_variance"),
}

Formula = Callable[[Feature], str]


class AggregationResult(NamedTuple):
    """The output of one aggregation pass: a ``table`` with one row per group and a SQL expression per feature.

    Large result sets stay packed in one map column of ``table``, which keeps the joins between passes narrow.
    """

    table: DataFrame
    columns: dict[Feature, str]

    def unpacked(self, keys: Sequence[str] = ("user_id",)) -> DataFrame:
        """Select the grouping keys and one named column per feature."""
        return self.table.selectExpr(
            *keys,
            *(f"{sql} AS {feature.name}" for feature, sql in self.columns.items()),
        )


def required_totals(features: Iterable[Feature]) -> list[str]:
    """Return the subset of ``VISIT_TOTALS`` required to compute the features."""
    required = {
        "rows",
        *(
            total
            for feature in features
            for total in _EXTRA_TOTALS.get(feature.aggregate, ())
        ),
    }
    return [total for total in VISIT_TOTALS if total in required]


def _total_columns(condition: Condition | None, *totals: str) -> list[str]:
    return [total_column(total, condition) for total in totals]


def _visit_aggregate_sql(feature: Feature) -> str:
    value = feature.operand
    rows, oldest, newest, times, squares = _total_columns(
        feature.condition, "rows", "oldest", "newest", "times", "squares"
    )
    return {
        "count": f"coalesce(sum({rows}), 0)",
        "avg_time_between": f"try_divide(max({oldest}) - min({newest}), sum({rows}) - 1)",
        "time_since_first": f"max({oldest})",
        "time_since_last": f"min({newest})",
        "sum": statistics.weighted_sum(value, rows),
        "mean": statistics.weighted_mean(value, rows),
        "percent_true": statistics.weighted_mean(value, rows),
        "std": statistics.weighted_std("offset", rows),
        "population_std": statistics.weighted_std("offset", rows, ddof=0),
        "skew": statistics.weighted_skewness("offset", rows),
        "trend": f"{statistics.weighted_slope('offset', rows, times, squares)} * {DAY}",
        "min": f"double(min({value}))",
        "max": f"double(max({value}))",
        "median": f"percentile({value}, 0.5D, {rows})",
        "last": f"max_by({value}, struct(recency, step_id))",
        "num_unique": f"bigint(size(collect_set({value})))",
        "mode": f"min_by({value}, struct({value} IS NULL, -support__{value}, {value}))",
    }[feature.aggregate]


def _row_aggregate_sql(feature: Feature) -> str:
    value = "action_rank" if feature.operand == "action" else feature.operand
    if feature.condition:
        value = f"if(meets__{feature.condition.slug}, {value}, NULL)"
    n = f"count({value})"
    is_constant = f"min({value}) = max({value})"
    # Merging partial aggregates can give identical times a tiny nonzero variance, so compare min and max instead.
    time = f"if({value} IS NULL, NULL, -time_since)"
    is_degenerate = f"{is_constant} OR min({time}) = max({time})"
    return {
        "sum": f"sum({value})",
        "mean": f"avg({value})",
        "percent_true": f"avg({value})",
        "std": f"stddev_samp({value})",
        "population_std": f"stddev_pop({value})",
        "skew": statistics.corrected_skewness(f"skewness({value})", n, is_constant),
        "trend": f"if({n} >= 3, if({is_degenerate}, 0D, regr_slope({value}, {time}) * {DAY}), NULL)",
        "min": f"double(min({value}))",
        "max": f"double(max({value}))",
        "median": f"median({value})",
        "last": f"max_by({value}, struct(timestamp, action_order, step_id, further_copy))",
        "num_unique": f"bigint(size(collect_set({value})))",
        "mode": f"mode({value}, true)",
    }[feature.aggregate]


def _aggregate_wide(
    df: DataFrame, keys: Sequence[str], features: Sequence[Feature], formula: Formula
) -> AggregationResult:
    """Aggregate in wide format, with one expression per feature."""
    agg_exprs = [
        (
            action_name(F.expr(formula(feature))).alias(feature.name)
            if feature.operand in ACTION_OPERANDS
            and feature.aggregate in ("mode", "last")
            else F.expr(f"{formula(feature)} AS {feature.name}")
        )
        for feature in features
    ]
    return AggregationResult(
        df.groupBy(*keys).agg(*agg_exprs),
        {feature: feature.name for feature in features},
    )


def _pivot_operands(
    long_df: DataFrame, keys: Sequence[str], sources: Mapping[Feature, tuple[int, str]]
) -> AggregationResult:
    """Pivot on ``operand`` to one row per group. ``sources`` maps each feature to its operand index and result column."""
    if len(sources) <= _NARROW_FEATURE_LIMIT:
        exprs = {
            feature: f"max(if(operand = {index}, {column}, NULL))"
            for feature, (index, column) in sources.items()
        }
        return _aggregate_wide(long_df, keys, list(exprs), exprs.get)
    map_column = f"results_from__{next(iter(sources)).name}"
    entry = F.struct("operand", F.struct(*long_df.drop(*keys, "operand").columns))
    return AggregationResult(
        long_df.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(entry)).alias(map_column)
        ),
        {
            feature: f"{map_column}[{index}].{column}"
            for feature, (index, column) in sources.items()
        },
    )


def _as_double_sql(operand: str) -> str:
    return (
        f"if({operand}, 1D, 0D)"
        if OPERANDS[operand].role == "boolean"
        else f"double({operand})"
    )


def _aggregate_long(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Feature],
    formula: Formula,
    offsets: Mapping[str, str],
) -> AggregationResult:
    """Unpivot the operands into ``value`` and aggregate with one expression per aggregate and condition.

    Nulls are dropped for every operand except the first, which ensures that every group appears in the result.
    """
    operands = list(dict.fromkeys(feature.operand for feature in features))
    value_exprs = map(_as_double_sql, operands)
    templates = {feature: feature._replace(operand="value") for feature in features}
    long_df = (
        df.selectExpr(
            "*",
            f"array({', '.join(offsets.get(name, '0D') for name in operands)}) AS offsets",
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(value_exprs)})) AS (operand, value)"
        )
        .filter(F.col("value").isNotNull() | (F.col("operand") == 0))
        .withColumn("offset", F.get("offsets", "operand"))
        .groupBy(*keys, "operand")
        .agg(
            *(
                F.expr(f"{formula(template)} AS {template.name}")
                for template in dict.fromkeys(templates.values())
            )
        )
    )
    sources = {
        feature: (operands.index(feature.operand), template.name)
        for feature, template in templates.items()
    }
    pivoted_df, columns = _pivot_operands(long_df, keys, sources)
    zero_filled = {
        item: f"coalesce({sql}, 0D)"
        for item, sql in columns.items()
        if item.aggregate in _ZERO_DEFAULT_AGGREGATES
    }
    return AggregationResult(pivoted_df, columns | zero_filled)


def _aggregate_visit_moments(
    visits: DataFrame, features: Sequence[Feature], keys: Sequence[str]
) -> AggregationResult:
    """Compute moments over visits, weighted by row count.

    To avoid catastrophic cancellation in central moments, values are centred on the group's visit with
    the most rows, and times on the group's mean.
    """
    frame = "ORDER BY step_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    over = f"OVER (PARTITION BY {', '.join(keys)} {frame})"
    centred_operands = dict.fromkeys(
        feature.operand for feature in features if feature.aggregate in _CENTRAL_MOMENTS
    )
    window_exprs = [
        f"max_by({name}, if({name} IS NULL, NULL, rows)) {over} AS origin__{name}"
        for name in centred_operands
    ]
    sum_squares_exprs = []
    for condition in dict.fromkeys(
        feature.condition for feature in features if feature.aggregate == "trend"
    ):
        rows, age_sum, age_variance = _total_columns(
            condition, "rows", "age_sum", "age_variance"
        )
        times, squares = _total_columns(condition, "times", "squares")
        window_exprs.append(
            f"double({rows} * (sum({age_sum}) {over} div sum({rows}) {over}) - {age_sum}) AS {times}"
        )
        # Times are integer seconds, so their sum of squares is an integer and rounding makes it exact.
        sum_squares_exprs.append(
            f"rint({rows} * {age_variance} + {times} * {times} / {rows}) AS {squares}"
        )
    visits = visits.selectExpr("*", *window_exprs).selectExpr("*", *sum_squares_exprs)
    offsets = {name: f"double({name} - origin__{name})" for name in centred_operands}
    if centred_operands or len(features) > _NARROW_FEATURE_LIMIT:
        return _aggregate_long(visits, keys, features, _visit_aggregate_sql, offsets)

    def build_moment_sql(feature: Feature) -> str:
        sql = _visit_aggregate_sql(
            feature._replace(operand=_as_double_sql(feature.operand))
        )
        return (
            f"coalesce({sql}, 0D)"
            if feature.aggregate in _ZERO_DEFAULT_AGGREGATES
            else sql
        )

    return _aggregate_wide(visits, keys, features, build_moment_sql)


def _are_moments(features: Sequence[Feature]) -> bool:
    moment_flags = {feature.aggregate in MOMENTS for feature in features}
    if len(moment_flags) != 1:
        raise ValueError("one pass computes either moments or other aggregates")
    return moment_flags.pop()


def aggregate_visits(
    visits: DataFrame, features: Sequence[Feature], keys: Sequence[str] = ("user_id",)
) -> AggregationResult:
    """Run one aggregation pass over visits, which must include the features' operands and per-condition totals."""
    if _are_moments(features):
        return _aggregate_visit_moments(visits, features, keys)
    frequency_exprs = [
        f"sum(rows) OVER (PARTITION BY {', '.join(keys)}, {feature.operand}) AS support__{feature.operand}"
        for feature in features
        if feature.aggregate == "mode"
    ]
    return _aggregate_wide(
        visits.selectExpr("*", *frequency_exprs), keys, features, _visit_aggregate_sql
    )


def aggregate_rows(rows: DataFrame, features: Sequence[Feature]) -> AggregationResult:
    """Run one aggregation pass over early-window rows, which must include the features' operands and condition flags.

    Rows are partially aggregated before the shuffle. This includes medians and modes, which keep a count per
    value. Their operands have bounded cardinality: integer seconds or days within the window, or calendar values.
    """
    if _are_moments(features):
        return _aggregate_long(
            rows, ["user_id"], features, _row_aggregate_sql, offsets={}
        )
    return _aggregate_wide(rows, ["user_id"], features, _row_aggregate_sql)
