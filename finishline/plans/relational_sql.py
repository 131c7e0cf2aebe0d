"""DuckDB SQL equivalents of the jobs in ``relational``, computed over individual rows instead of weighted visits."""

from collections.abc import Sequence

from finishline.plans.activity_sql import GAPS_CTE
from finishline.plans.shared_sql import (
    COURSE,
    RANKED_ACTIONS,
    TRAINING_LOGS,
    union_cohorts_sql,
    expand_template,
)
from finishline.relational.definitions import (
    MODEL_FAMILIES,
    OPERAND_GROUPS,
    RELATIONAL_FEATURES,
    family_members,
)
from finishline.schema import ACTIONS, COURSE_FLAGS, COURSE_MEASURES

_FACTS = f""", {COURSE}, {GAPS_CTE}, facts AS (
    SELECT * REPLACE (known_action AS action), (isodow(date) - 1)::INT AS weekday
    FROM paced LEFT JOIN course USING (step_id) WHERE timestamp <= cutoff
), history AS (
    SELECT * FROM facts JOIN step_history USING (user_id, step_id, cutoff)
), conditions AS (
    SELECT 'all' AS condition
    UNION SELECT 'action=' || unnest({RANKED_ACTIONS})
    UNION SELECT 'block=' || step_block_name FROM course WHERE step_block_name IS NOT NULL
), met AS (
    SELECT *, unnest(['all', 'action=' || action, 'block=' || step_block_name]) AS condition FROM facts
)"""


def _aggregate_sql(aggregate: str, column: str, condition: str = "true") -> str:
    filter_sql = f"FILTER ({condition})"
    too_few_values = f"count({column}) {filter_sql} < 3"
    is_constant = f"min({column}) {filter_sql} = max({column}) {filter_sql}"
    has_single_timestamp = (
        f"count(DISTINCT timestamp) FILTER ({condition} AND {column} IS NOT NULL) = 1"
    )
    slope = f"regr_slope({column}, timestamp - cutoff) {filter_sql} * 86400"
    row_count = f"count(timestamp) {filter_sql}"
    return {
        "count": row_count,
        "avg_time_between": f"(max(timestamp) {filter_sql} - min(timestamp) {filter_sql}) / nullif({row_count} - 1, 0)",
        "time_since_first": f"max(cutoff - timestamp) {filter_sql}",
        "time_since_last": f"min(cutoff - timestamp) {filter_sql}",
        "sum": f"coalesce(sum({column}::DOUBLE), 0)",
        "mean": f"avg({column}) {filter_sql}",
        "min": f"min({column})",
        "max": f"max({column})",
        "median": f"median({column})",
        "std": f"stddev_samp({column})",
        "skew": f"if({too_few_values}, NULL, if({is_constant}, 0, skewness({column}_centred)))",
        "trend": f"if({too_few_values}, NULL, if({is_constant} OR {has_single_timestamp}, 0, {slope}))",
        "last": f"last({column} ORDER BY seq)",
        "num_unique": f"count(DISTINCT {column})",
        "mode": f"mode({column} ORDER BY {'action_rank' if column == 'action' else column})",
        "percent_true": f"count(*) FILTER ({condition} AND {column}) / greatest({row_count}, 1)",
    }[aggregate]


def _by_condition_sql(columns: str) -> str:
    return f"""{TRAINING_LOGS} {_FACTS}
SELECT user_id, condition, {columns}
FROM (SELECT user_id, unnest((SELECT list(condition) FROM conditions)) AS condition FROM outcomes)
LEFT JOIN met USING (user_id, condition) GROUP BY user_id, condition"""


def _describe_sql(source: str, name_column: str, operands: Sequence[str]) -> str:
    statistics = ("sum", "mean", "min", "max", "median", "std", "skew")
    return f"""{TRAINING_LOGS} {_FACTS}, long AS (
    SELECT user_id, unnest({list(operands)}) AS {name_column}, unnest([{expand_template("#::DOUBLE", operands)}]) AS x FROM {source}
)
SELECT user_id, {name_column}, count(x) AS n, {", ".join(f"{_aggregate_sql(name, 'x')} AS {name}" for name in statistics)}
FROM (SELECT *, x - avg(x) OVER (PARTITION BY user_id, {name_column}) AS x_centred FROM long) GROUP BY user_id, {name_column}"""


def _feature_sql(name: str) -> str:
    aggregate, operand, *filter_values = name.split("__")
    conditions = [
        f"{'action' if value in ACTIONS else 'step_block_name'} = '{value}'"
        for value in filter_values
    ]
    cast_sql = "::DOUBLE" if operand == "date" else ""
    return f"({_aggregate_sql(aggregate, operand, *conditions)}){cast_sql} AS {name}"


CONDITION_VALUES = f"""{TRAINING_LOGS} {_FACTS}
SELECT condition, count(user_id) AS early_rows, count(DISTINCT user_id) AS users
FROM conditions LEFT JOIN met USING (condition) GROUP BY condition"""

_TIMING = ("count", "avg_time_between", "time_since_first", "time_since_last")
EARLY_TIMING_FEATURES = _by_condition_sql(
    ", ".join(f"{_aggregate_sql(name, 'date')} AS {name}" for name in _TIMING)
)

EARLY_CONDITIONAL_MEANS = _by_condition_sql(
    f"{expand_template(_feature_sql('mean__#'), COURSE_MEASURES)}, {expand_template(_feature_sql('percent_true__#'), COURSE_FLAGS)}"
)

EARLY_TREND_FEATURES = _by_condition_sql(
    expand_template(f"{_aggregate_sql('trend', '#')} AS trend_#", COURSE_MEASURES)
)

EARLY_NUMERIC_FEATURES = _describe_sql("facts", "attribute", COURSE_MEASURES)

STACKED_STEP_FEATURES = _describe_sql("history", "operand", OPERAND_GROUPS["asof"])

EARLY_PACE_FEATURES = _describe_sql(
    "facts", "operand", ["gap_by_user", "gap_by_step", "days_since"]
)

_DISCRETE = "action step_id step_block_name step_position assignment_id lesson_id section_id weekday".split()
EARLY_DISCRETE_FEATURES = f"""{TRAINING_LOGS} {_FACTS}
SELECT user_id, {", ".join(_feature_sql(f"{name}__{column}") for name in ("num_unique", "mode", "last") for column in _DISCRETE)}
FROM facts GROUP BY user_id"""

RELATIONAL_MATRIX = union_cohorts_sql(f"""{_FACTS}
SELECT user_id, {", ".join(map(_feature_sql, RELATIONAL_FEATURES))}
FROM (
    SELECT *, {expand_template("# - avg(#) OVER (PARTITION BY user_id) AS #_centred", ["days_since", "asof_rows"])} FROM history
)
GROUP BY user_id""")


def _family_sql(name: str) -> str:
    members = family_members(name)
    return (
        name
        if members == [name]
        else f"[{expand_template('#::DOUBLE', members)}] AS {name}"
    )


RELATIONAL_FEATURE_JOB = f"SELECT cohort, user_id, {', '.join(map(_family_sql, MODEL_FAMILIES))} FROM ({RELATIONAL_MATRIX})"
