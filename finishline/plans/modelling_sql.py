"""DuckDB SQL equivalents of the datasets built by the jobs in ``modelling``."""

from finishline.datasets import MODEL_RELATIONAL, MODEL_SERIES
from finishline.plans.activity_sql import COMPLETION_LABELS, RATIOS
from finishline.plans.relational_sql import RELATIONAL_MATRIX
from finishline.plans.series_sql import SERIES_FEATURE_JOB
from finishline.plans.shared_sql import union_cohorts_sql, expand_template
from finishline.plans.steps_sql import USER_STEP_SCORES


def _series_column_sql(name: str) -> str:
    channel, statistic = name.split("__", 1)
    return f"max({statistic}::DOUBLE) FILTER (channel = '{channel}') AS {name}"


def _score_column_sql(place: int) -> str:
    return f"max(score) FILTER (place = {place}) AS score_{place:02d}"


AUTO_DATASET = f"""
WITH series AS (
    SELECT cohort, user_id, [{expand_template("coalesce(#, avg(#) OVER (), 0)", MODEL_SERIES)}] AS series_features
    FROM (
        SELECT cohort, user_id, {", ".join(map(_series_column_sql, MODEL_SERIES))}
        FROM ({SERIES_FEATURE_JOB}) GROUP BY cohort, user_id
    )
), relational AS (
    SELECT cohort, user_id, [{expand_template("coalesce(#::DOUBLE, -1)", MODEL_RELATIONAL)}] AS relational_features
    FROM ({RELATIONAL_MATRIX})
)
SELECT * FROM series JOIN relational USING (cohort, user_id)
LEFT JOIN (SELECT 'train' AS cohort, user_id, completed FROM ({COMPLETION_LABELS})) USING (cohort, user_id)"""

FINAL_DATASET = f"""
WITH graded AS (
    SELECT step_id, row_number() OVER (ORDER BY section_position, unit_position, step_position, step_id) AS place
    FROM course_steps WHERE step_worth
), scores AS (
    SELECT cohort, user_id, {", ".join(map(_score_column_sql, range(1, 16)))}
    FROM ({USER_STEP_SCORES}) JOIN graded USING (step_id) GROUP BY cohort, user_id
)
SELECT * REPLACE ({expand_template("coalesce(score_#, 0) AS score_#", (f"{place:02d}" for place in range(1, 16)))})
FROM ({AUTO_DATASET}) JOIN ({union_cohorts_sql(RATIOS)}) USING (cohort, user_id) LEFT JOIN scores USING (cohort, user_id)"""
