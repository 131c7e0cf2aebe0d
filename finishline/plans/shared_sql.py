"""Common table expressions shared by the jobs' DuckDB queries."""

from collections.abc import Iterable

from finishline.schema import (
    ACTIONS,
    COURSE_MEASURES,
    EVENT_ACTIONS,
    NUMERIC_FLAGS,
    SUBMISSION_STATUSES,
)


def expand_template(template: str, names: Iterable) -> str:
    """Substitute each name for ``#`` in the template, and return the results as a comma-separated column list."""
    return ", ".join(template.replace("#", str(name)) for name in names)


RANKED_ACTIONS = str(list(ACTIONS))

COUNTS = f"""
    {expand_template("count(*) FILTER (log = 'event' AND action = '#') AS #", EVENT_ACTIONS)},
    {expand_template("count(*) FILTER (log = 'submission' AND action = '#') AS #", SUBMISSION_STATUSES)},
    count(DISTINCT floor(timestamp / 86400)) FILTER (log = 'event') AS day"""

COURSE = f"""
course AS (
    SELECT * REPLACE ({expand_template("if(isnan(#), NULL, #) AS #", COURSE_MEASURES)},
                      {expand_template("coalesce(#, true) AS #", NUMERIC_FLAGS)})
    FROM course_steps
)"""


def logs(prefix: str) -> str:
    """Build a ``WITH`` clause over the log tables ``<prefix>_events`` and ``<prefix>_submissions``."""
    return f"""
WITH stacked AS (
    SELECT 'event' AS log, user_id, step_id, timestamp, action FROM {prefix}_events
    UNION ALL
    SELECT 'submission', user_id, step_id, timestamp, submission_status FROM {prefix}_submissions
), interactions AS (
    SELECT *,
        (list_position({RANKED_ACTIONS}, action) - 1)::INT AS action_rank,
        {RANKED_ACTIONS}[action_rank + 1] AS known_action,
        make_timestamp(timestamp * 1000000) AS date,
        min(timestamp) OVER (PARTITION BY user_id) + 172800 AS cutoff,
        min(timestamp) OVER (PARTITION BY user_id, log) + 172800 AS log_cutoff
    FROM stacked
), early AS (
    SELECT * FROM interactions WHERE timestamp <= cutoff
), outcomes AS (
    SELECT user_id,
        count(DISTINCT step_id) FILTER (log = 'submission' AND action = 'correct') AS solved_steps,
        solved_steps > 40 AS completed
    FROM stacked GROUP BY user_id
), counts AS (
    SELECT user_id, {COUNTS} FROM interactions WHERE timestamp <= log_cutoff GROUP BY user_id
), step_history AS (
    SELECT user_id, step_id, cutoff,
        sum(n)::BIGINT AS asof_rows,
        count(*) AS asof_users,
        bit_count(bit_or(actions))::BIGINT AS asof_actions,
        (max(latest) - min(earliest)) / nullif(sum(n) - 1, 0) AS asof_avg_gap,
        cutoff - min(earliest) AS asof_since_first,
        cutoff - max(latest) AS asof_since_last,
        arg_min(other, (-n, other)) AS asof_mode_user,
        arg_max(other, (latest, other)) AS asof_last_user
    FROM (
        SELECT v.*, i.user_id AS other, count(*) AS n, bit_or(coalesce(1 << action_rank, 0)) AS actions,
            min(timestamp) AS earliest, max(timestamp) AS latest
        FROM (SELECT DISTINCT user_id, step_id, cutoff FROM early) v
        JOIN interactions i ON i.step_id = v.step_id AND i.timestamp <= v.cutoff
        GROUP BY ALL
    )
    GROUP BY user_id, step_id, cutoff
)"""


TRAINING_LOGS = logs("step")
SCORING_LOGS = logs("scoring")


def union_cohorts_sql(query: str, for_scoring: str | None = None) -> str:
    """Build SQL that runs a query over each cohort's logs and unions the results, with a leading ``cohort`` column."""
    return f"""
SELECT 'train' AS cohort, * FROM ({TRAINING_LOGS} {query})
UNION ALL
SELECT 'scoring' AS cohort, * FROM ({SCORING_LOGS} {for_scoring or query})"""
