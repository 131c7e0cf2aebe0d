"""DuckDB SQL equivalents of the jobs in ``steps``."""

from finishline.plans.shared_sql import (
    COURSE,
    TRAINING_LOGS,
    union_cohorts_sql,
    expand_template,
)
from finishline.schema import ACTIONS

STEP_FUNNEL = f"""{TRAINING_LOGS}
SELECT step_id, {expand_template("nullif(count(DISTINCT user_id) FILTER (action = '#'), 0) AS #", ACTIONS)},
    passed / discovered AS step_weight
FROM stacked GROUP BY step_id"""

TRAINING_WEIGHTS = f"(SELECT step_id, step_weight FROM ({STEP_FUNNEL}))"

STORED_STEP_WEIGHTS = f"""
SELECT unnest([1, 2]) AS call_no, *, unnest([false, true]) AS from_store FROM {TRAINING_WEIGHTS}"""

USER_STEP_COUNTS = f"""{TRAINING_LOGS}
SELECT user_id, step_id, {expand_template("count(*) FILTER (action = '#') AS #", ACTIONS)},
    count(*) - count(known_action) AS other_rows
FROM early GROUP BY user_id, step_id"""

USER_STEP_SCORES = union_cohorts_sql(f"""
SELECT user_id, step_id, count(*) AS passed, step_weight, coalesce(count(*) / step_weight, 0) AS score
FROM early LEFT JOIN {TRAINING_WEIGHTS} USING (step_id)
WHERE action = 'passed' GROUP BY user_id, step_id, step_weight""")

USER_STEP_SCORE_MATRIX = f"""{TRAINING_LOGS}, cells AS (
    SELECT user_id, unnest((SELECT list(DISTINCT step_id) FROM stacked)) AS step_id FROM outcomes
)
SELECT user_id, list(coalesce(score, 0) ORDER BY step_id) AS scores
FROM cells LEFT JOIN (SELECT * FROM ({USER_STEP_SCORES}) WHERE cohort = 'train') USING (user_id, step_id)
GROUP BY user_id"""

STEP_SCORES_ASOF = f"""{TRAINING_LOGS}, passes AS (
    SELECT user_id, step_id, cutoff, count(*) AS passed FROM early WHERE action = 'passed' GROUP BY ALL
)
SELECT p.user_id, p.step_id, passed,
    {expand_template("count(DISTINCT i.user_id) FILTER (action = '#') AS #_users", ["passed", "discovered"])},
    passed_users / nullif(discovered_users, 0) AS step_weight, coalesce(passed / step_weight, 0) AS score
FROM passes p JOIN stacked i ON i.step_id = p.step_id AND timestamp <= cutoff AND action IN ('passed', 'discovered')
GROUP BY p.user_id, p.step_id, passed"""

STEP_STATS_ASOF = f"{TRAINING_LOGS} SELECT * FROM step_history"

STEP_TRAFFIC_GAPS = f"""{TRAINING_LOGS}
SELECT user_id, step_id, timestamp, known_action AS action,
    timestamp - lag(timestamp) OVER traffic AS gap_seconds, lag(user_id) OVER traffic AS previous_user_id
FROM interactions WINDOW traffic AS (PARTITION BY step_id ORDER BY timestamp, user_id, action_rank)"""

ENRICH_INTERACTIONS = f"""{TRAINING_LOGS}, {COURSE}
SELECT user_id, step_id, timestamp, action, course.step_id IS NOT NULL AS listed, lesson_id, section_id,
    step_position, section_position, step_block_name, step_worth, step_actions_submit, step_correct_ratio,
    step_block_video_duration, lesson_time_to_complete, lesson_passed_by, section_title
FROM stacked LEFT JOIN course USING (step_id)"""

NORMALIZE_ENTITIES = f"""{TRAINING_LOGS}, lessons AS (
    SELECT *, count(*) OVER lesson AS steps,
        count(DISTINCT (lesson_abuse_count, lesson_discussions_count, lesson_epic_count, lesson_passed_by,
            lesson_viewed_by, lesson_time_to_complete, lesson_vote_delta, lesson_title,
            section_id, section_position, section_title)) OVER lesson AS variants
    FROM course_steps WINDOW lesson AS (PARTITION BY lesson_id) QUALIFY step_id = min(step_id) OVER lesson
)
SELECT 'user' AS entity, user_id AS entity_id, NULL::BIGINT AS parent_id, NULL::VARCHAR AS title,
    count(*) AS children, false AS conflict
FROM stacked GROUP BY user_id
UNION ALL
SELECT 'step', step_id, lesson_id, NULL, count(user_id), false
FROM course_steps LEFT JOIN stacked USING (step_id) GROUP BY step_id, lesson_id
UNION ALL
SELECT 'lesson', lesson_id, section_id, lesson_title, steps, variants > 1 FROM lessons
UNION ALL
SELECT 'section', section_id, NULL, first(section_title ORDER BY lesson_id), count(*),
    count(DISTINCT (section_position, section_title)) > 1
FROM lessons GROUP BY section_id"""
