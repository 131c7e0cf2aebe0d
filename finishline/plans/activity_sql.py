"""DuckDB reference queries for the jobs in ``activity``."""

from finishline.plans.shared_sql import (
    COUNTS,
    SCORING_LOGS,
    TRAINING_LOGS,
    union_cohorts_sql,
    expand_template,
)
from finishline.schema import ACTIONS, EVENT_ACTIONS, SUBMISSION_STATUSES

BASELINE_DATASET = f"{TRAINING_LOGS} SELECT counts.*, completed FROM counts JOIN outcomes USING (user_id)"

COMPLETION_LABELS = f"{TRAINING_LOGS} SELECT * FROM outcomes"

CLASS_BALANCE = f"{TRAINING_LOGS} SELECT completed, count(*) AS class_size FROM outcomes GROUP BY completed"

LABEL_BALANCE_SWEEP = f"""{TRAINING_LOGS}, reached AS (
    SELECT user_id, action, count(DISTINCT step_id) AS steps FROM stacked GROUP BY ALL
), choices AS (
    SELECT target_action, unnest([10, 20, 30, 40, 50]) AS threshold
    FROM (SELECT unnest(['correct', 'passed']) AS target_action)
)
SELECT target_action, threshold, count(user_id) AS positives,
    (SELECT count(*) FROM outcomes) - count(user_id) AS negatives,
    count(user_id) / (SELECT nullif(count(*), 0) FROM outcomes) AS positive_share
FROM choices LEFT JOIN reached ON action = target_action AND steps > threshold
GROUP BY target_action, threshold"""

USER_SUMMARY = f"""{TRAINING_LOGS}
SELECT user_id, max(timestamp) FILTER (log = 'event') AS last_timestamp, {COUNTS} FROM stacked GROUP BY user_id"""

RATIOS = f"""
SELECT user_id,
    if(correct + wrong = 0, -1, correct / (correct + wrong)) AS correct_rat_attempts,
    {expand_template("# / greatest(discovered, 1) AS #_rat_discovered", EVENT_ACTIONS[1:])},
    {expand_template("wrong / greatest(#, 1) AS wrong_rat_#", EVENT_ACTIONS)},
    {expand_template("correct / greatest(#, 1) AS correct_rat_#", EVENT_ACTIONS)},
    {expand_template("if(day = 0, -1, # / day) AS #_rat_day", ACTIONS)}
FROM counts"""

PROGRESS_RATIOS = TRAINING_LOGS + RATIOS

MULTI_WINDOW_FEATURES = f"""{TRAINING_LOGS}
SELECT user_id, window_days, {COUNTS}
FROM (SELECT *, unnest([1, 2, 3, 7, 14]) AS window_days FROM interactions)
WHERE timestamp <= cutoff - 172800 + window_days * 86400
GROUP BY user_id, window_days"""

FIRST_TWO_DAYS = f"""{TRAINING_LOGS}
SELECT log, user_id, step_id, timestamp, action, timestamp > cutoff AS past_shared_cutoff
FROM interactions WHERE timestamp <= log_cutoff"""

CUTOFF_TIMES = union_cohorts_sql("""
SELECT user_id, min(date) AS first_date, min(date) + INTERVAL 172800 SECOND AS last_date,
    count(*) FILTER (timestamp <= cutoff) AS visible_rows, count(*) FILTER (timestamp > cutoff) AS hidden_rows
FROM interactions GROUP BY user_id""")

INTERACTION_CALENDAR = f"""{TRAINING_LOGS}
SELECT user_id, step_id, timestamp, action, day(date)::INT AS day_of_month, month(date)::INT AS month,
    (isodow(date) - 1)::INT AS weekday, isodow(date) >= 6 AS is_weekend,
    cutoff - timestamp AS time_since, ((cutoff - timestamp) // 86400)::INT AS days_since
FROM early"""

# Both windows order by the same row number, so duplicate rows are tie-broken consistently for both gaps.
GAPS_CTE = """
paced AS (
    SELECT *,
        timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY seq) AS gap_by_user,
        timestamp - lag(timestamp) OVER (PARTITION BY user_id, step_id ORDER BY seq) AS gap_by_step,
        (cutoff - timestamp) // 86400 AS days_since
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, action_rank, step_id, log) AS seq
        FROM interactions
    )
)"""

INTERACTION_GAPS = f"""{TRAINING_LOGS}, {GAPS_CTE}
SELECT user_id, step_id, timestamp, known_action AS action, gap_by_user, gap_by_step FROM paced"""

BUILD_INTERACTION_TABLE = f"""{TRAINING_LOGS}, {GAPS_CTE}
SELECT user_id, seq, step_id, timestamp, log, known_action AS action, action_rank, date, date::DATE AS day FROM paced"""

FEATURES_AT_REQUESTED_CUTOFFS = f"""{TRAINING_LOGS}
SELECT request_id, r.user_id, count(timestamp) AS visible_rows,
    {expand_template("count(*) FILTER (action = '#') AS #", ACTIONS)},
    count(DISTINCT step_id) FILTER (action = 'correct') AS solved_steps,
    max(epoch_us(last_date) - epoch_us(date)) / 1e6 AS time_since_first,
    min(epoch_us(last_date) - epoch_us(date)) / 1e6 AS time_since_last
FROM cutoff_requests r LEFT JOIN interactions i ON i.user_id = r.user_id AND date <= last_date
GROUP BY request_id, r.user_id"""

COHORT_OVERLAP = f"""
SELECT user_id,
    count(*) FILTER (cohort = 'train') AS train_rows, count(*) FILTER (cohort = 'scoring') AS scoring_rows,
    min(timestamp) FILTER (cohort = 'train') AS train_first, min(timestamp) FILTER (cohort = 'scoring') AS scoring_first
FROM ({union_cohorts_sql("SELECT * FROM stacked")})
GROUP BY user_id HAVING count(DISTINCT cohort) = 2"""

INTEGRITY_CHECKS = f"""
WITH everything AS ({union_cohorts_sql("SELECT * FROM stacked")}), checks (check_name, violations) AS (
    SELECT 'no_correct_submission', (count(*) = 0)::BIGINT FROM step_submissions WHERE submission_status = 'correct'
    UNION ALL
    SELECT 'users_without_events', count(DISTINCT user_id) FROM step_submissions ANTI JOIN step_events USING (user_id)
    UNION ALL
    SELECT 'users_in_both_cohorts', count(*) FROM ({COHORT_OVERLAP})
    UNION ALL
    SELECT 'users_without_features', count(DISTINCT user_id)
    FROM everything ANTI JOIN stored_features_train USING (user_id) WHERE cohort = 'train'
    UNION ALL
    SELECT 'repeated_feature_keys', count(*) FROM (
        SELECT user_id
        FROM (SELECT user_id FROM stored_features_train UNION ALL SELECT user_id FROM stored_features_scoring)
        GROUP BY user_id HAVING count(*) > 1
    )
    UNION ALL
    SELECT 'unknown_actions', count(*) FROM everything
    WHERE if(log = 'event', action IN {EVENT_ACTIONS}, action IN {SUBMISSION_STATUSES}) IS NOT TRUE
    UNION ALL
    SELECT 'unlisted_steps', count(*) FROM everything ANTI JOIN course_steps USING (step_id)
    UNION ALL
    SELECT 'scoring_rows_past_window', count(*)
    FROM ({SCORING_LOGS} SELECT * FROM interactions) WHERE timestamp > log_cutoff
)
SELECT *, violations = 0 AS ok FROM checks"""
