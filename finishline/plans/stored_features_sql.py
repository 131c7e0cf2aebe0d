"""DuckDB SQL equivalents of the jobs in ``stored_features``."""

from finishline.plans.shared_sql import TRAINING_LOGS, expand_template

_SELECTED_FEATURES = (
    "pretest_score",
    "video_minutes",
    "forum_posts",
    "prior_courses",
    "mobile_share",
    "legacy_index",
)
_MEASURES = (
    *_SELECTED_FEATURES,
    "hint_requests",
    "latency_ms",
    "utc_offset",
    "form_version",
    "referrals",
)

_POOLED = f"""(
    SELECT * REPLACE ({expand_template("if(isnan(#), NULL, #) AS #", _MEASURES)}) FROM (
        SELECT 'train' AS cohort, * FROM stored_features_train
        UNION ALL BY NAME
        SELECT 'scoring' AS cohort, * FROM stored_features_scoring
    )
)"""
_UNIQUE = f"(SELECT * FROM {_POOLED} QUALIFY count(*) OVER (PARTITION BY cohort, user_id) = 1)"

EXPORT_FEATURE_MATRIX = f"""
SELECT * EXCLUDE (cohort, referrals, legacy_index) REPLACE ({expand_template("nullif(#, '') AS #", ["device", "goal_note"])})
FROM {_POOLED} WHERE cohort = 'train'"""

LOAD_FEATURES_MEAN_FILLED = f"""
SELECT * REPLACE ({expand_template("coalesce(#, avg(#) OVER (), 0) AS #", _MEASURES)}) FROM {_POOLED}"""

LOAD_FEATURES_CONSTANT_FILLED = f"""
SELECT cohort, user_id, {expand_template("coalesce(#, -1) AS #", _SELECTED_FEATURES)},
    {expand_template("coalesce(#::INT, -1) AS #", ["email_confirmed", "has_avatar"])}
FROM {_POOLED}"""

RESTRICT_FEATURES_TO_USERS = f"""{TRAINING_LOGS}
SELECT *, cohort IS NOT NULL AS found FROM (SELECT user_id FROM outcomes) LEFT JOIN {_POOLED} USING (user_id)"""

JOIN_FEATURES_ONE_TO_ONE = f"""{TRAINING_LOGS}, matches AS (
    SELECT user_id, completed,
        CASE count(stored.user_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'matched' ELSE 'repeated' END AS match_status
    FROM outcomes LEFT JOIN stored_features_train stored USING (user_id) GROUP BY user_id, completed
)
SELECT * EXCLUDE (cohort, referrals)
FROM matches LEFT JOIN (SELECT * FROM {_UNIQUE} WHERE cohort = 'train') USING (user_id)"""

UPSERT_FEATURE_STORE = (
    f"SELECT DISTINCT ON (user_id) * FROM {_UNIQUE} ORDER BY user_id, cohort = 'train'"
)
