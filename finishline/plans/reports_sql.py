"""DuckDB SQL equivalents of the jobs in ``reports``."""

from finishline.plans.activity_sql import RATIOS
from finishline.plans.shared_sql import TRAINING_LOGS

_VALID_SCORES = "(SELECT * FROM outside_scores WHERE is_gone BETWEEN 0 AND 1)"
_REPORTS = "(SELECT DISTINCT submit_num FROM outside_scores)"
_LABELLED_SCORES = f"(SELECT * FROM {_VALID_SCORES} JOIN outcomes USING (user_id))"


def _auc_sql(source: str, group_column: str, score_column: str) -> str:
    """Build a subquery that computes ROC AUC from the positives' sum of mid-ranks (Mann and Whitney, 1947)."""
    return f"""(
    SELECT {group_column}, count(*) FILTER (completed) AS positives, count(*) FILTER (NOT completed) AS negatives,
        count(DISTINCT {score_column}) AS distinct_values,
        (sum(mid_rank) FILTER (completed) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_column} ORDER BY {score_column})
            + (count(*) OVER (PARTITION BY {group_column}, {score_column}) - 1) / 2 AS mid_rank
        FROM {source}
    )
    GROUP BY {group_column}
)"""


REPORT_ROC_AUC = f"""{TRAINING_LOGS}
SELECT submit_num, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc,
    if(auc IS NULL, NULL, rank() OVER (ORDER BY auc DESC))::INT AS place
FROM {_REPORTS} LEFT JOIN {_auc_sql(_LABELLED_SCORES, "submit_num", "is_gone")} USING (submit_num)"""

REPORT_CONFUSION_COUNTS = f"""{TRAINING_LOGS}
SELECT submit_num,
    count(*) FILTER (is_gone > 0.5 AND completed) AS tp, count(*) FILTER (is_gone > 0.5 AND NOT completed) AS fp,
    count(*) FILTER (is_gone <= 0.5 AND completed) AS fn, count(*) FILTER (is_gone <= 0.5 AND NOT completed) AS tn
FROM {_REPORTS} LEFT JOIN {_LABELLED_SCORES} USING (submit_num) GROUP BY submit_num"""

REPORT_SCORE_HISTOGRAM = f"""
WITH extremes AS (
    SELECT submit_num, min(is_gone) AS low, max(is_gone) AS high, (high - low) / 10 AS width
    FROM {_VALID_SCORES} GROUP BY submit_num
), bins AS (
    SELECT submit_num, bin::INT AS bin, low + (bin - 1) * width AS lower_edge,
        if(bin = 10, high, low + bin * width) AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM extremes)
)
SELECT bins.*, count(is_gone) AS scores
FROM bins LEFT JOIN {_VALID_SCORES} s
    ON s.submit_num = bins.submit_num AND is_gone <= upper_edge AND (bin = 1 OR is_gone > lower_edge)
GROUP BY ALL"""

REPORT_COVERAGE_CHECK = f"""{TRAINING_LOGS}
SELECT *, missing_users + unknown_users + repeated_users + unusable_rows = 0 AS accepted FROM (
    SELECT submit_num, count(*) AS report_rows,
        (SELECT count(*) FROM outcomes) - count(DISTINCT user_id) FILTER (completed IS NOT NULL) AS missing_users,
        count(DISTINCT user_id) FILTER (completed IS NULL) AS unknown_users,
        count(DISTINCT user_id) FILTER (copies > 1) AS repeated_users,
        count(*) FILTER ((is_gone BETWEEN 0 AND 1) IS NOT TRUE) AS unusable_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY submit_num, user_id) AS copies FROM outside_scores)
    LEFT JOIN outcomes USING (user_id) GROUP BY submit_num
)"""

SINGLE_FEATURE_AUC = f"""{TRAINING_LOGS}, wide AS (
    SELECT completed, COLUMNS(* EXCLUDE (user_id, solved_steps, completed))::DOUBLE
    FROM (SELECT * FROM outcomes JOIN counts USING (user_id) JOIN ({RATIOS}) USING (user_id))
), long AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (completed)) INTO NAME feature VALUE x
)
SELECT * FROM {_auc_sql("long", "feature", "x")}"""

WRITE_PREDICTION_REPORTS = f"""
SELECT 'predict_2024-09-01' || if(submit_num = 0, '', '_submit_' || submit_num) || '.csv' AS report_name,
    user_id, max(is_gone) AS is_gone
FROM {_VALID_SCORES} GROUP BY submit_num, user_id"""
