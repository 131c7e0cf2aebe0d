"""DuckDB SQL equivalents of the jobs in ``series``."""

from finishline.plans.shared_sql import (
    RANKED_ACTIONS,
    TRAINING_LOGS,
    union_cohorts_sql,
    expand_template,
)
from finishline.schema import ACTIONS

ACTION_SERIES = f"""{TRAINING_LOGS}
SELECT user_id, date, {expand_template("max(if(action = '#', action_rank, 0)) AS #", ACTIONS)}
FROM interactions WHERE timestamp <= log_cutoff GROUP BY user_id, date"""


def _statistics_sql(channel_value: str, row_filter: str) -> str:
    autocorrelation = (
        "if(min(x) = max(x), NULL, avg((x - centre) * (x_# - centre)) / var_pop(x))"
    )
    return f""", points AS (
    SELECT user_id, channel, timestamp, max(if(action = channel, {channel_value}, 0))::DOUBLE AS x
    FROM (SELECT *, unnest({RANKED_ACTIONS}) AS channel FROM interactions WHERE {row_filter}) GROUP BY ALL
), shifted AS (
    SELECT *, avg(x) OVER (PARTITION BY user_id, channel) AS centre,
        {expand_template("lead(x, #) OVER series AS x_#", range(10))},
        {expand_template("lead(x, 2 * #) OVER series AS xx_#", range(1, 4))}
    FROM points WINDOW series AS (PARTITION BY user_id, channel ORDER BY timestamp)
)
SELECT user_id, channel, count(*) AS length, min(x) AS minimum, max(x) AS maximum, avg(x) AS mean,
    median(x) AS median, var_pop(x) AS variance,
    if(count(*) < 3, NULL, if(min(x) = max(x), 0, skewness(x))) AS skewness,
    if(count(*) < 4, NULL, if(min(x) = max(x), 0, kurtosis(x))) AS kurtosis,
    {expand_template(f"{autocorrelation} AS autocorrelation__lag_#", range(10))},
    {expand_template("coalesce(avg(x * x_# * xx_#), 0) AS c3__lag_#", range(1, 4))}
FROM shifted GROUP BY user_id, channel"""


SERIES_FEATURE_JOB = union_cohorts_sql(
    _statistics_sql("action_rank", "timestamp <= log_cutoff"),
    for_scoring=_statistics_sql("action_rank", "true"),
)

FULL_HISTORY_SERIES_STATS = TRAINING_LOGS + _statistics_sql("1", "true")
