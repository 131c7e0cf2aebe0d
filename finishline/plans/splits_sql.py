"""DuckDB SQL equivalent of the only job in ``splits`` that does not use random sampling."""

from finishline.plans.shared_sql import TRAINING_LOGS

BALANCED_CLASS_WEIGHTS = f"""{TRAINING_LOGS}
SELECT user_id, completed, count(*) OVER (PARTITION BY completed) AS class_size,
    count(*) OVER () / (count(DISTINCT completed) OVER () * class_size) AS weight
FROM outcomes"""
