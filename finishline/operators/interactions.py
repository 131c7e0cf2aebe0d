"""The interaction log: the union of events and submissions.

Most operators expect this schema: ``log``, ``user_id``, ``step_id``, ``timestamp`` (Unix seconds) and
``action``. The log has no primary key and may contain duplicate rows and unknown actions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions.actions import UNKNOWN_RANK, action_name, action_order
from finishline.functions.clock import to_utc_date, period_number, to_timestamp_ntz
from finishline.operators.ordered import running_totals
from finishline.operators.skew import (
    HOT_KEY_ROWS,
    collapse_duplicates,
    expand_duplicates,
    find_hot_keys,
    spread,
)
from finishline.schema import ACTION_COLUMN, EVENT, HOUR, LOG_NUMBERS, SUBMISSION


def as_interactions(df: DataFrame, log: str) -> DataFrame:
    """Convert a source log to the interaction log schema."""
    return df.select(
        F.lit(log).alias("log"), *LOG_NUMBERS, F.col(ACTION_COLUMN[log]).alias("action")
    )


def union_logs(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Union events and submissions, batch or streaming, into one interaction log."""
    return as_interactions(events, EVENT).unionByName(
        as_interactions(submissions, SUBMISSION)
    )


def select_log(interactions: DataFrame, log: str) -> DataFrame:
    """Return the rows of one source log with its original column names."""
    return (
        interactions.filter(F.col("log") == log)
        .drop("log")
        .withColumnRenamed("action", ACTION_COLUMN[log])
    )


def get_distinct_users(interactions: DataFrame) -> DataFrame:
    """Return the distinct user IDs across both logs."""
    return interactions.select("user_id").distinct()


def with_time_columns(df: DataFrame) -> DataFrame:
    """Add the UTC wall-clock time ``date`` and the calendar ``day``, both derived from ``timestamp``."""
    return df.withColumns(
        {"date": to_timestamp_ntz("timestamp"), "day": to_utc_date("timestamp")}
    )


def _number_in_blocks(df: DataFrame, order: list[str]) -> DataFrame:
    """Add a per-user row ``number`` without sending all of a user's rows to one task."""
    deduped = collapse_duplicates(df).withColumn("rows_so_far", F.col("copies"))
    cumulative = running_totals(
        deduped,
        ["user_id"],
        order,
        period_number("timestamp", HOUR),
        {"rows_so_far": F.sum},
    )
    return expand_duplicates(cumulative, ["user_id"], "rows_so_far").drop("rows_so_far")


def number_interactions(
    interactions: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add a 1-based row number ``seq`` per user, making ``(user_id, seq)`` a unique key.

    Rows are ordered by timestamp, action rank, step and log. Unknown actions become null and sort last in their second.
    Every partition is sorted by ``(user_id, seq)``, so the output files support lookups by user.
    Users with more than ``hot_key_rows`` rows are numbered in hourly blocks, using three shuffles. All others need one.
    """
    order = ["timestamp", "action_order", "step_id", "log"]
    rows = interactions.withColumn("action_order", action_order()).select(
        "user_id", *order
    )
    hot_users = find_hot_keys(
        rows.dropna(subset="user_id").groupBy("user_id").count(),
        ["user_id"],
        hot_key_rows,
    )
    regular_rows = spread(
        rows.join(hot_users, "user_id", "left_anti"), "user_id", growth=2
    )
    numbered = regular_rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("user_id").orderBy(*order))
    )
    return numbered.unionByName(
        _number_in_blocks(rows.join(hot_users, "user_id", "left_semi"), order)
    ).select(
        "user_id",
        F.col("number").alias("seq"),
        "step_id",
        "timestamp",
        "log",
        action_name("action_order").alias("action"),
        F.nullif("action_order", F.lit(UNKNOWN_RANK)).alias("action_rank"),
    )
