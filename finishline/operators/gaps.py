"""Time gaps between consecutive interactions, per user or per step.

Windows are partitioned by time block, and potentially large blocks are deduplicated first. A duplicate sorts
directly after its original row, so its gaps are known without a window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions.actions import action_name, action_order
from finishline.functions.clock import period_number, period_start
from finishline.operators.ordered import predecessors
from finishline.operators.skew import (
    HOT_KEY_ROWS,
    Stage,
    collapse_duplicates,
    expand_duplicates,
    find_hot_keys,
    lookup_join,
)
from finishline.schema import HOUR, LOG_NUMBERS, MINUTE

_GAP_PARTITION_KEYS = {
    "gap_by_user": ["user_id"],
    "gap_by_step": ["user_id", "step_id"],
}
GAPS = tuple(_GAP_PARTITION_KEYS)
BURST_ROWS = 200_000
USER_RANGES = 256


def _with_action_order(interactions: DataFrame) -> DataFrame:
    return interactions.withColumn("action_order", action_order()).drop("log", "action")


def _deduplicate_rows(interactions: DataFrame) -> DataFrame:
    return collapse_duplicates(_with_action_order(interactions))


def _expand_duplicates(deduped: DataFrame) -> DataFrame:
    return expand_duplicates(
        deduped.withColumn("copies", F.col("copies") - 1), LOG_NUMBERS
    ).drop("number")


def _seconds_since_previous(window: Window) -> Column:
    return F.col("timestamp") - F.lag("timestamp").over(window)


def _restore_rows(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Drop the predecessor rows added at block boundaries, then restore the duplicates and the action name."""
    unpadded = originals.filter(F.col("copies").isNotNull()).drop("copies", "block")
    restored = unpadded.unionByName(copies.withColumn("further_copy", F.lit(True)))
    return restored.withColumn("action", action_name("action_order")).drop(
        "action_order"
    )


def with_user_gaps(
    interactions: DataFrame, block_seconds: int = HOUR, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add the seconds since the user's previous row overall (``gap_by_user``) and on the same step (``gap_by_step``).

    Rows are ordered by timestamp, action rank and step; the first row has a null gap. ``further_copy`` flags
    every duplicate after the first occurrence. Unknown actions become null and ``log`` is dropped; columns
    that are functionally dependent on the user or the step pass through.

    Users with more than ``hot_key_rows`` rows are deduplicated and split into blocks of ``block_seconds``. Every other
    user is a single block and is shuffled once. ``interactions`` is read more than once, so it should be materialised.
    """
    hot_users = find_hot_keys(
        interactions.groupBy("user_id").count(), ["user_id"], hot_key_rows
    )
    deduped = _deduplicate_rows(
        interactions.join(hot_users, "user_id", "left_semi").select(
            *interactions.columns
        )
    )
    hot_rows = deduped.withColumn("block", period_number("timestamp", block_seconds))
    regular_rows = _with_action_order(
        interactions.join(hot_users, "user_id", "left_anti")
    )
    padded = hot_rows.unionByName(
        regular_rows.withColumns({"copies": F.lit(1), "block": F.lit(0)})
    )
    for keys in _GAP_PARTITION_KEYS.values():
        padded = padded.unionByName(
            predecessors(hot_rows, keys, "block", ["timestamp"]),
            allowMissingColumns=True,
        )

    step_window = Window.partitionBy("user_id", "block", "step_id").orderBy(
        "timestamp", "action_order"
    )
    # Both windows must agree on which of a set of duplicates is the original.
    user_window = Window.partitionBy("user_id", "block").orderBy(
        "timestamp", "action_order", "step_id", "further_copy"
    )
    step_gap = _seconds_since_previous(step_window)
    is_duplicate = step_gap.eqNullSafe(0) & F.lag("action_order").over(
        step_window
    ).eqNullSafe(F.col("action_order"))
    originals = (
        padded.repartition("user_id", "block")
        .withColumns({"gap_by_step": step_gap, "further_copy": is_duplicate})
        .select(
            *padded.columns,
            _seconds_since_previous(user_window).alias("gap_by_user"),
            "gap_by_step",
            "further_copy",
        )
    )
    return _restore_rows(
        originals,
        _expand_duplicates(deduped).withColumns(dict.fromkeys(GAPS, F.lit(0))),
    )


def _find_bursts(interactions: DataFrame, burst_rows: int, stage: Stage) -> DataFrame:
    """Find each step and ``minute`` with more than ``burst_rows`` rows, with user ID range boundaries in ``edges``.

    The boundaries are approximate and non-deterministic, so they must be materialised for all consumers to agree.
    """
    keys = ["step_id", "minute"]
    rows = interactions.select(
        "step_id", period_start("timestamp", MINUTE).alias("minute"), "user_id"
    )
    row_counts = stage(rows.groupBy(*keys).count().filter(F.col("count") > burst_rows))
    edges = F.percentile_approx(
        "user_id", [index / USER_RANGES for index in range(1, USER_RANGES)]
    ).alias("edges")
    return stage(
        lookup_join(rows, row_counts, keys, sizes=row_counts)
        .groupBy(*keys, "count")
        .agg(edges)
    )


def with_traffic_gaps(
    interactions: DataFrame, stage: Stage, burst_rows: int = BURST_ROWS
) -> DataFrame:
    """Add ``gap_seconds`` since the step's previous row from any user, and that row's user as ``previous_user_id``.

    Rows are ordered by timestamp, user and action rank. Columns pass through as in :func:`with_user_gaps`.
    Each step is split into hourly blocks. Hours with more than ``burst_rows`` rows are deduplicated and split into
    minutes. Minutes that also exceed that threshold are split by second and user ID range.
    """
    keys = ["step_id", "hour"]
    hourly = interactions.withColumn("hour", period_start("timestamp", HOUR))
    row_counts = stage(
        hourly.groupBy(*keys).count().filter(F.col("count") > burst_rows)
    )
    # Small enough to broadcast: at most one row per ``burst_rows`` input rows.
    hot_hours = F.broadcast(row_counts.select(*keys))
    hot_rows = hourly.join(hot_hours, keys, "left_semi").select(*interactions.columns)
    regular = _with_action_order(hourly.join(hot_hours, keys, "left_anti")).withColumn(
        "copies", F.lit(1)
    )
    regular = regular.withColumn(
        "block", F.struct(F.col("hour").alias("begins"), F.lit(0).alias("users"))
    ).drop("hour")

    deduped = stage(_deduplicate_rows(hot_rows))
    bursts = _find_bursts(hot_rows, burst_rows, stage)
    rows = deduped.withColumn("minute", period_start("timestamp", MINUTE))
    rows = lookup_join(
        rows, bursts.drop("count"), ["step_id", "minute"], "left", sizes=bursts
    )
    not_burst = F.col("edges").isNull()
    user_range = F.size(F.filter("edges", lambda edge: edge < F.col("user_id")))
    block_start = (
        F.when(not_burst, F.col("minute")).otherwise(F.col("timestamp")).alias("begins")
    )
    block = F.struct(
        block_start, F.when(not_burst, 0).otherwise(user_range).alias("users")
    )
    rows = rows.select(*deduped.columns, block.alias("block")).unionByName(regular)
    sort_key = F.expr(
        f"cast(pmod(timestamp, {HOUR}) as decimal(4, 0)) * {2**64} + user_id"
    )
    predecessor_rows = predecessors(
        rows, ["step_id"], "block", ["timestamp", "user_id"], sort_key
    )
    step_window = Window.partitionBy("step_id", "block").orderBy(
        "timestamp", "user_id", "action_order"
    )
    gap = _seconds_since_previous(step_window)
    previous_user = F.lag("user_id").over(step_window)
    same_action = (
        F.lag("action_order").over(step_window).eqNullSafe(F.col("action_order"))
    )
    is_duplicate = same_action & (gap == 0) & (previous_user == F.col("user_id"))
    originals = rows.unionByName(
        predecessor_rows, allowMissingColumns=True
    ).withColumns(
        {
            "gap_seconds": gap,
            "previous_user_id": previous_user,
            "further_copy": is_duplicate,
        }
    )
    copies = _expand_duplicates(deduped).withColumns(
        {"gap_seconds": F.lit(0), "previous_user_id": F.col("user_id")}
    )
    return _restore_rows(originals, copies)
