"""Point-in-time (as-of) features for steps and users. Rows after the as-of time never affect a result."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions.actions import UNKNOWN_RANK, action_order
from finishline.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    period_number,
    period_start,
)
from finishline.operators.matrices import union_tables
from finishline.operators.ordered import (
    Partitioner,
    make_day_partitioner,
    running_totals,
    totals_asof,
)
from finishline.operators.skew import Stage, lookup_join, unstaged
from finishline.operators.steps import early_passes, pass_rate, pass_score
from finishline.schema import ACTIONS, DAY, EARLY_WINDOW, HOUR


class _Statistic(NamedTuple):
    formula: str
    inputs: tuple[str, ...]


# Columns accumulated over a step's timeline, and the function that merges each one's partial aggregates.
_AGGREGATES = {
    "rows": F.sum,
    "users": F.sum,
    "actions": F.bit_or,
    "earliest": F.min,
    "latest": F.max,
    "standing": F.max,
    **dict.fromkeys(ACTIONS, F.sum),
}
# The mode key (``standing``) ranks users by row count, with ties going to the smaller id. Unlike a struct,
# a single number can be aggregated without sorting.
_MODE_KEY = f"cast(rows AS decimal(16, 0)) * {2**64} - user_id"
_MODE_KEY_USER = f"bigint(pmod({2**63} - standing, {2**64}) - {2**63})"
_ROWS_PER_ACTION = f"array({', '.join(ACTIONS)})"
_STATISTICS = {
    "asof_rows": _Statistic("coalesce(rows, 0)", ("rows",)),
    "asof_users": _Statistic("coalesce(users, 0)", ("users",)),
    "asof_actions": _Statistic("bigint(bit_count(coalesce(actions, 0)))", ("actions",)),
    "asof_avg_gap": _Statistic(
        "try_divide(latest - earliest, rows - 1)", ("rows", "earliest", "latest")
    ),
    "asof_since_first": _Statistic("timestamp - earliest", ("earliest",)),
    "asof_since_last": _Statistic("timestamp - latest", ("latest",)),
    "asof_mode_user": _Statistic(_MODE_KEY_USER, ("standing",)),
    "asof_last_user": _Statistic("last_user", ("last_user",)),
    "asof_mode_action": _Statistic(
        f"int(array_position({_ROWS_PER_ACTION}, nullifzero(array_max({_ROWS_PER_ACTION}))) - 1)",
        ACTIONS,
    ),
    "asof_last_action": _Statistic(
        f"nullif(last_action, {UNKNOWN_RANK})", ("last_action",)
    ),
}

ASOF_MEASURES = (
    "asof_rows",
    "asof_users",
    "asof_actions",
    "asof_avg_gap",
    "asof_since_first",
    "asof_since_last",
)
ASOF_USERS = ("asof_mode_user", "asof_last_user")
ASOF_ACTION_RANKS = ("asof_mode_action", "asof_last_action")

_STEP_USER_KEYS = ["step_id", "user_id"]
# Each per-second timeline row uses several times the memory of a log row, in each of two sorts.
_TIMELINE_GROWTH = 8


def _get_first_seen_times(interactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each user's first timestamp on each step. Counting these rows gives distinct user or step counts."""
    return interactions.groupBy(*_STEP_USER_KEYS, *extra_keys).agg(
        F.min("timestamp").alias("timestamp")
    )


def _with_traffic_deltas(entries: DataFrame) -> DataFrame:
    """Add each log row's contribution to its step's running aggregates. Log rows are entries with a ``last_action``."""
    deltas = {
        "rows": "1",
        "actions": f"if(last_action = {UNKNOWN_RANK}, 0, shiftleft(1, last_action))",
        "earliest": "timestamp",
        "latest": "timestamp",
        **{action: f"int(last_action = {rank})" for rank, action in enumerate(ACTIONS)},
    }
    return entries.selectExpr(
        "*",
        *(
            f"if(last_action IS NULL, NULL, {sql}) AS {name}"
            for name, sql in deltas.items()
        ),
    )


def summarize_step_visits(interactions: DataFrame) -> DataFrame:
    """Compute the row count and the first (``arrived``) and last (``left``) timestamps per step and user.

    Materialize the result to avoid rescanning the log.
    """
    return interactions.groupBy(*_STEP_USER_KEYS).agg(
        F.count("*").alias("rows"),
        F.min("timestamp").alias("arrived"),
        F.max("timestamp").alias("left"),
    )


def get_steps_before_cutoff(
    visit_summary: DataFrame, window: int = EARLY_WINDOW
) -> DataFrame:
    """Return each user's ``cutoff`` with every step reached by then. A user's partition has at most one row per step."""
    with_cutoff = visit_summary.withColumn(
        "cutoff", F.min("arrived").over(Window.partitionBy("user_id")) + window
    )
    return with_cutoff.filter("arrived <= cutoff").select(
        "user_id", "step_id", "cutoff"
    )


def _get_arrival_times(visit_summary: DataFrame) -> DataFrame:
    return visit_summary.select(*_STEP_USER_KEYS, F.col("arrived").alias("timestamp"))


def _find_mode_candidates(visit_summary: DataFrame, stage: Stage) -> DataFrame:
    """Find the users who could have been a step's most frequent user at some point, usually only a few per step.

    A user can never be the mode if another user with a higher total row count had their last
    interaction with the step before this user's first. Filtering them out does not change any result.

    That time threshold depends only on the step and the row count, so it is joined from a much smaller lookup table.
    """
    join_keys = ["step_id", "rows"]
    higher_counts_window = (
        Window.partitionBy("step_id")
        .orderBy(F.desc("rows"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = visit_summary.groupBy(*join_keys).agg(
        F.min("left").alias("left"), F.count("*").alias("count")
    )
    thresholds = stage(
        thresholds.select(
            *join_keys,
            "count",
            F.min("left").over(higher_counts_window).alias("outdone"),
        )
    )
    return (
        lookup_join(
            visit_summary, thresholds.drop("count"), join_keys, sizes=thresholds
        )
        .filter(F.col("arrived") <= F.coalesce("outdone", "arrived"))
        .select(*_STEP_USER_KEYS, F.col("rows").alias("count"))
    )


def _compute_mode_keys(
    interactions: DataFrame, visit_summary: DataFrame, stage: Stage
) -> DataFrame:
    """Compute each candidate's mode key per step over time. Keys only increase, so the running max gives the mode."""
    candidates = stage(_find_mode_candidates(visit_summary, stage))
    candidate_rows = lookup_join(
        interactions, candidates.drop("count"), _STEP_USER_KEYS, sizes=candidates
    )
    counts_per_second = candidate_rows.groupBy(*_STEP_USER_KEYS, "timestamp").agg(
        F.count("*").alias("rows")
    )
    running_counts = running_totals(
        counts_per_second,
        _STEP_USER_KEYS,
        ["timestamp"],
        period_number("timestamp", DAY),
        {"rows": F.sum},
    )
    return running_counts.selectExpr("step_id", "timestamp", f"{_MODE_KEY} AS standing")


class StepHistory(NamedTuple):
    """A timestamped change log for the named per-step ``statistics``, queried at ``period``-second granularity."""

    entries: DataFrame
    statistics: tuple[str, ...]
    deal: Partitioner
    period: int = 1

    @property
    def changes(self) -> DataFrame:
        """The entries with their delta columns. They are repartitioned first, while the rows are still narrow."""
        return self.deal(self.entries)


def _get_input_columns(statistics: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            column for name in statistics for column in _STATISTICS[name].inputs
        )
    )


def step_history(
    interactions: DataFrame,
    statistics: Sequence[str],
    stage: Stage = unstaged,
    visit_summary: DataFrame | None = None,
) -> StepHistory:
    """Build the history of per-step statistics across all users for :func:`with_step_statistics`.

    ``asof_mode_user`` is the user with the most rows (smallest id on ties); ``asof_last_user`` is the user with
    the latest row (largest id on ties). The most frequent and last actions are ranks, with the same tie-breaking.
    ``visit_summary`` is the materialized result of :func:`summarize_step_visits`, if available.
    """
    if visit_summary is None and {"users", "standing"} & set(
        _get_input_columns(statistics)
    ):
        visit_summary = stage(summarize_step_visits(interactions))
    last_value_columns = F.col("user_id").alias("last_user"), action_order().alias(
        "last_action"
    )
    entries = [interactions.select("step_id", "timestamp", *last_value_columns)]
    if "users" in _get_input_columns(statistics):
        entries.append(
            _get_arrival_times(visit_summary).select(
                "step_id", "timestamp", F.lit(1).alias("users")
            )
        )
    if "standing" in _get_input_columns(statistics):
        entries.append(_compute_mode_keys(interactions, visit_summary, stage))
    partitioner = make_day_partitioner(interactions, "step_id", _TIMELINE_GROWTH)
    return StepHistory(
        union_tables(entries),
        tuple(statistics),
        lambda df: _with_traffic_deltas(partitioner(df)),
    )


def with_step_statistics(visits: DataFrame, history: StepHistory) -> DataFrame:
    """Add the statistics of each row's ``step_id`` as of its ``cutoff``."""
    entries, statistics, partitioner, period = history
    if not statistics:
        return visits
    aggregates = {
        column: _AGGREGATES[column]
        for column in _get_input_columns(statistics)
        if column in _AGGREGATES
    }
    last_value_columns = [
        column for column in _get_input_columns(statistics) if column not in aggregates
    ]
    queries = visits.withColumn("instant", period_start("cutoff", period))
    query_times = (
        queries.select("step_id", "instant")
        .distinct()
        .withColumnRenamed("instant", "timestamp")
    )
    asof_stats = totals_asof(
        entries,
        query_times,
        "step_id",
        aggregates,
        last_value_columns,
        deal=partitioner,
    ).selectExpr(
        "step_id",
        "timestamp AS instant",
        *(f"{_STATISTICS[name].formula} AS {name}" for name in statistics),
    )
    # Both sides of this join are shuffled, so AQE can split the skewed partition when many users share a cutoff.
    return queries.join(asof_stats, ["step_id", "instant"], "left").select(
        *visits.columns, *statistics
    )


def with_lagged_step_counts(
    visits: DataFrame,
    interactions: DataFrame,
    visit_summary: DataFrame,
    period: int = 6 * HOUR,
) -> DataFrame:
    """Add ``asof_rows`` and ``asof_users`` as of the start of the period containing the cutoff.

    This reduces the timeline from one row per second to one per period. Counts may lag but never include future rows.
    """
    arrivals = _get_arrival_times(visit_summary).withColumn("asof_users", F.lit(1))
    changes = (
        interactions.withColumn("asof_rows", F.lit(1))
        .unionByName(arrivals, allowMissingColumns=True)
        .withColumn("timestamp", period_start("timestamp", period) + period)
    )
    queries = visits.withColumn("timestamp", period_start("cutoff", period))
    aggregates = {"asof_rows": F.sum, "asof_users": F.sum}
    asof_counts = totals_asof(
        changes, queries, "step_id", aggregates, block_seconds=period * 1_000
    )
    return (
        queries.join(asof_counts, ["step_id", "timestamp"], "left")
        .fillna(0, list(aggregates))
        .select(*visits.columns, *aggregates)
    )


def leak_free_step_scores(
    interactions: DataFrame, window: int = EARLY_WINDOW
) -> DataFrame:
    """Score early passes using each step's pass rate as of the user's cutoff."""
    actions = ("passed", "discovered")
    first_seen = _get_first_seen_times(
        interactions.filter(F.col("action").isin(*actions)), "action"
    ).withColumns(
        {
            f"{action}_users": (F.col("action") == action).cast("long")
            for action in actions
        }
    )
    aggregates = {f"{action}_users": F.sum for action in actions}
    passes = early_passes(interactions, window).withColumnRenamed("cutoff", "timestamp")
    return (
        passes.join(
            totals_asof(first_seen, passes, "step_id", aggregates),
            ["step_id", "timestamp"],
            "left",
        )
        .withColumn("step_weight", pass_rate("passed_users", "discovered_users"))
        .select(
            "user_id",
            "step_id",
            "passed",
            *aggregates,
            "step_weight",
            pass_score().alias("score"),
        )
    )


def user_features_at(requests: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute user features for each request (``request_id``, ``user_id``, ``last_date``) as of its ``last_date``.

    A request with a null timestamp or an unknown user matches no interactions.
    """
    micros = F.col("micros")
    queries = (
        requests.select(
            "request_id", "user_id", epoch_micros("last_date").alias("micros")
        )
        .withColumn("fraction", F.pmod(micros, F.lit(MICROS_PER_SECOND)))
        .withColumn("timestamp", F.expr(f"(micros - fraction) div {MICROS_PER_SECOND}"))
    )
    activity = interactions.select(
        "user_id",
        "timestamp",
        F.lit(1).alias("visible_rows"),
        F.col("timestamp").alias("earliest"),
        F.col("timestamp").alias("latest"),
        *(F.when(F.col("action") == action, 1).alias(action) for action in ACTIONS),
    )
    first_solves = _get_first_seen_times(
        interactions.filter(F.col("action") == "correct")
    ).withColumn("solved_steps", F.lit(1))
    count_columns = ["visible_rows", *ACTIONS, "solved_steps"]
    asof_totals = totals_asof(
        activity.unionByName(first_solves, allowMissingColumns=True),
        queries.dropna(subset="timestamp"),
        "user_id",
        {**dict.fromkeys(count_columns, F.sum), "earliest": F.min, "latest": F.max},
    )
    fractional_seconds = F.col("fraction") / MICROS_PER_SECOND
    return (
        queries.join(asof_totals, ["user_id", "timestamp"], "left")
        .fillna(0, count_columns)
        .select(
            "request_id",
            "user_id",
            *count_columns,
            (F.col("timestamp") - F.col("earliest") + fractional_seconds).alias(
                "time_since_first"
            ),
            (F.col("timestamp") - F.col("latest") + fractional_seconds).alias(
                "time_since_last"
            ),
        )
    )
