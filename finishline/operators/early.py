"""Each user's early observation window: the only part of the logs that features may use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.functions.clock import to_timestamp_ntz
from finishline.operators.skew import Stage, lookup_join
from finishline.schema import EARLY_WINDOW, EVENT, LOGS

LOG_CUTOFFS = tuple(f"{log}_cutoff" for log in LOGS)


def _window_end(timestamps: Column, window: int) -> Column:
    if window < 0:
        raise ValueError("a negative window would lose every user")
    return F.min(timestamps) + window


def _cutoff_aggregates(window: int) -> list[Column]:
    timestamp = F.col("timestamp")
    per_log = (
        _window_end(F.when(F.col("log") == log, timestamp), window).alias(
            f"{log}_cutoff"
        )
        for log in LOGS
    )
    return [_window_end(timestamp, window).alias("cutoff"), *per_log]


def user_cutoffs(interactions: DataFrame, window: int = EARLY_WINDOW) -> DataFrame:
    """Return the inclusive end of each user's observation window.

    ``cutoff`` is measured from the user's first row in either log. ``event_cutoff`` and
    ``submission_cutoff`` are measured from their first row in that log, and are null if there is none.
    """
    return interactions.groupBy("user_id").agg(*_cutoff_aggregates(window))


def own_log_cutoff() -> Column:
    """Select the ``LOG_CUTOFFS`` column that matches the row's source log."""
    return F.when(F.col("log") == EVENT, F.col("event_cutoff")).otherwise(
        F.col("submission_cutoff")
    )


def _require_cutoff(cutoff: Column) -> Column:
    """Return the cutoff, failing the job on a null so that the user is not silently filtered out."""
    message = F.format_string(
        "the cut would lose user %s, who has no cutoff", "user_id"
    )
    return F.coalesce(cutoff, F.raise_error(message))


def filter_to_cutoff(
    df: DataFrame, cutoffs: DataFrame, cutoff: Column | None = None
) -> DataFrame:
    """Join ``cutoffs`` (one row per user) and keep the rows at or before their user's cutoff.

    ``cutoff`` defaults to the column of that name. The job fails at execution time if a user has no cutoff.
    """
    upper_bound = _require_cutoff(F.col("cutoff") if cutoff is None else cutoff)
    return lookup_join(df, cutoffs, ["user_id"], "left", hashed=True).filter(
        F.col("timestamp") <= upper_bound
    )


def early_rows(interactions: DataFrame, window: int = EARLY_WINDOW) -> DataFrame:
    """Return rows within ``window`` seconds of the user's first row in either log, with that ``cutoff`` added."""
    return filter_to_cutoff(
        interactions, user_cutoffs(interactions, window).select("user_id", "cutoff")
    )


def early_rows_per_log(
    interactions: DataFrame, window: int = EARLY_WINDOW
) -> DataFrame:
    """Return rows within ``window`` seconds of the user's first row in the same log.

    A late first submission shifts the submission window later. ``past_shared_cutoff`` flags the rows
    that are included here but excluded by :func:`early_rows`.
    """
    early = filter_to_cutoff(
        interactions, user_cutoffs(interactions, window), own_log_cutoff()
    )
    return early.select(
        *interactions.columns,
        (F.col("timestamp") > F.col("cutoff")).alias("past_shared_cutoff"),
    )


def early_rows_with_shared_cutoff(
    interactions: DataFrame, stage: Stage, window: int = EARLY_WINDOW
) -> DataFrame:
    """Return the rows of :func:`early_rows_per_log` with the shared ``cutoff`` that :func:`early_rows` filters on.

    A single pass over the log computes both the cutoffs and the row counts used to detect hot keys.
    """
    cutoffs = stage(
        interactions.groupBy("user_id").agg(
            *_cutoff_aggregates(window), F.count("*").alias("count")
        )
    )
    joined = lookup_join(
        interactions,
        cutoffs.drop("count"),
        ["user_id"],
        "left",
        sizes=cutoffs,
        hashed=True,
    )
    return joined.filter(F.col("timestamp") <= _require_cutoff(own_log_cutoff())).drop(
        *LOG_CUTOFFS
    )


def summarize_cutoffs(interactions: DataFrame, window: int = EARLY_WINDOW) -> DataFrame:
    """Return each user's window bounds as UTC wall-clock times, with row counts inside and after the window."""
    cutoffs = user_cutoffs(interactions, window).select("user_id", "cutoff")
    in_window = F.col("timestamp") <= F.col("cutoff")
    totals = (
        lookup_join(interactions, cutoffs, ["user_id"], hashed=True)
        .groupBy("user_id", "cutoff")
        .agg(
            F.min("timestamp").alias("start"),
            F.count_if(in_window).alias("visible_rows"),
            F.count_if(~in_window).alias("hidden_rows"),
        )
    )
    return totals.select(
        "user_id",
        to_timestamp_ntz("start").alias("first_date"),
        to_timestamp_ntz("cutoff").alias("last_date"),
        "visible_rows",
        "hidden_rows",
    )
