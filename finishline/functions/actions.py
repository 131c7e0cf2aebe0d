"""Encode the six known actions as ranks and bit flags. Names must match exactly; any other value is unknown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from finishline.schema import ACTIONS, EVENT, EVENT_ACTIONS, SUBMISSION

UNKNOWN_RANK = len(ACTIONS)


def action_rank(action_col: str = "action") -> Column:
    """Return the action's index in ``ACTIONS`` (0 to 5), or null for an unknown action."""
    branches = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(ACTIONS)
    )
    return F.expr(f"CASE {action_col} {branches} END")


def action_order(action_col: str = "action") -> Column:
    """Return the action's rank as a non-null sort key, with unknown actions last."""
    return F.coalesce(action_rank(action_col), F.lit(UNKNOWN_RANK))


def action_name(rank: Column | str) -> Column:
    """Return the action name for a rank or sort key, or null if there is no match."""
    return F.get(F.lit(list(ACTIONS)), rank)


def action_bit(action_col: str = "action") -> Column:
    """Return the action's bit flag (0 if unknown), so ``bit_or`` can aggregate a group's actions into a bitmask."""
    branches = " ".join(
        f"WHEN '{name}' THEN {1 << rank}" for rank, name in enumerate(ACTIONS)
    )
    return F.expr(f"CASE {action_col} {branches} ELSE 0 END")


def has_action(bitmask: str, action: str) -> Column:
    """Check whether the bit for ``action`` is set in ``bitmask``."""
    return F.expr(f"getbit({bitmask}, {ACTIONS.index(action)}) = 1")


def known_action(action_col: str = "action") -> Column:
    """Return the action if it is in ``ACTIONS``, otherwise null."""
    return F.when(F.col(action_col).isin(*ACTIONS), F.col(action_col))


def is_logged_action(action: str) -> Column:
    """Check whether an interaction has the given action and comes from the expected log for that action."""
    expected_log = EVENT if action in EVENT_ACTIONS else SUBMISSION
    return (F.col("log") == expected_log) & (F.col("action") == action)
