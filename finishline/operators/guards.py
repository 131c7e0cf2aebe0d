"""Fail-fast data quality checks that raise, with sample violations, before a job produces misleading results."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.errors import DataError

MAX_ERROR_EXAMPLES = 5


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataError`` with sample rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataError(f"{message}, for example {[row.asDict() for row in examples]}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``DataError`` if any of the columns is missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise DataError(f"missing columns: {missing}")


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the user IDs that appear in more than one row."""
    return df.groupBy("user_id").count().filter(F.col("count") > 1).select("user_id")


def require_unique(df: DataFrame, description: str) -> None:
    """Raise ``DataError`` if ``user_id`` is not unique."""
    require_empty(find_duplicate_keys(df), f"keys repeat in {description}")


def require_disjoint(left: DataFrame, right: DataFrame) -> None:
    """Raise ``DataError`` if any user appears in both DataFrames."""
    overlap = (
        left.select("user_id")
        .distinct()
        .join(right.select("user_id").distinct(), "user_id")
    )
    require_empty(overlap, "the sides share users")
