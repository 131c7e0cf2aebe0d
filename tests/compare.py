"""Test helpers for order-insensitive row comparison."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains none.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[dict]:
    """Collect a table's rows as dictionaries."""
    return _as_arrow(table).to_pylist()


def rows_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index a table's rows by key, asserting that the key is unique."""
    rows = collect_rows(table)
    result = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(result) == len(rows), f"{key_cols} is not a key"
    return result


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = _as_arrow(actual)
    actual_rows = collect_rows(actual)
    expected_rows = expected if isinstance(expected, list) else collect_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    float_cols = [field.name for field in actual.schema if "double" in str(field.type)]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    def sort_key(row: dict) -> list[str]:
        rounded = (
            f"{row[name]:.6e}" for name in float_cols if isinstance(row[name], float)
        )
        return [*(repr(row[name]) for name in exact_cols), *rounded]

    for left, right in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert left.keys() == right.keys()
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert (
            not differences
        ), f"row {[left[name] for name in exact_cols[:4]]} differs: {differences}"


def pairwise_auc(rows: list[dict], score_col: str = "is_gone") -> float | None:
    """Compute ROC AUC by comparing every pair of a positive (completed) and a negative user."""
    positives = [row[score_col] for row in rows if row["completed"]]
    negatives = [row[score_col] for row in rows if not row["completed"]]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        u_statistic / len(positives) / len(negatives)
        if positives and negatives
        else None
    )
