"""Feature matrix operations: union, projection, imputation and joins of DataFrames keyed by user."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.errors import DataError
from finishline.operators.guards import (
    find_duplicate_keys,
    require_columns,
    require_empty,
    require_unique,
)
from finishline.operators.skew import lookup_join


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return f"`{name.replace('`', '``')}`"


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns whose SQL type is one of ``types``."""
    return [name for name, dtype in df.dtypes if dtype in types]


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_cohorts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, with a leading ``cohort`` column that identifies each row's source."""
    return union_tables(
        df.select(F.lit(cohort).alias("cohort"), "*") for cohort, df in tables.items()
    )


def select_features(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select ``user_id`` and the given features, raising ``DataError`` if a feature is missing."""
    require_columns(matrix, features)
    return matrix.select("user_id", *map(quoted, features))


def arrange_columns(
    matrix: DataFrame, leading: Sequence[str] = ("user_id",), drop: Sequence[str] = ()
) -> DataFrame:
    """Put the ``leading`` columns first and sort the rest alphabetically, omitting any that are listed in ``drop``."""
    return matrix.select(
        *map(quoted, [*leading, *sorted(set(matrix.columns) - {*leading, *drop})])
    )


def as_array(features: Sequence[str], name: str) -> str:
    """Build a SQL expression that packs the features, in order, into one ``array<double>`` column."""
    return f"cast(array({', '.join(f'double({quoted(feature)})' for feature in features)}) AS array<double>) AS {name}"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = columns_of_type(df, "double", "float")
    return df.withColumns(
        {
            name: F.expr(f"if(isnan({quoted(name)}), NULL, {quoted(name)})")
            for name in float_columns
        }
    )


def to_numeric_matrix(matrix: DataFrame, fill_value: int = -1) -> DataFrame:
    """Drop string columns, cast booleans to 0 and 1, and replace null and NaN with ``fill_value``."""
    flags = {
        name: F.col(quoted(name)).cast("int")
        for name in columns_of_type(matrix, "boolean")
    }
    return (
        matrix.drop(*columns_of_type(matrix, "string"))
        .withColumns(flags)
        .fillna(fill_value)
    )


def column_means(
    matrix: DataFrame, columns: Sequence[str], fallback: float = 0.0
) -> dict[str, float]:
    """Return each column's mean, ignoring null and NaN, or ``fallback`` if it has no other values."""
    means = (
        matrix.selectExpr(
            *(f"avg(nanvl({quoted(name)}, NULL))" for name in columns)
        ).first()
        if columns
        else ()
    )
    return {
        name: fallback if mean is None else mean for name, mean in zip(columns, means)
    }


def fill_missing(matrix: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN with the per-column fill values in ``values``."""
    return (
        matrix.fillna({quoted(name): value for name, value in values.items()})
        if values
        else matrix
    )


def fill_with_means(
    matrix: DataFrame, learn_from: DataFrame | None = None, fallback: float = 0.0
) -> DataFrame:
    """Impute null and NaN in every floating-point column with its mean, or ``fallback`` if the mean is undefined.

    The means are computed from ``learn_from``, which defaults to the matrix itself.
    """
    columns = columns_of_type(matrix, "double", "float")
    return fill_missing(
        matrix,
        column_means(matrix if learn_from is None else learn_from, columns, fallback),
    )


def restrict_to_users(
    matrix: DataFrame, users: DataFrame, strict: bool = False
) -> DataFrame:
    """Filter the matrix to the given distinct users, adding a null row with ``found`` false for each unmatched user.

    With ``strict``, an unmatched user raises ``DataError`` instead.
    """
    unmatched = users.join(matrix.select("user_id").distinct(), "user_id", "left_anti")
    if strict:
        require_empty(unmatched, "users have no feature row")
    matched = lookup_join(matrix, users, ["user_id"])
    return union_tables(
        [
            unmatched.withColumn("found", F.lit(False)),
            matched.withColumn("found", F.lit(True)),
        ]
    )


class KeySplit(NamedTuple):
    """A matrix split into rows with a unique ``user_id`` and all rows with a duplicated one."""

    unique: DataFrame
    repeated: DataFrame


def split_duplicate_keys(matrix: DataFrame) -> KeySplit:
    """Separate rows with a unique ``user_id`` from the ambiguous rows that share one."""
    flagged = lookup_join(
        matrix,
        find_duplicate_keys(matrix).withColumn("_repeated", F.lit(True)),
        ["user_id"],
        "left",
    )
    is_duplicate = F.col("_repeated").isNotNull()
    return KeySplit(
        flagged.filter(~is_duplicate).drop("_repeated"),
        flagged.filter(is_duplicate).drop("_repeated"),
    )


def attach_features(
    users: DataFrame, block: DataFrame, strict: bool = False
) -> DataFrame:
    """Left join a feature block onto a DataFrame with one row per user, without join fan-out.

    ``match_status`` is ``matched``, ``missing`` or ``repeated``; the features are null unless matched.
    Duplicate keys in ``users`` raise ``DataError``. With ``strict``, so do duplicate keys in ``block``.
    """
    require_unique(users, "the users")
    if strict:
        require_unique(block, "the feature block")
    matches = union_tables(
        [
            find_duplicate_keys(block).withColumn("match_status", F.lit("repeated")),
            split_duplicate_keys(block).unique.withColumn(
                "match_status", F.lit("matched")
            ),
        ]
    )
    return users.join(matches, "user_id", "left").fillna({"match_status": "missing"})


def join_feature_blocks(
    blocks: Mapping[str, DataFrame], keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Join named feature blocks on ``keys``, raising ``DataError`` unless every block has every key exactly once."""
    columns = [
        name for block in blocks.values() for name in block.columns if name not in keys
    ]
    if len(set(columns)) < len(columns):
        raise DataError(
            f"columns in several blocks: {sorted({name for name in columns if columns.count(name) > 1})}"
        )
    tagged = union_tables(
        block.select(*keys, F.lit(name).alias("block"))
        for name, block in blocks.items()
    )
    counts = tagged.groupBy(*keys).agg(
        *(F.count_if(F.col("block") == name).alias(f"{name}_rows") for name in blocks)
    )
    require_empty(
        counts.filter(" OR ".join(f"`{name}_rows` != 1" for name in blocks)),
        "blocks do not match one to one",
    )
    return reduce(lambda left, right: left.join(right, list(keys)), blocks.values())


def feature_quantiles(
    matrix: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate percentile ``value`` per ``feature`` and ``percent``, with at most 0.01% rank error."""
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    sketches = matrix.agg(
        F.count("*").alias("users"),
        *(
            F.percentile_approx(name, fractions, 10_000).alias(name)
            for name in features
        ),
    )
    return (
        sketches.unpivot("users", list(features), "feature", "values")
        .select("feature", "users", F.posexplode("values").alias("index", "value"))
        .select(
            "feature",
            F.get(F.lit(list(percentiles)), "index").alias("percent"),
            "users",
            "value",
        )
    )
