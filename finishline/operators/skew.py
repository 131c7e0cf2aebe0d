"""Utilities for skewed data, where one user, step or duplicated row can account for a large share of all rows."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from finishline.errors import DataError

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
COPIES_PER_CHUNK = 50_000
MIN_PARTITION_INPUT_BYTES = 512 << 10
MAX_PARTITION_INPUT_BYTES = 32 << 20
MAX_PARTITIONS = 20_000
# The size Spark reports for an input that has no size estimate.
_UNKNOWN_BYTES = 2**63 - 1

# Materializes an intermediate table and reads it back, like ``Workspace.stage``, so that Spark knows its size.
Stage = Callable[[DataFrame], DataFrame]


def unstaged(table: DataFrame) -> DataFrame:
    """Return the table without materializing it. This is the no-op ``Stage``."""
    return table


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate of the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(table._jdf.queryExecution().optimizedPlan()) <= threshold


def partition_count(table: DataFrame, growth: int) -> int:
    """Choose a partition count from the estimated size of the table's largest input.

    The count grows quickly until all cores are in use, then at a rate that keeps the data per task constant.
    """
    spark = table.sparkSession
    leaf_plans = table._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = max(
        _estimated_bytes(leaf_plans.apply(index)) for index in range(leaf_plans.size())
    )
    partitions_by_cores = min(
        input_bytes // MIN_PARTITION_INPUT_BYTES + 1,
        spark.sparkContext.defaultParallelism,
    )
    if input_bytes >= _UNKNOWN_BYTES:
        partitions_by_size = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        partitions_by_size = min(
            input_bytes * growth // MAX_PARTITION_INPUT_BYTES, MAX_PARTITIONS
        )
    return max(partitions_by_cores, partitions_by_size, 2)


def spread(
    table: DataFrame, *keys: Column | str, at_least: int = 1, growth: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before an operation that multiplies the row count.

    The partition count is explicit because adaptive query execution (AQE) would coalesce the small partitions.
    ``growth`` is the operation's approximate memory use as a multiple of that needed to sort the input rows.
    """
    return table.repartition(max(partition_count(table, growth), at_least), *keys)


def find_hot_keys(
    sizes: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``hot_key_rows`` (top ``MAX_HOT_KEYS`` only), with a broadcast hint."""
    hot_keys = sizes.filter(F.col("count") > hot_key_rows)
    return F.broadcast(
        hot_keys.orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS).select(*keys)
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    sizes: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per join key, avoiding skew from hot keys.

    A small enough table is broadcast. Otherwise only its entries for the most frequent keys (at most
    ``MAX_HOT_KEYS``) are broadcast, so rows with those keys are not shuffled; all other rows use a regular
    shuffle join. AQE cannot handle this skew by itself when ``table`` is aggregated by the same keys.
    That path scans ``rows`` more than once, so it should be cheap to read.
    Pass precomputed row counts per key (column ``count``) as ``sizes`` to save one of those scans.

    With ``hashed``, a shuffle hash join keeps each partition of ``table`` in memory and avoids sorting ``rows``.
    This suits a narrow table with far fewer rows, such as one per user.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)

    non_null_df = rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    hot_keys = find_hot_keys(
        non_null_df.groupBy(*keys).count() if sizes is None else sizes,
        keys,
        hot_key_rows,
    )
    hot_df = rows.join(hot_keys, keys, "left_semi").join(
        F.broadcast(table.join(hot_keys, keys)), keys, how
    )
    cold_df = rows.join(hot_keys, keys, "left_anti").join(
        table.hint("shuffle_hash") if hashed else table, keys, how
    )
    return cold_df.unionByName(hot_df)


def collect_bounded(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a table that is expected to be small, such as pivot values, to the driver.

    Raises ``DataError`` instead of truncating if there are more than ``limit`` rows.
    """
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(f"expected at most {limit} {description}, found more")
    return rows


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in ``copies``. Counts are pre-aggregated before the shuffle."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(
    rows: DataFrame, keys: Sequence[str], last_number_col: str = "copies"
) -> DataFrame:
    """Repeat each row ``copies`` times, with consecutive values of ``number`` that end at ``last_number_col``.

    Each key's number range is distributed across tasks in chunks, so even a single row with billions of copies
    is expanded in parallel. Each output partition is sorted by key and number.
    """
    last = F.col(last_number_col)
    chunk_starts = F.sequence(
        last - F.col("copies") + 1, last, F.lit(COPIES_PER_CHUNK).cast("long")
    )
    chunks = rows.filter(F.col("copies") > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        spread(
            chunks,
            *keys,
            F.floor(F.col("_start") / COPIES_PER_CHUNK),
            at_least=num_cores,
        )
        .sortWithinPartitions(*keys, "_start")
        .withColumn(
            "number",
            F.explode(
                F.sequence(
                    "_start", F.least(F.col("_start") + (COPIES_PER_CHUNK - 1), last)
                )
            ),
        )
        .drop("copies", "_start")
    )
