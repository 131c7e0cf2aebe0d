"""Order-dependent computations that never put all rows of a key into one window partition.

A key's rows are split into consecutive blocks, such as the days of a user's history. Each block is
reduced to a partial aggregate, a window over those few aggregates computes each block's carry-over
from the preceding blocks, and that carry-over is prepended to the block as one extra row.
The window over the input rows then only has to span a single block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions.clock import period_number
from finishline.operators.skew import find_hot_keys, partition_count
from finishline.schema import DAY

BUSY_DAY_ROWS = 1_000_000

# An aggregate that can merge its own partial results, such as ``F.sum``, ``F.max`` or ``F.bit_or``.
MergeFunction = Callable[[str], Column]
# Repartitions a DataFrame by key and day; see :func:`make_day_partitioner`.
Partitioner = Callable[[DataFrame], DataFrame]


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    totals: Mapping[str, MergeFunction],
    wanted: Column | None = None,
) -> DataFrame:
    """Replace each column in ``totals`` with its cumulative aggregate per key, including the current row.

    ``order`` must uniquely identify a row within its key, and ``block`` must be non-decreasing in that order.
    All rows are aggregated, but only those matching ``wanted`` (all by default) are returned.
    """
    # Keep the totals last, matching the window's column order, so both consumers of ``rows`` can reuse one shuffle.
    rows = rows.select(
        block.alias("_block"),
        (F.lit(True) if wanted is None else wanted).alias("_wanted"),
        "*",
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        rows.groupBy(*keys, "_block")
        .agg(
            F.max("_wanted").alias("_wanted"),
            *(merge(name).alias(name) for name, merge in totals.items()),
        )
        .withColumns(
            {name: merge(name).over(preceding_blocks) for name, merge in totals.items()}
        )
        .filter("_wanted")
    )
    cumulative = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumn("_own", F.lit(True))
        .unionByName(
            carry_over.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: merge(name).over(cumulative) for name, merge in totals.items()}
        )
        .filter(F.col("_own") & F.col("_wanted"))
        .drop("_block", "_own", "_wanted")
    )


def make_day_partitioner(log: DataFrame, key: str, growth: int = 1) -> Partitioner:
    """Return a function that repartitions rows by ``key`` and day.

    The partition count scales with the size of ``log``. A key and day with more than ``BUSY_DAY_ROWS`` rows in
    ``log`` is salted with the input partition ID, so it keeps its input parallelism.
    """
    keys = [key, "_block"]
    day = period_number("timestamp", DAY).alias("_block")
    hot_days = find_hot_keys(
        log.groupBy(key, day).count(), keys, BUSY_DAY_ROWS
    ).withColumn("_busy", F.lit(True))
    num_partitions = partition_count(log, growth)
    salt = F.when(F.col("_busy"), F.spark_partition_id())

    def partition_by_day(rows: DataFrame) -> DataFrame:
        flagged = rows.select("*", day).join(hot_days, keys, "left")
        return (
            flagged.select(salt.alias("_piece"), "*")
            .drop("_busy")
            .repartition(num_partitions, *keys, "_piece")
        )

    return partition_by_day


def _aggregate_to_next_instant(
    df: DataFrame, key: str, totals: Mapping[str, MergeFunction], latest: Sequence[str]
) -> DataFrame:
    """Aggregate each change into the day's next as-of timestamp, or else its last timestamp, without a shuffle.

    A salted partition of a hot day does not contain every as-of timestamp, so its changes keep their own timestamps.
    """
    partition_keys = [key, "_block", "_piece"]
    ts = F.col("timestamp")
    # One numeric key sorts much faster than columns that mostly tie, and leaves the window's input nearly sorted.
    sort_key = (F.col("_hash").cast("long") * DAY - F.pmod(ts, F.lit(DAY))) * 2 + F.col(
        "_asked"
    ).isNull().cast("int")
    df = df.withColumn("_hash", F.hash(*partition_keys)).sortWithinPartitions(sort_key)
    descending_window = Window.partitionBy("_hash", *partition_keys).orderBy(
        ts.desc(), F.desc("_asked")
    )
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    target_ts = F.coalesce(
        F.min(F.when(F.col("_asked"), ts)).over(lookahead_window),
        F.max(ts).over(lookahead_window),
    )
    # Give all changes in the same second their maximum value, so the timestamp alone determines the latest value.
    max_per_second = {
        name: F.max(name).over(descending_window.rangeBetween(0, 0)) for name in latest
    }
    return (
        df.withColumns(
            {
                "_due": F.when(F.col("_piece").isNull(), target_ts).otherwise(ts),
                **max_per_second,
            }
        )
        .groupBy(*partition_keys, "_due")
        .agg(
            *(
                merge(name).alias(name)
                for name, merge in {**totals, "_asked": F.max}.items()
            ),
            *(
                F.max_by(name, F.when(F.col(name).isNotNull(), ts)).alias(name)
                for name in latest
            ),
        )
        .withColumnRenamed("_due", "timestamp")
    )


def totals_asof(
    changes: DataFrame,
    asof_times: DataFrame,
    key: str,
    totals: Mapping[str, MergeFunction],
    latest: Sequence[str] = (),
    block_seconds: int = DAY,
    deal: Partitioner | None = None,
) -> DataFrame:
    """Aggregate each key's changes as of every distinct ``(key, timestamp)`` in ``asof_times``, inclusive.

    Columns in ``totals`` are aggregated over all those changes. Columns in ``latest`` take their most recent
    non-null value, breaking ties by the maximum. Both are null before the key's first change.

    Changes and as-of timestamps are unioned into a timeline with one row per key and second, so the cost grows with
    the sum of their sizes rather than the product, and a window partition holds at most ``block_seconds`` rows.

    If ``deal`` is a partitioner from :func:`make_day_partitioner`, changes are pre-aggregated within each day, reducing
    the timeline to one row per as-of timestamp and day. Their columns only need to exist after ``deal`` is applied.
    """
    queries = asof_times.select(key, "timestamp", F.lit(True).alias("_asked"))
    if deal is None:
        rows = changes.select(key, "timestamp", *totals, *latest).unionByName(
            queries, allowMissingColumns=True
        )
    else:
        rows = _aggregate_to_next_instant(
            deal(changes.unionByName(queries, allowMissingColumns=True)),
            key,
            totals,
            latest,
        )
    per_second_aggs = {**totals, **dict.fromkeys([*latest, "_asked"], F.max)}
    update_times = {
        f"_time_of_{name}": F.when(F.col(name).isNotNull(), F.col("timestamp"))
        for name in latest
    }
    timeline = (
        rows.groupBy(key, "timestamp")
        .agg(*(merge(name).alias(name) for name, merge in per_second_aggs.items()))
        .withColumns(update_times)
    )
    latest_aggs = dict.fromkeys(latest, lambda name: F.max_by(name, f"_time_of_{name}"))
    aggs = {**totals, **latest_aggs, **dict.fromkeys(update_times, F.max)}
    block = period_number("timestamp", block_seconds)
    return running_totals(
        timeline, [key], ["timestamp"], block, aggs, F.col("_asked")
    ).drop("_asked", *update_times)


def predecessors(
    rows: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    rank: Column | None = None,
) -> DataFrame:
    """Return the ``order`` columns of the previous block's last row, for every block of a key except the first.

    Union the result with ``rows`` so that ``lag`` works across block boundaries. ``rank`` is a single numeric
    sort key that orders a block's rows the same way as multiple ``order`` columns.
    """
    # Scalar columns allow a hash aggregate; aggregating a struct requires a sort.
    if rank is not None:
        last_row = F.struct(
            F.max(order[0]).alias(order[0]),
            *(F.max_by(name, rank).alias(name) for name in order[1:]),
        )
    else:
        last_row = (
            F.max(F.struct(*order))
            if len(order) > 1
            else F.struct(F.max(order[0]).alias(order[0]))
        )
    return (
        rows.groupBy(*keys, block)
        .agg(last_row.alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy(block))
        )
        .filter(F.col("_last").isNotNull())
        .select(*keys, block, "_last.*")
    )
