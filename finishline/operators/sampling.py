"""Random splits and samples of exact size.

All randomness comes from a seeded hash of the user ID, so results are deterministic regardless of
row order, cluster size or task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finishline.operators.labels import LABEL
from finishline.operators.ordered import running_totals
from finishline.operators.skew import lookup_join
from finishline.schema import DEFAULT_SEED

RANGES_PER_PARTITION = 4


def _ticket(seed: int, *extra_columns: str) -> Column:
    return F.xxhash64(
        F.lit(seed).cast("long"), F.col("user_id").cast("long"), *extra_columns
    )


def with_random_rank(
    users: DataFrame, seed: int = DEFAULT_SEED, strata: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank, ``place``, to distinct users, ordered by stratum and randomly within each stratum.

    Users are ranked within equal-width hash ranges, so only the per-range counts go to a single task.
    The number of ranges scales with the shuffle partition count and does not affect the ranks.
    """
    num_ranges = RANGES_PER_PARTITION * int(
        users.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.struct(
        *strata, F.shiftright("_ticket", 64 - num_ranges.bit_length()).alias("range")
    )
    hashed_users = users.withColumns({"_ticket": _ticket(seed), "place": F.lit(1)})
    return running_totals(
        hashed_users, [], ["_ticket", "user_id"], bucket, {"place": F.sum}
    ).drop("_ticket")


def is_sampled(fraction: float, round_up: bool = False) -> Column:
    """Return a systematic sampling predicate that selects an evenly spaced ``fraction`` of the ranks.

    The total sample size is rounded down unless ``round_up`` is set. Each stratum is within one row of its target.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
    )
    return (
        F.col("place") * numerator + (denominator - 1 if round_up else 0)
    ) % denominator < numerator


def fold_number(folds: int) -> Column:
    """Assign ranks to folds round-robin, so fold sizes differ by at most one, overall and per stratum."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return ((F.col("place") - 1) % folds).cast("int")


def _with_split_label(ranked_users: DataFrame, is_test: Column) -> DataFrame:
    return ranked_users.withColumn(
        "side", F.when(is_test, "test").otherwise("train")
    ).drop("place")


def split_users(
    users: DataFrame, test_share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``side`` column: ``test`` for ``test_share`` of the users (rounded down) and ``train`` for the rest."""
    return _with_split_label(with_random_rank(users, seed), is_sampled(test_share))


def split_train_test(
    df: DataFrame, user_splits: DataFrame, sizes: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Split ``df`` into ``train`` and ``test`` DataFrames according to each user's ``side``.

    Pass precomputed row counts per user (column ``count``) as ``sizes`` to save a scan of ``df`` on each split read.
    """

    def select_split(split_name: str) -> DataFrame:
        user_ids = user_splits.filter(F.col("side") == split_name).select("user_id")
        return lookup_join(df, user_ids, ["user_id"], sizes=sizes, hashed=True).select(
            *df.columns
        )

    return {split_name: select_split(split_name) for split_name in ("train", "test")}


def stratified_split(
    labelled: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``side`` column that assigns ``test_share`` of the users (rounded up) to ``test``, stratified by label."""
    return _with_split_label(
        with_random_rank(labelled, seed, [LABEL]), is_sampled(test_share, round_up=True)
    )


def with_folds(
    labelled: DataFrame, folds: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column that assigns users to evenly sized folds, stratified by label."""
    return (
        with_random_rank(labelled, seed, [LABEL])
        .withColumn("fold", fold_number(folds))
        .drop("place")
    )


def sample_distinct_users(
    users: DataFrame, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``sample_size`` of the distinct users uniformly at random."""
    return users.orderBy(_ticket(seed), "user_id").limit(sample_size)


def sample_rows_by_user(
    row_counts: DataFrame, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``sample_size`` log rows without replacement and return the number of ``draws`` per sampled user.

    Only each user's ``total_rows``, given in ``row_counts``, is needed. Conceptually, every row gets an exponentially
    distributed arrival time and the earliest rows are selected. A user's next inter-arrival time is an exponential
    variate divided by their remaining row count (Rényi, 1953). Only the first ``sample_size`` users to
    arrive can contribute to the first ``sample_size`` rows.
    """
    uniform = (F.shiftrightunsigned(_ticket(seed, "turn"), 12) + 0.5) / 2**52
    interarrival_time = -F.log(uniform) / (F.col("total_rows") - F.col("turn") + 1)
    first_draw = F.lit(1).cast("long")
    return (
        row_counts.withColumn("turn", first_draw)
        .orderBy(interarrival_time, "user_id")
        .limit(sample_size)
        .withColumn(
            "turn",
            F.explode(
                F.sequence(first_draw, F.least("total_rows", F.lit(sample_size)))
            ),
        )
        .withColumn(
            "arrival",
            F.sum(interarrival_time).over(
                Window.partitionBy("user_id").orderBy("turn")
            ),
        )
        .orderBy("arrival", "user_id")
        .limit(sample_size)
        .groupBy("user_id")
        .agg(F.count("*").alias("draws"))
    )
