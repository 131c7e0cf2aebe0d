"""Jobs that sample, split and weight users. Results are deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.operators import sampling
from finishline.operators.guards import require_disjoint
from finishline.operators.interactions import get_distinct_users, select_log, union_logs
from finishline.operators.labels import completion_flags, with_class_weights
from finishline.operators.matrices import union_tables
from finishline.operators.skew import lookup_join
from finishline.schema import DEFAULT_SEED, LOGS
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace


def sample_users(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rows: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample log rows for a trial run and write their users' full histories to ``sampled_interactions``.

    Returns each user's row counts in the full log, the row-level sample and the written histories.
    """
    interactions = Tables(spark, data_dir).interactions()
    workspace = Workspace.open(spark, work_dir)
    total_counts = interactions.groupBy("user_id").agg(F.count("*").alias("total_rows"))
    sampled_users = workspace.write(
        "draws", sampling.sample_rows_by_user(total_counts, rows, seed)
    )
    sample = workspace.write(
        "sampled_interactions",
        lookup_join(interactions, sampled_users.select("user_id"), ["user_id"]),
    )
    sample_counts = sample.groupBy("user_id").agg(F.count("*").alias("sampled_rows"))
    return total_counts.join(
        sampled_users.join(sample_counts, "user_id"), "user_id", "left"
    ).fillna(0)


def split_logs_by_user(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    test_share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split both logs by user and write them to ``split/<side>_events`` and ``split/<side>_submissions``.

    Checks that the written train and test splits share no users, and returns each user's split and row count per log.
    """
    interactions = Tables(spark, data_dir).interactions()
    workspace = Workspace.open(spark, work_dir).child("split")
    assignments = workspace.write(
        "sides",
        sampling.split_users(get_distinct_users(interactions), test_share, seed),
    )
    splits = sampling.split_train_test(interactions, assignments)
    stored_logs = workspace.write_all(
        {
            f"{split}_{log}s": select_log(splits[split], log)
            for split in splits
            for log in LOGS
        }
    )

    stored_splits = {
        split: union_logs(
            stored_logs[f"{split}_events"], stored_logs[f"{split}_submissions"]
        )
        for split in splits
    }
    require_disjoint(*stored_splits.values())
    return (
        union_tables(
            df.withColumn("side", F.lit(split)) for split, df in stored_splits.items()
        )
        .groupBy("user_id", "side")
        .agg(*(F.count_if(F.col("log") == log).alias(f"{log}_rows") for log in LOGS))
    )


def stratified_holdout(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled users into training and holdout sets, stratified by label."""
    return sampling.stratified_split(
        completion_flags(Tables(spark, data_dir).interactions()), test_share, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled users to equal-sized cross-validation folds, stratified by label."""
    return sampling.with_folds(
        completion_flags(Tables(spark, data_dir).interactions()), folds, seed
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the labelled users so that both classes have the same total weight in training."""
    return with_class_weights(completion_flags(Tables(spark, data_dir).interactions()))
