"""Jobs that process precomputed feature matrices."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.incremental.feature_store import FeatureStore
from finishline.operators import matrices
from finishline.operators.interactions import get_distinct_users
from finishline.operators.labels import completion_flags
from finishline.sources.exports import read_matrix_csv, write_matrix_csv
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace

log = logging.getLogger(__name__)

PROFILE_FEATURES = (
    "pretest_score",
    "video_minutes",
    "forum_posts",
    "prior_courses",
    "mobile_share",
    "legacy_index",
    "email_confirmed",
    "has_avatar",
    "device",
    "goal_note",
)


def _order_columns_by_type(matrix: DataFrame, *keys: str) -> DataFrame:
    """Order columns as keys, doubles, then flags and strings, so cohort-specific columns are also grouped by type."""
    double_columns = matrices.columns_of_type(matrix, "double")
    return matrix.select(*dict.fromkeys([*keys, *double_columns, *matrix.columns]))


def export_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    drop: Sequence[str] = ("legacy_index", "last_timestamp"),
) -> DataFrame:
    """Export the training matrix as gzipped CSV to ``feature_matrix.csv``, and return it as read back."""
    matrix = matrices.arrange_columns(
        Tables(spark, data_dir).stored_features(), drop=drop
    )
    path = write_matrix_csv(
        matrix, Workspace.open(spark, work_dir), "feature_matrix.csv"
    )
    log.info("feature matrix written to %s", path)
    return read_matrix_csv(spark, path, matrix.schema)


def load_features_mean_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both cohorts' matrices by column name and impute missing numeric values with the pooled mean."""
    combined_df = matrices.union_cohorts(Tables(spark, data_dir).stored_cohorts())
    return _order_columns_by_type(
        matrices.fill_with_means(combined_df), "cohort", "user_id"
    )


def load_features_constant_filled(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Load ``features`` for both cohorts, dropping strings, casting flags to 0/1 and filling missing values with -1.

    Fails if either cohort lacks a requested feature.
    """
    cohorts = Tables(spark, data_dir).stored_cohorts()
    return matrices.union_cohorts(
        {
            cohort: matrices.to_numeric_matrix(matrices.select_features(df, features))
            for cohort, df in cohorts.items()
        }
    )


def restrict_features_to_users(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Filter both cohorts' features to the training users. Unmatched users are flagged, or fail the job if ``strict``."""
    tables = Tables(spark, data_dir)
    combined_df = matrices.nan_to_null(matrices.union_cohorts(tables.stored_cohorts()))
    filtered_df = matrices.restrict_to_users(
        combined_df, get_distinct_users(tables.interactions()), strict
    )
    return _order_columns_by_type(filtered_df, "user_id", "found", "cohort")


def join_features_one_to_one(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join the labelled users to their stored features, returning exactly one row per user.

    Feature rows with duplicate keys are written to ``repeated_feature_rows``; with ``strict`` they fail the job.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.open(spark, work_dir)
    matrix = tables.stored_features()
    stored_tables = workspace.write_all(
        {
            "labels": completion_flags(tables.interactions()),
            "repeated_feature_rows": matrices.split_duplicate_keys(matrix).repeated,
        }
    )
    return matrices.attach_features(
        stored_tables["labels"], matrices.nan_to_null(matrix), strict
    )


def upsert_feature_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the training and then the scoring matrix into ``feature_store`` by user, and return its contents."""
    store = FeatureStore(Workspace.open(spark, work_dir).child("feature_store"))
    for cohort, matrix in Tables(spark, data_dir).stored_cohorts().items():
        store.apply(
            f"{len(store.batches())}-{cohort}",
            matrix.withColumn("cohort", F.lit(cohort)),
        )
    return _order_columns_by_type(store.read(), "user_id", "cohort")
