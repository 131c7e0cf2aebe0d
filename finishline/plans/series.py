"""Jobs that treat a user's activity as a time series."""

from pyspark.sql import DataFrame, SparkSession

from finishline.datasets import FeatureMatrices, for_both_cohorts
from finishline.functions.clock import to_timestamp_ntz
from finishline.operators import series
from finishline.operators.early import early_rows_per_log
from finishline.relational.definitions import FeatureOptions
from finishline.schema import ACTIONS, EARLY_WINDOW
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace


def action_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time series of each user's first two days, with one row per active second and one channel per action."""
    points = series.action_channels(
        early_rows_per_log(Tables(spark, data_dir).interactions())
    )
    return points.select(
        "user_id", to_timestamp_ntz("timestamp").alias("date"), *ACTIONS
    )


def series_feature_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    window: int = EARLY_WINDOW,
) -> DataFrame:
    """Store 126 series statistics per user under ``series_features/<cohort>``, and return them by channel.

    A rerun replaces the stored matrices.
    """
    matrices = FeatureMatrices(
        Tables(spark, data_dir), Workspace.open(spark, work_dir), FeatureOptions(window)
    )
    return for_both_cohorts(
        spark,
        lambda cohort: series.unpivot_series_matrix(matrices.store_series(cohort)),
    )


def full_history_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time series statistics over each user's full history, with every channel as a 0/1 indicator."""
    return series.series_statistics(
        Tables(spark, data_dir).interactions(), series.INDICATOR_LEVELS
    )
