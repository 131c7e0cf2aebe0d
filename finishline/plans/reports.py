"""Jobs that publish prediction reports and evaluate them against the labels."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finishline.functions.ratios import RATIO_FEATURES, ratio_columns
from finishline.operators import metrics
from finishline.operators.activity import BASELINE_FEATURES, labelled_baseline
from finishline.operators.interactions import get_distinct_users
from finishline.operators.labels import LABEL, completion_flags
from finishline.operators.metrics import SCORE
from finishline.operators.skew import lookup_join
from finishline.sources.exports import read_reports, write_reports
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace

log = logging.getLogger(__name__)

REPORT = ("submit_num",)


def _labelled_scores(tables: Tables) -> DataFrame:
    """Left join report rows to the labels. Invalid probabilities become null, and unknown users get a null label."""
    scores = tables.outside_scores().withColumn(SCORE, metrics.valid_score())
    return lookup_join(
        scores, completion_flags(tables.interactions()), ["user_id"], "left"
    )


def report_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's exact ROC AUC and leaderboard rank."""
    reports = metrics.roc_auc(_labelled_scores(Tables(spark, data_dir)), REPORT).drop(
        "distinct_values"
    )
    has_auc = F.col("auc").isNotNull()
    return reports.withColumn(
        "place",
        F.when(
            has_auc, F.rank().over(Window.partitionBy(has_auc).orderBy(F.desc("auc")))
        ),
    )


def approx_report_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each report's ROC AUC to within 0.25 percentage points, without sorting scores."""
    return metrics.approximate_roc_auc(
        _labelled_scores(Tables(spark, data_dir)), REPORT
    )


def report_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's confusion matrix, where a score above 0.5 predicts completion."""
    return metrics.confusion_counts(_labelled_scores(Tables(spark, data_dir)), REPORT)


def report_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each report's probabilities over ten equal-width bins."""
    return metrics.score_histogram(Tables(spark, data_dir).outside_scores(), REPORT)


def report_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report has exactly one probability per training user, and count violations by type."""
    tables = Tables(spark, data_dir)
    return metrics.report_coverage(
        tables.outside_scores(), REPORT, get_distinct_users(tables.interactions())
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each baseline count and ratio against the completion label."""
    users = labelled_baseline(Tables(spark, data_dir).interactions()).select(
        "*", *ratio_columns()
    )
    feature_values = users.unpivot(
        LABEL, [*BASELINE_FEATURES, *RATIO_FEATURES], "feature", "value"
    )
    auc_by_feature = metrics.roc_auc(feature_values, ["feature"], "value")
    return auc_by_feature.select(
        "feature", "positives", "negatives", "distinct_values", "auc"
    )


def write_prediction_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    report_date: datetime.date = datetime.date(2024, 9, 1),
) -> DataFrame:
    """Write each set of scores as a dated CSV report under ``reports``, then read the reports back.

    A rerun for the same date overwrites them. The metadata of ``report_name`` lists their ``paths``.
    """
    paths = write_reports(
        Tables(spark, data_dir).outside_scores(),
        Workspace.open(spark, work_dir),
        report_date,
    )
    log.info("reports written: %s", paths)
    return read_reports(spark, paths.values()).withMetadata(
        "report_name", {"paths": list(paths.values())}
    )
