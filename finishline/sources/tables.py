"""Readers for job input tables, resolved by name within a single directory."""

from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from finishline import schema
from finishline.operators.interactions import union_logs
from finishline.schema import COHORTS, EVENT, SCORING, SUBMISSION, TRAIN
from finishline.sources.course_text import read_course_csv
from finishline.sources.log_text import read_log_csv, read_log_zip
from finishline.sources.workspace import Workspace, path_exists

LOG_TABLES = {
    (TRAIN, EVENT): "step_events",
    (TRAIN, SUBMISSION): "step_submissions",
    (SCORING, EVENT): "scoring_events",
    (SCORING, SUBMISSION): "scoring_submissions",
}


@dataclass(frozen=True)
class Tables:
    """An input directory that stores each table as ``NAME.parquet``.

    Logs may instead be ``NAME.csv`` or ``NAME.zip``, and the course may be ``course_steps.csv``. Each
    path can be a file or a directory. Zipped logs are extracted once, to the checkpoint directory.
    """

    spark: SparkSession
    folder: str
    _unpacked: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _unpacking: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    def _zipped_log(self, name: str, log_type: str) -> DataFrame:
        with self._unpacking:
            if name not in self._unpacked:
                log_df = read_log_zip(self.spark, f"{self.folder}/{name}.zip", log_type)
                self._unpacked[name] = Workspace.open(self.spark).write(name, log_df)
            return self._unpacked[name]

    def _parquet(self, name: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _format_of(self, name: str, *fallbacks: str) -> str:
        available = (
            fmt
            for fmt in ("parquet", *fallbacks)
            if path_exists(self.spark, f"{self.folder}/{name}.{fmt}")
        )
        return next(available, "parquet")

    def log(self, log_type: str, cohort: str = TRAIN) -> DataFrame:
        """Read a cohort's event or submission log."""
        name = LOG_TABLES[cohort, log_type]
        match self._format_of(name, "csv", "zip"):
            case "csv":
                return read_log_csv(self.spark, f"{self.folder}/{name}.csv", log_type)
            case "zip":
                return self._zipped_log(name, log_type)
        return self._parquet(name, schema.LOG_SCHEMA[log_type])

    def interactions(self, cohort: str = TRAIN) -> DataFrame:
        """Union a cohort's events and submissions into one interaction log."""
        return union_logs(self.log(EVENT, cohort), self.log(SUBMISSION, cohort))

    def cohorts(self) -> dict[str, DataFrame]:
        """Return the interaction logs, keyed by cohort."""
        return {cohort: self.interactions(cohort) for cohort in COHORTS}

    def course(self) -> DataFrame:
        """Read the course table: one row per step, with its lesson and section attributes."""
        if self._format_of("course_steps", "csv") == "csv":
            return read_course_csv(self.spark, f"{self.folder}/course_steps.csv")
        return self._parquet("course_steps", schema.COURSE_SCHEMA)

    def course_files(self) -> DataFrame:
        """Read the course exports stored as raw CSV text."""
        return self._parquet("course_files", schema.COURSE_FILE_SCHEMA)

    def log_files(self) -> DataFrame:
        """Read the log exports delivered as raw CSV text."""
        return self._parquet("log_files", schema.LOG_FILE_SCHEMA)

    def log_archives(self) -> DataFrame:
        """Read the log exports delivered as zip archives."""
        return self._parquet("log_archives", schema.LOG_ARCHIVE_SCHEMA)

    def cutoff_requests(self) -> DataFrame:
        """Read the requested cutoff times for point-in-time user features."""
        return self._parquet("cutoff_requests", schema.CUTOFF_REQUEST_SCHEMA)

    def outside_scores(self) -> DataFrame:
        """Read the external predictions submitted for evaluation, identified by ``submit_num``."""
        return self._parquet("outside_scores", schema.SCORE_SCHEMA)

    def stored_features(self, cohort: str = TRAIN) -> DataFrame:
        """Read a precomputed feature matrix with ``user_id`` and arbitrary feature columns."""
        return self.spark.read.parquet(
            f"{self.folder}/stored_features_{cohort}.parquet"
        )

    def stored_cohorts(self) -> dict[str, DataFrame]:
        """Return the precomputed feature matrices, keyed by cohort."""
        return {cohort: self.stored_features(cohort) for cohort in COHORTS}
