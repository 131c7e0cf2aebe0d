"""Jobs that ingest delivered exports, quarantine rejected records and audit deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.operators.interactions import select_log
from finishline.operators.matrices import union_tables
from finishline.schema import ACTION_COLUMN, LOGS
from finishline.sources import course_text, log_text
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace, scratch_space

log = logging.getLogger(__name__)


def _store_logs(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Write ``events``, ``submissions`` and ``quarantine``, and return the union of events and submissions.

    ``lines`` is staged first so that the input is parsed only once.
    """
    with scratch_space(workspace.spark) as scratch:
        lines = scratch.stage(lines)
        valid_df = log_text.valid_rows(lines)
        log_tables = {f"{name}s": select_log(valid_df, name) for name in LOGS}
        output_tables = workspace.write_all(
            {**log_tables, "quarantine": log_text.rejected_lines(lines)}
        )
    return union_tables(
        output_tables[f"{name}s"]
        .withColumn("log", F.lit(name))
        .withColumnRenamed(ACTION_COLUMN[name], "action")
        for name in LOGS
    ).select(*valid_df.columns)


def read_log_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into typed ``events`` and ``submissions`` tables, writing rejected lines to ``quarantine``.

    All three tables are written under ``loaded_files``.
    """
    lines = log_text.parse_files(Tables(spark, data_dir).log_files())
    return _store_logs(lines, Workspace.open(spark, work_dir).child("loaded_files"))


def read_zipped_logs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load zipped CSV exports into typed ``events`` and ``submissions``, writing rejected lines to ``quarantine``.

    All three tables are written under ``loaded_archives``. No rows are loaded from a corrupt archive.
    """
    lines = log_text.parse_archives(Tables(spark, data_dir).log_archives())
    return _store_logs(lines, Workspace.open(spark, work_dir).child("loaded_archives"))


def _build_delivery_audit(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    outcomes = log_text.file_outcomes(lines)
    audit = outcomes.join(log_text.with_superseded(deliveries), "delivery_id")
    return audit.select(
        "delivery_id", "file_name", *outcomes.drop("delivery_id").columns, "superseded"
    )


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's loaded and rejected line counts, and whether a later delivery superseded it."""
    deliveries = Tables(spark, data_dir).log_files()
    return _build_delivery_audit(deliveries, log_text.parse_files(deliveries))


def archive_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive member's loaded and rejected line counts, and whether a later delivery superseded it.

    An archive that cannot be opened is reported as a single row with no member.
    """
    deliveries = Tables(spark, data_dir).log_archives()
    return _build_delivery_audit(deliveries, log_text.parse_archives(deliveries))


def read_course_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load course exports into the declared 38-column schema. Fails if two headers map to the same column.

    Writes ``steps``, ``quarantine`` (rejected records) and ``repeated_steps`` under ``loaded_courses``.
    """
    workspace = Workspace.open(spark, work_dir).child("loaded_courses")
    with scratch_space(spark) as scratch:
        records = scratch.stage(
            course_text.parse_course_files(Tables(spark, data_dir).course_files())
        )
        steps = course_text.valid_steps(records)
        output_tables = workspace.write_all(
            {
                "steps": steps,
                "quarantine": course_text.rejected_records(records),
                "repeated_steps": course_text.repeated_steps(steps),
            }
        )
    if count := output_tables["repeated_steps"].count():
        log.warning(
            "%d step ids repeat within a file; they are listed in %s",
            count,
            workspace.path("repeated_steps"),
        )
    return output_tables["steps"]
