"""Table staging, result persistence and Spark session configuration for operator runs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from finishline.operators.skew import Stage
from finishline.sources.workspace import Workspace, scratch_space

_STAGING_CONF = {
    # Each step writes a table to shared storage, so its shuffle files can be deleted once the write completes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit batch size: Python workers are reused across tasks and retain much of their largest batch's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes intermediate tables to shared storage. The tables are deleted on exit."""
    with session_settings(spark, _STAGING_CONF), scratch_space(spark) as scratch:
        yield scratch.stage


def persist_result(df: DataFrame) -> DataFrame:
    """Write a result to shared storage so that it remains available after its intermediate tables are deleted."""
    return Workspace.open(df.sparkSession).write("result", df)
