"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 12

# These settings only affect performance; results do not depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A feature job has more stages than the default codegen cache holds, and both cohorts use the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("finishline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as metrics or definitions, via Arrow so that reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list:
    """Run independent Spark jobs concurrently to make use of otherwise idle cores.

    Results are returned in submission order. The jobs inherit the caller's job group and tags. When an
    exception propagates, jobs that have not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_JOBS))
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Any], Any],
    items: Iterable,
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Apply ``job`` to each item concurrently; see :func:`run_concurrently`."""
    return run_concurrently(
        spark, *(partial(job, item) for item in items), at_once=at_once
    )
