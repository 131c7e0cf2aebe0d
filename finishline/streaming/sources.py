"""Streaming sources over Parquet directories. The jobs also accept any other stream with the same schema."""

from pyspark.sql import DataFrame, SparkSession

from finishline.schema import LOG_ARCHIVE_SCHEMA, LOG_SCHEMA

FILES_PER_BATCH = 1_000


def _file_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def log_stream(
    spark: SparkSession,
    input_dir: str,
    log_type: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream events or submissions from a directory."""
    return _file_stream(spark, input_dir, LOG_SCHEMA[log_type], files_per_batch)


def archive_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream archive deliveries from a directory."""
    return _file_stream(spark, input_dir, LOG_ARCHIVE_SCHEMA, files_per_batch)
