"""Parse event and submission logs delivered as plain or zipped CSV.

No input is silently dropped. The output has one row for line 1 of each file, which represents the
file itself, and one row for each subsequent non-empty line:

* ``delivery_id``, ``member`` (archives only) and ``line_no`` identify the source line;
* ``status`` is the file-level status: ``ok``, ``empty``, ``bad_header`` or an extraction error;
* ``problem`` and ``line`` hold the rejection reason and raw text, and are null for valid lines;
* ``log``, ``user_id``, ``step_id``, ``timestamp`` and ``action`` hold a valid line's parsed values.

Files are split into blocks of lines and repartitioned, so a large file is parsed in parallel.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from finishline.functions import csv_text
from finishline.operators.guards import require_columns
from finishline.operators.skew import lookup_join
from finishline.schema import ACTION_COLUMN, EVENT, LOG_NUMBERS, SUBMISSION
from finishline.sources import unzip

LINES_PER_BLOCK = 25_000
# Valid ID and timestamp patterns for delivered exports and trusted files, respectively.
DELIVERED_NUMBER = r"\A[0-9]{1,18}\z"
ANY_NUMBER = r"\A-?[0-9]+\z"
# Statuses of archives that could not be opened or verified.
BROKEN_ARCHIVE_STATUSES = ("no_content", "damaged")

cloudpickle.register_pickle_by_value(unzip)


def _parse_number(name: str, pattern: str) -> Column:
    return F.when(F.col(name).rlike(pattern), F.col(name)).try_cast("long")


def _with_layout(blocks: DataFrame) -> DataFrame:
    """Derive the log type, field count (``width``) and four column positions from each block's header."""
    names = F.col("names")
    has_numeric_cols = F.size(
        F.array_intersect(names, F.lit(list(LOG_NUMBERS)))
    ) == len(LOG_NUMBERS)
    action_pos, status_pos = (
        csv_text.find_column_position(names, ACTION_COLUMN[log_type])
        for log_type in (EVENT, SUBMISSION)
    )
    header = csv_text.without_carriage_return(csv_text.strip_bom(F.col("header")))
    return (
        blocks.withColumn("header", header)
        .withColumn("names", csv_text.parse_header(F.col("header")))
        .withColumns(
            {
                "log": F.when(
                    has_numeric_cols,
                    F.when(action_pos > 0, EVENT).when(status_pos > 0, SUBMISSION),
                ),
                "width": F.size(names),
                "action_at": F.coalesce(action_pos, status_pos),
                **{
                    f"{name}_at": csv_text.find_column_position(names, name)
                    for name in LOG_NUMBERS
                },
            }
        )
        .withColumn(
            "status",
            F.coalesce(
                "fault", F.when(F.col("log").isNull(), "bad_header").otherwise("ok")
            ),
        )
    )


def _rejection_reason() -> Column:
    has_unbalanced_quotes = (
        F.octet_length("line") - F.octet_length(F.replace(F.col("line"), F.lit('"')))
    ) % 2 == 1
    return (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("line_no") == 1, None)
        .when(F.col("fields").isNull() | has_unbalanced_quotes, "open_quote")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in LOG_NUMBERS)), "bad_number"
        )
    )


def _parse_blocks(
    blocks: DataFrame, file_keys: Sequence[str], number_pattern: str
) -> DataFrame:
    columns = (*LOG_NUMBERS, "action")
    return (
        _with_layout(blocks.repartition(*file_keys, "first_line"))
        .select("*", F.posexplode(F.split("text", "\n")).alias("index", "line"))
        .withColumn("line_no", F.col("first_line") + F.col("index"))
        .filter((F.col("line_no") == 1) | ~F.col("line").isin("", "\r"))
        .withColumn("line", csv_text.without_carriage_return(F.col("line")))
        .withColumn("fields", csv_text.split_fields(F.col("line")))
        .withColumns(
            {
                name: csv_text.unquote(F.try_element_at("fields", f"{name}_at"))
                for name in columns
            }
        )
        .withColumns(
            {name: _parse_number(name, number_pattern) for name in LOG_NUMBERS}
        )
        .withColumn("problem", _rejection_reason())
        .select(
            *file_keys,
            "line_no",
            "status",
            "problem",
            F.when(F.col("problem").isNotNull(), F.col("line")).alias("line"),
            "log",
            *LOG_NUMBERS,
            F.nullif("action", F.lit("")).alias("action"),
        )
    )


def parse_files(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries whose ``content`` is CSV text. Columns are matched by name, in any order."""
    lines = F.col("lines")
    block_starts = F.sequence(F.lit(1), F.size(lines), F.lit(LINES_PER_BLOCK))
    block_texts = F.transform(
        block_starts,
        lambda start: F.array_join(F.slice(lines, start, LINES_PER_BLOCK), "\n"),
    )
    content = F.coalesce("content", F.lit(""))
    blocks = (
        deliveries.withColumns(
            {"lines": F.split(content, "\n"), "fault": F.when(content == "", "empty")}
        )
        .select(
            "delivery_id", "fault", lines[0].alias("header"), block_texts.alias("texts")
        )
        .select(
            "delivery_id",
            "fault",
            "header",
            F.posexplode_outer("texts").alias("block", "text"),
        )
        .withColumn("first_line", F.col("block").cast("long") * LINES_PER_BLOCK + 1)
    )
    return _parse_blocks(blocks, ["delivery_id"], DELIVERED_NUMBER)


def parse_archives(
    deliveries: DataFrame, number_pattern: str = DELIVERED_NUMBER
) -> DataFrame:
    """Parse every UTF-8 ``.csv`` member of deliveries whose ``content`` is a zip archive."""
    archives = deliveries.select("delivery_id", "content")
    blocks = archives.mapInArrow(
        unzip.unzip_batches, from_arrow_schema(unzip.BLOCK_SCHEMA)
    )
    return _parse_blocks(blocks, ["delivery_id", "member"], number_pattern)


def _is_valid_line() -> Column:
    return (F.col("line_no") > 1) & F.col("problem").isNull()


def valid_rows(lines: DataFrame) -> DataFrame:
    """Return the valid lines as interactions with their source identifiers."""
    return lines.filter(_is_valid_line()).drop("line_no", "status", "problem", "line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines and files with their source identifiers and rejection reason."""
    return lines.filter(F.col("problem").isNotNull()).drop(
        "status", "log", *LOG_NUMBERS, "action"
    )


def file_outcomes(lines: DataFrame) -> DataFrame:
    """Return each parsed file's ``status`` and ``log``, with ``good_lines`` and ``bad_lines`` counts."""
    file_keys = [name for name in ("delivery_id", "member") if name in lines.columns]
    return lines.groupBy(*file_keys, "status", "log").agg(
        F.count_if(_is_valid_line()).alias("good_lines"),
        F.count_if((F.col("line_no") > 1) & F.col("problem").isNotNull()).alias(
            "bad_lines"
        ),
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``delivery_id`` for each ``file_name``, breaking ties by the highest ID."""
    latest = F.max(F.struct("delivered_at", "delivery_id"))
    return deliveries.groupBy("file_name").agg(
        latest["delivery_id"].alias("delivery_id")
    )


def with_superseded(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's ID and file name, and whether a later delivery supersedes it."""
    latest = latest_deliveries(deliveries).withColumnRenamed("delivery_id", "latest_id")
    return lookup_join(
        deliveries.select("delivery_id", "file_name"), latest, ["file_name"]
    ).select(
        "delivery_id",
        "file_name",
        (F.col("delivery_id") != F.col("latest_id")).alias("superseded"),
    )


def rows_of_latest_archives(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the valid rows from the latest uncorrupted archive for each file name."""
    intact_files = lines.filter(
        (F.col("line_no") == 1) & ~F.col("status").isin(*BROKEN_ARCHIVE_STATUSES)
    )
    candidates = deliveries.drop("content").join(
        intact_files.select("delivery_id").distinct(), "delivery_id"
    )
    return lookup_join(
        valid_rows(lines),
        latest_deliveries(candidates).select("delivery_id"),
        ["delivery_id"],
    )


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the zip files at ``path`` as deliveries for :func:`parse_archives`."""
    files = spark.read.format("binaryFile").load(path, pathGlobFilter="*.zip")
    return files.select(
        F.xxhash64("path", "modificationTime").alias("delivery_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.expr(
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS delivered_at"
        ),
        "content",
    )


def read_log_csv(spark: SparkSession, path: str, log_type: str) -> DataFrame:
    """Read a log from CSV files of any size. Headers may use any column order, but must match across files.

    Intended for trusted files: a header mismatch or an unparseable number fails the job.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    require_columns(raw_df, [*LOG_NUMBERS, ACTION_COLUMN[log_type]])

    def parse_required_number(name: str) -> Column:
        parse_error = F.raise_error(
            F.format_string(f"unreadable {name} '%s' in the {log_type} log", name)
        )
        return F.coalesce(_parse_number(name, ANY_NUMBER), parse_error).alias(name)

    return raw_df.select(
        *map(parse_required_number, LOG_NUMBERS), ACTION_COLUMN[log_type]
    )


def read_log_zip(spark: SparkSession, path: str, log_type: str) -> DataFrame:
    """Read a log from trusted zipped CSV files. A corrupt archive or malformed line fails the job."""
    lines = parse_archives(read_archive_files(spark, path), ANY_NUMBER)
    error_msg = F.format_string(
        "%s in %s, member %s, line %s", "problem", F.lit(path), "member", "line_no"
    )
    is_nonfatal = F.col("problem").isNull() | (F.col("problem") == "not_csv")
    is_log_row = F.when(
        is_nonfatal, _is_valid_line() & (F.col("log") == log_type)
    ).otherwise(F.raise_error(error_msg))
    return lines.filter(is_log_row).select(
        *LOG_NUMBERS, F.col("action").alias(ACTION_COLUMN[log_type])
    )
