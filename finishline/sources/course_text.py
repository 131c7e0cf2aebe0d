"""Course tables as the platform exports them: CSV with raw column names, such as ``step_actions.submit_#``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.functions import csv_text
from finishline.operators.guards import require_empty
from finishline.schema import COURSE_TYPES, NUMERIC_FLAGS

RECORDS_PER_BLOCK = 2_000
# A plain cast would also accept Java literals such as 3d, 12f and 0x1p3.
_DECIMAL = (
    r"(?i)\A\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\s*\z"
)


def _normalize_column_name(raw: Column) -> Column:
    return F.regexp_replace(F.translate(raw, ".", "_"), r"_#\z", "")


def _cast_sql(name: str, expr: str) -> str:
    """Build SQL that casts a string expression to the column's type. Unparseable values become null."""
    dtype = COURSE_TYPES[name]
    double_expr = f"try_cast(if({expr} RLIKE r'{_DECIMAL}', {expr}, NULL) AS double)"
    if name in NUMERIC_FLAGS:
        return f"coalesce({double_expr} != 0, true)"
    if dtype == "boolean":
        return f"CASE {expr} WHEN 'True' THEN true WHEN 'False' THEN false END"
    if dtype == "double":
        return double_expr
    return (
        f"nullif({expr}, '')" if dtype == "string" else f"try_cast({expr} AS {dtype})"
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Split each file into ``records`` and parse its header into normalized column ``names``."""
    return files.select(
        "file_name",
        csv_text.split_records(csv_text.strip_bom(F.col("content"))).alias("records"),
    ).withColumn(
        "names",
        F.transform(csv_text.parse_header(F.get("records", 0)), _normalize_column_name),
    )


def _require_distinct_names(files: DataFrame) -> None:
    columns = files.select("file_name", F.explode_outer("names").alias("column"))
    column_counts = (
        columns.filter(F.col("column").isin(*COURSE_TYPES))
        .groupBy("file_name", "column")
        .count()
    )
    require_empty(
        column_counts.filter(F.col("count") > 1), "two header names map to one column"
    )


def parse_course_files(files: DataFrame) -> DataFrame:
    """Parse files (``file_name``, ``content``) into one row per record, using the course schema.

    ``problem`` and ``record`` hold the rejection reason and raw text, and are null for valid records.
    Raises if two names in a header map to the same course column.
    """
    files = _with_header(files)
    _require_distinct_names(files)

    records = F.col("records")
    block_starts = F.sequence(
        F.lit(2), F.greatest(F.size(records), F.lit(2)), F.lit(RECORDS_PER_BLOCK)
    )
    blocks = files.select(
        "file_name",
        F.size("names").alias("width"),
        F.transform(
            F.lit(list(COURSE_TYPES)),
            lambda name: csv_text.find_column_position(F.col("names"), name),
        ).alias("places"),
        F.transform(
            block_starts, lambda start: F.slice(records, start, RECORDS_PER_BLOCK)
        ).alias("blocks"),
    ).select(
        "file_name",
        "width",
        "places",
        F.posexplode_outer("blocks").alias("block", "records"),
    )

    rejection_reason = (
        F.when(F.col("fields").isNull(), "open_quote")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(F.col("step_id").isNull(), "bad_step_id")
    )
    return (
        blocks.repartition("file_name", "block")
        .withColumn("record", F.explode("records"))
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .withColumn(
            "texts",
            F.transform(
                "places", lambda pos: csv_text.unquote(F.try_element_at("fields", pos))
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_sql(name, f'texts[{index}]')} AS {name}"
                for index, name in enumerate(COURSE_TYPES)
            ),
        )
        .withColumn("problem", rejection_reason)
        .withColumn("record", F.when(F.col("problem").isNotNull(), F.col("record")))
        .select("file_name", "problem", "record", *COURSE_TYPES)
    )


def valid_steps(records: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return records.filter(F.col("problem").isNull()).drop("problem", "record")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their rejection reason."""
    return records.filter(F.col("problem").isNotNull()).select(
        "file_name", "problem", "record"
    )


def repeated_steps(steps: DataFrame) -> DataFrame:
    """Return the step IDs duplicated within a file, with their count in ``records``."""
    return (
        steps.groupBy("file_name", "step_id")
        .agg(F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )


def read_course_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted export of a single course into one row per step.

    Drops exact duplicates and raises on malformed or conflicting records.
    """
    files = spark.read.text(path, wholetext=True).toDF("content")
    records = parse_course_files(files.withColumn("file_name", F.lit(path)))
    require_empty(rejected_records(records), "the course has unreadable records")
    steps = valid_steps(records).distinct()
    require_empty(repeated_steps(steps), "a step is described in different ways")
    return steps.drop("file_name")
