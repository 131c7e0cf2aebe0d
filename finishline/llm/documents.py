"""Column expressions for document tables, which have ``doc_id``, ``text`` and optionally other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
MAX_DOC_ID = (1 << 63) - 1


def null_to_empty(column_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, _UPPER, _LOWER)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def document_key(*extra_columns: str) -> Column:
    """Build a composite key of ``doc_id`` and ``version``, a hash of the text and any ``extra_columns``.

    Rows with duplicate or null IDs stay distinct unless their content also matches, and joins on the key are null-safe.
    """
    version = F.xxhash64(null_to_empty("text"), *extra_columns)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), version.alias("version")
    ).alias("key")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and ``text``, replacing null text with the empty string."""
    return docs.select(document_key(), null_to_empty("text").alias("text"))


def to_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each row's ``key`` and nest its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_columns), F.struct("*").alias("row"))


def deduplicate_by_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Like :func:`to_keyed_rows`, with one row per key. Duplicates are dropped deterministically before the shuffle."""
    return (
        to_keyed_rows(docs, *extra_columns)
        .groupBy("key")
        .agg(F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row"))
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``key`` in ``keys``."""
    return deduplicate_by_key(docs).join(keys, "key", "left_semi").select("row.*")


def select_with_barrier(df: DataFrame, *columns: Column) -> DataFrame:
    """Select named ``columns`` behind an optimizer barrier so that each is evaluated once per row.

    Spark inlines a plain projection into downstream filters and defers it into the loop of a later ``explode``,
    which would re-tokenize a long text once per word. It does neither with a generator's output.
    """
    return df.select(F.inline_outer(F.array(F.struct(*columns))))
