"""Parse CSV text stored in a column.

Spark's CSV reader requires the same column order in all files and silently repairs malformed quoting.
Delivered exports each have their own header and every line must be accounted for, so they are parsed here
with native string functions. The regexes are possessive, so they never backtrack on input of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Treat an unclosed quote as literal text so it corrupts only its own record, not the ones that follow.
_MULTILINE_FIELD = rf"(?>{_QUOTED}\r?(?=[,\n]|\z)|[^,\n]*+)"
_RECORD = rf"({_MULTILINE_FIELD}(?:,{_MULTILINE_FIELD})*+)(?:\n|\z)"


def strip_bom(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some exporters write before the header."""
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def without_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records, allowing line breaks inside quoted fields."""
    records = F.transform(
        F.regexp_extract_all(text, F.lit(_RECORD)), without_carriage_return
    )
    return F.array_remove(records, "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if a quoted field is not closed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_WELL_FORMED), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header record into column names. Return null if its quoting is malformed."""
    return F.transform(split_fields(header), unquote)


def find_column_position(column_names: Column, name: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of ``name`` in a header, or null if it is absent."""
    return F.nullifzero(F.array_position(column_names, name)).cast("int")
