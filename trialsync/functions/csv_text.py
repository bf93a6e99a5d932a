"""Parse CSV content stored in a string column.

Spark's CSV reader expects files to share a schema, and ``from_csv`` expects a single record with a
known field count. Each uploaded file has its own header, so regexes are used instead. All
quantifiers are possessive: matching takes linear time and constant stack for any field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and data tools, matched against the whole cell.
MISSING_VALUE_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_RECORD_PATTERN = (
    rf"\G(?:\A\uFEFF)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def split_records(content: Column | str) -> Column:
    """Split CSV content into record strings, header first, dropping the BOM and empty lines."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1), "")


def has_unclosed_quote(text: Column) -> Column:
    """Check whether CSV text (one or more records) contains an unclosed quoted field."""
    return ~text.rlike(
        rf"\A\uFEFF?+{_CLOSED_FIELD_PATTERN}(?:(?:,|\r?\n){_CLOSED_FIELD_PATTERN})*+\z"
    )


def field_count(record: Column) -> Column:
    """Return the number of fields in a record."""
    return F.array_size(split_fields(record))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones, keeping text after the closing quote."""
    quoted_content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1)
    suffix = F.substr(field, F.length(quoted_content) + 3)
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def cell_value(text: Column) -> Column:
    """Return an unquoted cell's value, replacing null and missing-value tokens with ''."""
    return F.when(~text.isin(*MISSING_VALUE_TOKENS), text).otherwise("")
