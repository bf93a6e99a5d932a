"""Order-preserving string encodings that can be concatenated into a composite sort key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGN_BIT = -(2**63)


def integer_sort_key(col_name: str) -> Column:
    """Encode integers as 16 hex digits that preserve numeric order, including negative values."""
    return F.lpad(F.hex(F.col(col_name).cast("bigint").bitwiseXOR(_SIGN_BIT)), 16, "0")


def string_sort_key(col_name: str) -> Column:
    """Encode strings as keys that preserve order (nulls first), even with another key appended."""
    return F.coalesce(F.concat(F.hex(col_name), F.lit(".")), F.lit("-"))
