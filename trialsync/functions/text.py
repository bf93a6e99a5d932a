"""Normalise, split and format manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. SQL `trim` only strips the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UNPRINTABLE_PATTERN = r"[\p{C}\p{Z}&&[^ ]]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def tidy(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace and replace null with ''."""
    return null_to_empty(F.btrim(text, F.lit(WHITE_SPACE)))


def normalise_lowercase(text: Column | str) -> Column:
    """Trim and lowercase a string: the canonical form for emails used as person identifiers."""
    return F.lower(tidy(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null so that aggregates ignore it."""
    return F.nullif(text, F.lit(""))


def split_raw_values(cell: Column | str) -> Column:
    """Split a comma-separated cell into non-blank values, preserving whitespace and duplicates."""
    return F.filter(F.split(null_to_empty(cell), ","), lambda value: tidy(value) != "")


def normalise_names(names: Column | str) -> Column:
    """Trim and deduplicate an array of strings, dropping empty values."""
    return F.array_remove(
        F.array_distinct(F.transform(names, lambda name: tidy(name))), ""
    )


def parse_name_list(cell: Column | str) -> Column:
    """Parse a comma-separated cell into distinct, trimmed, non-empty names."""
    return normalise_names(F.split(null_to_empty(cell), ","))


def printed_list(texts: Column | str) -> Column:
    """Format a string array like Python's ``repr``, ``['A', ' B']``, to expose stray whitespace."""
    return F.concat(
        F.lit("["), F.array_join(F.transform(texts, _repr_string), ", "), F.lit("]")
    )


def _repr_string(text: Column) -> Column:
    body = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    characters = F.regexp_extract_all(body, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(characters, _escape_character), "")
    body = F.when(text.rlike(_UNPRINTABLE_PATTERN), escaped).otherwise(body)
    return F.when(
        text.contains("'") & ~text.contains('"'), F.concat(F.lit('"'), body, F.lit('"'))
    ).otherwise(
        F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def _escape_character(character: Column) -> Column:
    code_point = F.ascii(character)
    escape_format = (
        F.when(code_point == 0x09, r"\t")
        .when(code_point == 0x0A, r"\n")
        .when(code_point == 0x0D, r"\r")
        .when(code_point <= 0xFF, r"\x%02x")
        .when(code_point <= 0xFFFF, r"\u%04x")
        .otherwise(r"\U%08x")
    )
    escaped = F.printf(escape_format, code_point)
    return F.when(character.rlike(_UNPRINTABLE_PATTERN), escaped).otherwise(character)
