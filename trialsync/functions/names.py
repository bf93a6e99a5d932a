"""Match keys for linking name spelling variants and a person's changed email addresses."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialsync.functions.text import empty_to_null

# Cyrillic letters and Latin letters with no Unicode decomposition, and their ASCII equivalents.
_NON_ASCII_LETTERS = "абвгдеёжзийклмнопрстуфхцчшщыэюяøæœłđðß"
_ROMANISED_LETTERS = "abvgdeezziiklmnoprstufhccssyeuaoaoldds"

# ASCII letters that represent the same sound across spelling variants.
_PHONETIC_EQUIVALENTS = {"c": "k", "q": "k", "j": "i", "y": "i", "w": "v"}


def _build_transliteration_map() -> dict[str, str]:
    accented = (chr(code_point) for code_point in range(0xDF, 0x250))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in accented}
    ascii_map = {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base.islower()
    }
    ascii_map.update(zip(_NON_ASCII_LETTERS, _ROMANISED_LETTERS, strict=True))
    return {
        letter: _PHONETIC_EQUIVALENTS.get(base, base)
        for letter, base in ascii_map.items()
    } | _PHONETIC_EQUIVALENTS


_TRANSLITERATION_MAP = _build_transliteration_map()


def _transliterate(text: Column) -> Column:
    return F.translate(
        F.lower(text),
        "".join(_TRANSLITERATION_MAP),
        "".join(_TRANSLITERATION_MAP.values()),
    )


def surname_key(text: Column) -> Column:
    """Build a surname match key from the longest word in a string.

    The word is transliterated and stripped of accents, repeated letters and the h in digraphs.
    Using the longest word drops particles such as "van" and the initials in an email address.
    """
    words = F.regexp_extract_all(_transliterate(text), F.lit(r"\p{L}+"), 0)
    words_with_length = F.transform(
        words, lambda word: F.struct(F.length(word), word.alias("word"))
    )
    simplified = F.regexp_replace(
        F.array_max(words_with_length)["word"], "(?<=[kstz])h|[ъь]", ""
    )
    return empty_to_null(F.regexp_replace(simplified, r"(.)\1++", "$1"))


def extract_initial(text: Column) -> Column:
    """Return the transliterated first letter of a string, or null if it has no letters."""
    return empty_to_null(_transliterate(F.regexp_extract(text, r"\p{L}", 0)))


def extract_address_features(email: Column) -> dict[str, Column]:
    """Extract an email's surname, initial, number and domain; bare names lack initial and domain."""
    local_part = F.substring_index(email, "@", 1)
    is_email = email.contains("@")
    return {
        "surname": surname_key(local_part),
        "initial": F.when(is_email, extract_initial(local_part)),
        "number": empty_to_null(F.regexp_extract(local_part, r"\d+", 0)),
        "domain": F.when(is_email, F.substring_index(email, "@", -1)),
    }
