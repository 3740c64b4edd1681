"""Text normalization that makes different spellings of a name compare equal."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN_1_END = 0x100
_ALPHABETS_END = 0x3001

_SPACE_SEPARATORS = "".join(
    char
    for char in map(chr, range(_ALPHABETS_END))
    if unicodedata.category(char) == "Zs"
)
_WHITESPACE_PATTERN = r"[ \t\n\f\r]+"

# Latin-1 words separated by single spaces: nothing to trim or collapse, and no combining marks.
_CLEAN_TEXT_PATTERN = r"\A[!-~\xA1-\xFF]++(?: [!-~\xA1-\xFF]++)*+\z"


def _build_accent_table(end: int) -> tuple[str, str]:
    """Return the accented characters below code point ``end`` and their base characters."""
    base_by_char = {}
    for char in map(chr, range(end)):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part for part in decomposed if unicodedata.category(part)[0] != "M"
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


_LATIN_1_ACCENTS = _build_accent_table(_LATIN_1_END)
_ALL_ACCENTS = _build_accent_table(_ALPHABETS_END)


def trim_spaces(text: Column | str) -> Column:
    """Trim Unicode spaces, including no-break spaces. Tabs and line breaks are preserved."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(_SPACE_SEPARATORS))
    )


def squeeze_whitespace(text: Column | str) -> Column:
    """Replace each run of spaces, tabs, line breaks and form feeds with one space."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, " ")


def strip_accents(text: Column | str) -> Column:
    """Remove precomposed and combining accents, preserving ordinal indicators and degree signs."""
    return F.regexp_replace(F.translate(text, *_ALL_ACCENTS), r"\p{M}+", "")


def fold(text: Column | str) -> Column:
    """Trim, strip accents and uppercase, leaving internal whitespace unchanged."""
    return _normalize_cleaned_text(text, trim_spaces(text))


def normalise(text: Column | str) -> Column:
    """Trim, collapse whitespace, strip accents and uppercase, in that order."""
    return _normalize_cleaned_text(text, squeeze_whitespace(trim_spaces(text)))


def _normalize_cleaned_text(text: Column | str, cleaned_text: Column) -> Column:
    """Strip accents from ``cleaned_text`` and uppercase it.

    Most text is already clean, so a fast path uses one regex match to skip three string rewrites.
    """
    is_clean = F.regexp_like(text, F.lit(_CLEAN_TEXT_PATTERN))
    unaccented = F.when(is_clean, F.translate(text, *_LATIN_1_ACCENTS)).otherwise(
        strip_accents(cleaned_text)
    )
    return F.upper(unaccented)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return a filter predicate for values that are neither null nor empty."""
    return F.octet_length(text) > 0


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
