"""Parsing and validation of national case numbers, ``NNNNNNN-DD.YYYY.J.TT.OOOO``.

The fields are the serial number, two check digits, filing year, branch, court and origin. Every
function except ``is_well_formed`` returns null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASE_NUMBER_PATTERN = (
    r"\A([0-9]{7})-([0-9]{2})\.([0-9]{4})\.([0-9])\.([0-9]{2})\.([0-9]{4})\z"
)


def is_well_formed(number: Column) -> Column:
    """Return whether the whole string matches the case number format."""
    return number.rlike(_CASE_NUMBER_PATTERN)


def filing_year(number: Column) -> Column:
    """Extract the year in which the case was filed."""
    return F.when(is_well_formed(number), F.substring(number, 12, 4)).cast("int")


def origin_code(number: Column) -> Column:
    """Extract the four-digit code of the unit where the case was filed."""
    return F.when(is_well_formed(number), F.substring(number, 22, 4))


def has_valid_check_digits(number: Column) -> Column:
    """Validate the ISO 7064 checksum: with the check digits last, the number mod 97 must be 1."""
    digits = F.when(
        is_well_formed(number),
        F.regexp_replace(number, _CASE_NUMBER_PATTERN, "$1$3$4$5$6$2"),
    )
    return digits.cast("decimal(20,0)") % 97 == 1
