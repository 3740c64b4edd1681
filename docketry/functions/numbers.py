"""Integer parsing, and ratio calculations that avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_SIGNED_DIGITS_PATTERN = "-?[0-9]+"
_DIGIT_BLOCK = 10**18


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer as ``data_type``; null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def extract_first_integer(text: Column | str) -> Column:
    """Extract the first run of digits with any leading minus sign; empty string if none."""
    return F.regexp_extract(text, _SIGNED_DIGITS_PATTERN, 0)


def first_integer(text: Column | str) -> Column:
    """Parse the first signed integer in the text as a bigint; null if missing or out of range."""
    return extract_first_integer(text).try_cast("bigint")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to double."""
    return F.call_function("div", dividend, divisor)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half up to one decimal place; null if ``denominator`` is 0.

    Rounding uses integer arithmetic: 23 of 80 is exactly 28.75%, but the double is slightly lower
    and would round to 28.7.
    """
    return F.when(
        denominator > 0,
        integer_divide(numerator * 2000 + denominator, denominator * 2) / 10,
    )


def exact_ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for a ratio with 36 decimal places, enough to distinguish any two ratios."""
    scaled = numerator.cast("decimal(19,0)") * _DIGIT_BLOCK
    scaled_remainder = (scaled % denominator).cast("decimal(19,0)") * _DIGIT_BLOCK
    return F.struct(
        integer_divide(scaled, denominator),
        integer_divide(scaled_remainder, denominator),
    )
