"""Lenient parsers for source values. Malformed input returns null instead of raising.

Patterns end in ``\\z`` because ``$`` would also accept a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when

_WEEK_PATTERN = r"\A *[0-9]{1,4}(\.0+)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,9}(\.0+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def finite_or_null(value: Column) -> Column:
    """Cast to double, returning null for NaN, infinite and non-numeric values."""
    number = value.try_cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(number) < float("inf"), number)


def parse_integer_part(text: Column) -> Column:
    """Parse the integer before any decimal point: ``' 07 '`` and ``'7.0'`` both return 7."""
    return substring_index(text, ".", 1).try_cast("int")


def is_week(text: Column) -> Column:
    """Check for an integer week number, allowing surrounding spaces and a zero fractional part."""
    return text.rlike(_WEEK_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits, such as ``24`` or ``24.0``."""
    return when(text.rlike(_INTEGER_PATTERN), parse_integer_part(text))


def parse_flag(text: Column) -> Column:
    """Parse ``TRUE`` as 1, ``FALSE`` as 0, and any other value as an integer."""
    return (
        when(text == "TRUE", 1).when(text == "FALSE", 0).otherwise(parse_integer(text))
    )


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal with an optional sign, such as ``+150`` or ``-3.5``, as a double."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
