"""Strict parsers for the feed's string columns.

Spark's casts are too lenient (``'2024'`` is a date, ``'12d'`` a number), so each parser validates the
format first. Unparseable text returns null, regardless of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from deedbook import policy
from deedbook.functions.labels import decode
from deedbook.schema.types import MONEY

_SPACE = r"\p{IsWhite_Space}*+"
_INTEGER = r"[+-]?[0-9]++"
_MANTISSA = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_MANTISSA}(?:[eE]{_INTEGER})?"
_WORDS = r"\p{L}++(?: \p{L}++)*+"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The decimal cast fails on extreme exponents: it treats '0e50' as an overflow, hangs on
# '1e-999999999' and crashes on '1e2147483647'. This pattern therefore skips values that round to 0, and
# captures at most six exponent digits, which is still enough to overflow.
_NEGLIGIBLE = r"[+-]?(?:[0.]*+[eE]|[0-9.]*+[eE]-0*+[0-9]{6})"
_SHORT_EXPONENT = r"[eE][+-]?(?=[0-9])0*+[0-9]{0,6}+"
_CASTABLE_NUMBER = (
    rf"\A{_SPACE}(?!{_NEGLIGIBLE})({_MANTISSA}(?:{_SHORT_EXPONENT})?)[0-9]*+{_SPACE}\z"
)


def _full_match_pattern(pattern: str) -> str:
    return rf"\A{_SPACE}({pattern}){_SPACE}\z"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the text trimmed of Unicode whitespace if it then fully matches ``pattern``, otherwise ''."""
    return F.regexp_extract(text, _full_match_pattern(pattern), 1)


def is_integer(text: Column) -> Column:
    """Check whether the text is an optionally signed sequence of ASCII digits, with no length limit."""
    return text.rlike(_full_match_pattern(_INTEGER))


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number of any size, with an optional exponent."""
    return text.rlike(_full_match_pattern(_NUMBER))


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse the text as ``integer_type``, returning null if it is invalid or out of range."""
    return _extract_full_match(text, _INTEGER).try_cast(integer_type)


def _decimal_or_zero(text: Column, decimal_type: DecimalType) -> Column:
    number = F.regexp_extract(text, _CASTABLE_NUMBER, 1)
    return F.coalesce(F.nullif(number, F.lit("")), F.lit("0")).try_cast(decimal_type)


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse the text as an exact decimal with HALF_UP rounding, returning null if it is invalid or overflows."""
    return F.when(is_number(text), _decimal_or_zero(text, decimal_type))


def parse_price(text: Column) -> Column:
    """Parse a price to the cent, ignoring $ and commas. Invalid or missing text returns 0; only overflow returns null."""
    return _decimal_or_zero(F.replace(F.replace(text, F.lit("$")), F.lit(",")), MONEY)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_state(text: Column) -> Column:
    """Return the state code for a case-insensitive code or full name, or null if it is unrecognized."""
    code_by_alias = {
        alias: code
        for code, name in policy.STATES.items()
        for alias in (code, name.upper())
    }
    return decode(F.upper(_extract_full_match(text, _WORDS)), code_by_alias)
