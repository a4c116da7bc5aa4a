"""Parsers for dirty column values. Each takes a column name and returns null for invalid input.

Spark sorts NaN above every number and propagates it through sums, so NaN and infinity are converted
to null here, before they reach downstream operators.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, when

# Spark's casts also accept values such as '1d', 'inf' and '2024-1-5', so validate the format first. A
# string containing only NUMBER_CHARACTERS casts successfully only if it is a plain decimal.
NUMBER_CHARACTERS = "0123456789.+-eE "
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _is_finite(value: str) -> str:
    return f"abs(double({value})) < double('inf')"


def _parse_number(expr: str, multiplier: str = "1") -> Column:
    has_only_numeric_chars = (
        f"{expr} != '' AND trim(LEADING '{NUMBER_CHARACTERS}' FROM {expr}) = ''"
    )
    # Modulo infinity preserves finite values and turns an overflow into NaN, so only one cast is needed.
    value = f"nanvl(try_cast({expr} AS double) * {multiplier} % double('inf'), NULL)"
    return F.expr(f"CASE WHEN {has_only_numeric_chars} THEN {value} END")


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinity with null."""
    return F.expr(f"CASE WHEN {_is_finite(name)} THEN double({name}) END")


def all_finite(names: Iterable[str]) -> Column:
    """Return true if none of the numeric columns is null, NaN or infinite, and false otherwise."""
    return F.expr(f"coalesce({' AND '.join(map(_is_finite, names))}, false)")


def number(name: str) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces."""
    return _parse_number(name)


def parse_integer(name: str) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer, ignoring surrounding spaces."""
    return when(col(name).rlike(r"\A *[+-]?[0-9]+ *\z"), col(name).try_cast("bigint"))


def grouped_number(name: str) -> Column:
    """Parse a number that may use commas as thousands separators, such as '1,874'."""
    return _parse_number(f"replace({name}, ',', '')")


def kilo_number(name: str) -> Column:
    """Parse a number in which 'K' or 'k' denotes thousands, such as '1.25K' or '3 k'."""
    multiplier = f"IF(contains({name}, 'K') OR contains({name}, 'k'), 1000, 1)"
    return _parse_number(f"replace(replace({name}, 'K', ''), 'k', '')", multiplier)


def valid_time(name: str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({name} AS timestamp_ntz) END"
    )


def valid_date(name: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{DATE_PATTERN}' THEN try_cast({name} AS date) END"
    )


def stripped(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(col(name), lit(WHITE_SPACE))
