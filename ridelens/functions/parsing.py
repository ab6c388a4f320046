"""Strict parsers for strings from devices and spreadsheets. Malformed input returns null.

Each parser takes the name of a string column. Values are validated with a regex before casting, because
Spark's casts are more lenient than these formats and each failed cast incurs the cost of a Java exception.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from ridelens.functions.clock import HOUR, MINUTE

# Patterns end in \z because $ would also match before a trailing newline.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+(?:\.0+)? *\z"
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_NON_LEAP_DAY_PATTERN = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
# From 2000 to 2099 every fourth year is a leap year.
_LEAP_DAY_PATTERN = "(?:[02468][048]|[13579][26])0229"
_DEVICE_TIMESTAMP_PATTERN = rf"^(?:[0-9][0-9](?:{_NON_LEAP_DAY_PATTERN})|{_LEAP_DAY_PATTERN})(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
_ISO_TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_24_HOUR_TIME_PATTERN = r"^ *(?:[01]?[0-9]|2[0-3])(?::[0-5][0-9]){1,2} *\z"
_12_HOUR_TIME_PATTERN = r"^ *(?:0?[1-9]|1[0-2])(?::[0-5][0-9]){1,2} [AaPp][Mm] *\z"


def whole_number(text: str) -> Column:
    """Parse a string such as ``7``, `` -7 `` or ``7.0`` as a bigint. Fractions and overflows return null."""
    return expr(
        f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast(substring_index({text}, '.', 1) AS bigint), NULL)"
    )


def decimal_number(text: str) -> Column:
    """Parse plain decimal notation as a double. ``NaN``, infinities and scientific notation return null."""
    return expr(
        f"if({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
    )


def non_empty(text: str) -> Column:
    return expr(f"nullif({text}, '')")


def parse_short_date(digits: str) -> Column:
    """Parse ``yyMMdd`` as a date in 2000-2099. Invalid dates return null."""
    return expr(f"try_cast({_insert_separators_sql(digits, '20', '-', '-')} AS date)")


def device_time(stamp: str) -> Column:
    """Parse a ``yyMMddHHmmss`` device timestamp as a ``timestamp_ntz``."""
    iso_sql = _insert_separators_sql(stamp, "20", "-", "-", " ", ":", ":")
    return expr(
        f"if({stamp} RLIKE r'{_DEVICE_TIMESTAMP_PATTERN}', try_cast({iso_sql} AS timestamp_ntz), NULL)"
    )


def parse_device_date(stamp: str) -> Column:
    """Return the date part of ``device_time`` without building a timestamp."""
    return when(
        expr(f"{stamp} RLIKE r'{_DEVICE_TIMESTAMP_PATTERN}'"), parse_short_date(stamp)
    )


def device_clock(stamp: str) -> Column:
    """Return the time part of ``device_time`` as seconds since midnight, without building a timestamp."""
    hour, minute, second = (f"int(substr({stamp}, {start}, 2))" for start in (7, 9, 11))
    return expr(
        f"if({stamp} RLIKE r'{_DEVICE_TIMESTAMP_PATTERN}', {hour} * {HOUR} + {minute} * {MINUTE} + {second}, NULL)"
    )


def iso_clock(text: str) -> Column:
    """Parse ``HH:mm:ss`` as seconds since midnight."""
    hour, minute, second = (
        f"try_cast(substr({text}, {start}, 2) AS int)" for start in (1, 4, 7)
    )
    return expr(
        f"if({text} RLIKE r'{_ISO_TIME_PATTERN}', {hour} * {HOUR} + {minute} * {MINUTE} + {second}, NULL)"
    )


def time_of_day(text: str) -> Column:
    """Parse a time such as ``14:05``, ``14:05:30``, ``2:05 PM`` or ``2:05:30 pm`` as seconds since midnight."""
    parts = f"split(substring_index(trim({text}), ' ', 1), ':')"
    hour, minute, second = (
        f"try_cast(get({parts}, {index}) AS int)" for index in range(3)
    )
    hour_of_day = f"""CASE WHEN {text} RLIKE r'{_24_HOUR_TIME_PATTERN}' THEN {hour}
                           WHEN {text} RLIKE r'{_12_HOUR_TIME_PATTERN}' THEN {hour} % 12 + if({text} RLIKE '[Pp]', 12, 0) END"""
    return expr(f"{hour_of_day} * {HOUR} + {minute} * {MINUTE} + zeroifnull({second})")


def _insert_separators_sql(digits: str, *prefixes: str) -> str:
    """Build SQL that inserts each prefix before the corresponding pair of digits."""
    pairs = (
        f"'{prefix}', substr({digits}, {2 * index + 1}, 2)"
        for index, prefix in enumerate(prefixes)
    )
    return f"concat({', '.join(pairs)})"
