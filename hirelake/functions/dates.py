"""Column expressions that parse a hire's free-text ``datetime`` field.

A valid value is ``YYYY-MM-DD``, optionally followed by ``T`` or a single space and a time. A time is
``hh:mm`` with optional seconds and fraction, then optionally ``Z``, ``+hh:mm`` or ``-hh:mm``. The time
zone defaults to UTC. Unless documented otherwise, every expression returns null for invalid input.

Spark's timestamp cast accepts other formats (``2021``, ``2021-1-5``), rejects some valid ones
(``09:00Z``) and depends on the session time zone, so timestamps are computed directly from the digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    rpad,
    substring,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from hirelake.functions.text import is_missing

QUARTERS = (1, 2, 3, 4)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_MINUTES_PER_DAY = 1_440

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]++)?)?"
_ZONE = r"Z|[+-](?:0[0-9]|1[0-4]):[0-5][0-9]"
_ISO_DATETIME_PATTERN = rf"\A{_DAY}(?:[T ]{_TIME}(?:{_ZONE})?)?\z"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def _parse_two_digits(text: Column, position: int) -> Column:
    return substring(text, position, 2).try_cast("int")


def _has_time(text: Column) -> Column:
    return octet_length(text) > 10


def _has_offset(text: Column) -> Column:
    return ~text.endswith("Z") & _has_time(text) & substring(text, -6, 1).isin("+", "-")


def _minutes_since_midnight(text: Column) -> Column:
    return _parse_two_digits(text, 12) * 60 + _parse_two_digits(text, 15)


def _offset_minutes(text: Column) -> Column:
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    return sign * (_parse_two_digits(text, -5) * 60 + _parse_two_digits(text, -2))


def parse_local_date(text: Column) -> Column:
    """Parse the local date, without converting to UTC."""
    return when(
        text.rlike(_ISO_DATETIME_PATTERN), substring(text, 1, 10).try_cast("date")
    )


def is_valid(text: Column) -> Column:
    """Return whether the text is a valid date or datetime. Never null."""
    return parse_local_date(text).isNotNull()


def date_status(text: Column) -> Column:
    """Classify the text as ``missing`` (null or empty), ``valid`` or ``invalid``."""
    return (
        when(is_missing(text), "missing")
        .when(is_valid(text), "valid")
        .otherwise("invalid")
    )


def utc_day(text: Column) -> Column:
    """Return the date after conversion to UTC."""
    day_shift = floor(
        (_minutes_since_midnight(text) - _offset_minutes(text)) / _MINUTES_PER_DAY
    ).cast("int")
    return date_add(
        parse_local_date(text), when(_has_offset(text), day_shift).otherwise(0)
    )


def utc_year(text: Column) -> Column:
    """Return the UTC year, which is used as a hire's reporting year."""
    return F.year(utc_day(text))


def epoch_micros(text: Column) -> Column:
    """Return microseconds since the Unix epoch, truncating any finer precision."""
    minutes = (
        unix_date(parse_local_date(text)).cast("long") * _MINUTES_PER_DAY
        + when(_has_time(text), _minutes_since_midnight(text)).otherwise(0)
        - when(_has_offset(text), _offset_minutes(text)).otherwise(0)
    )
    seconds = when(
        substring(text, 17, 1) == ":", _parse_two_digits(text, 18)
    ).otherwise(0)
    fraction_digits = rpad(regexp_extract(text, r"\.([0-9]{1,6})", 1), 6, "0")
    micros = when(text.contains("."), fraction_digits.try_cast("int")).otherwise(0)
    return (minutes * 60 + seconds) * MICROS_PER_SECOND + micros


def parse_timestamp(text: Column) -> Column:
    """Parse the text as a timestamp."""
    return timestamp_micros(epoch_micros(text))


def parse_local_month(text: Column) -> Column:
    """Parse characters 6 and 7 as the month, or null if not numeric. Only meaningful for valid input."""
    return _parse_two_digits(text, 6)


def written_quarter(text: Column) -> Column:
    """Return the quarter of the local date. The input must already be validated.

    Reports pair this with the UTC year, so ``2022-01-01T01:00+02:00`` is counted in Q1 2021.
    """
    return ((parse_local_month(text) + 2) / 3).cast("int")


def in_utc_years(text: Column, first_year: int, last_year: int) -> Column:
    """Return true if the UTC year is between ``first_year`` and ``last_year`` inclusive, otherwise false or null.

    UTC offsets are less than a day, so matching values sort between two fixed strings. That range predicate
    is pushed down to the Parquet scan, where it prunes row groups, and it avoids parsing most rows.
    """
    prefilter = text >= f"{first_year - 1:04d}-12-31"
    if last_year < 9999:
        prefilter &= text < f"{last_year + 1:04d}-01-02"
    year = utc_year(text)
    return prefilter & (
        year == first_year
        if first_year == last_year
        else year.isin(*range(first_year, last_year + 1))
    )


def timestamp_utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a label such as ``2021-Q1``."""
    return format_string("%04d-Q%d", year, quarter)
