"""Column expressions that turn typed text into values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never raise on bad input: text that does not parse
becomes NULL and is reported by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space stripped from typed fields: space, tab, carriage return and
# line feed.  Other Unicode spaces (such as a no-break space) are kept.
ASCII_SPACE = " \t\r\n"

# A finite decimal number: optional sign, digits with an optional point and
# fraction (or a leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-month-year joined by '-', day and month of one or two digits.
DMY_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"

# Year-month-day joined by '-', month and day of one or two digits.
YMD_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"

POS_INF = float("inf")


def strip_space(c: Column) -> Column:
    """Trim ASCII white space from both ends."""
    return F.btrim(c, F.lit(ASCII_SPACE))


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(POS_INF))


def finite_or_null(c: Column) -> Column:
    """The value when finite, else NULL."""
    return F.when(is_finite(c), c)


def parse_decimal(c: Column) -> Column:
    """Trimmed text read as a finite decimal number, else NULL.

    'nan', 'inf', '1,25', '4.5%' and '1d' all give NULL, although a plain
    cast would accept some of them.
    """
    t = strip_space(c)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return finite_or_null(value)


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_dmy_date(c: Column) -> Column:
    """Trimmed 'D-M-YYYY' text (padding optional) as a real calendar date."""
    t = strip_space(c)
    parts = [F.regexp_extract(t, DMY_PATTERN, i).cast("int") for i in (1, 2, 3)]
    return F.when(t.rlike(DMY_PATTERN), _calendar_date(parts[2], parts[1], parts[0]))


def parse_ymd_date(c: Column) -> Column:
    """'YYYY-M-D' text (padding optional) as a real calendar date."""
    parts = [F.regexp_extract(c, YMD_PATTERN, i).cast("int") for i in (1, 2, 3)]
    return F.when(c.rlike(YMD_PATTERN), _calendar_date(parts[0], parts[1], parts[2]))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def round_volatility(iv: Column) -> Column:
    """Volatility at four decimals, half away from zero on its decimal text.

    Spark rounds a double through its decimal text, so 0.12345 gives 0.1235.
    NaN and infinite values become NULL.
    """
    return F.round(finite_or_null(iv), 4)


def usable_price(c: Column) -> Column:
    """True when a price is a finite number above zero."""
    return is_finite(c) & (c > 0)
