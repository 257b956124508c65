"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host of a URL: optional scheme and '//', optional user info before '@',
# then either a bracketed IPv6 literal or everything up to '/', '?', '#' or ':'.
HOST_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"

# Exact match values the reconciliation and the ingest filter on.
PAID_CHANNEL = "adwords"
CONVERSION_CATEGORY = "Bitrix_conversions"
PAID_MEDIUM = "google / cpc"
NOT_SET = "(not set)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def url_host(url: str | Column) -> Column:
    """Host of a landing-page URL, best effort, keeping case; NULL if none."""
    return F.nullif(F.regexp_extract(strip_ws(url), HOST_PATTERN, 1), F.lit(""))


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits; False for NULL."""
    return F.coalesce(col_of(c).rlike(r"^[0-9]+\z"), F.lit(False))


def digits_to_long(c: str | Column) -> Column:
    """Digit text as a 64-bit integer, NULL for anything else."""
    c = col_of(c)
    return F.when(is_digits(c), c.try_cast("long"))


def if_integer(c: str | Column, value: str | Column, what: str) -> Column:
    """``value`` where the text ``c`` is an integer or NULL; the query fails on any other text."""
    c = col_of(c)
    return F.when(c.isNull() | strip_ws(c).rlike(r"^[+-]?[0-9]+\z"), col_of(value)).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c)))


def strict_long(c: str | Column, what: str) -> Column:
    """Integer text as a 64-bit integer; the query fails on any other text."""
    return if_integer(c, strip_ws(c).cast("long"), what)


def compact_date(c: str | Column) -> Column:
    """Date from 'yyyyMMdd' text; NULL unless it is a valid calendar date."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def report_date(c: str | Column) -> Column:
    """Date from 'yyyyMMdd' or 'yyyy-MM-dd' text; NULL for any other text."""
    c = col_of(c)
    return F.coalesce(
        compact_date(c),
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd")),
    )


def day_text(day: dt.date) -> str:
    """A date as the 'yyyyMMdd' text hits carry."""
    return day.strftime("%Y%m%d")


def ad_key(customer: str | Column, campaign: str | Column, ad_group: str | Column) -> Column:
    """Ad ids glued with no separator; NULL when any part is NULL."""
    return F.concat(col_of(customer), col_of(campaign), col_of(ad_group))


def usable_click(c: str | Column) -> Column:
    """A click id that identifies a click: not NULL, '' or '0'."""
    c = col_of(c)
    return F.coalesce(c.isNotNull() & ~c.isin("", "0"), F.lit(False))


def gap_percent(x: str | Column, base: str | Column) -> Column:
    """Shortfall of ``x`` against ``base`` in percent, one decimal, halves to even.

    Positive means ``x`` is below the base; NULL when the base is 0.
    """
    x, base = col_of(x), col_of(base)
    return F.when(base != 0, F.rint((F.lit(100.0) - x / base * 100) * 10) / 10)


def ratio_percent(x: str | Column, base: str | Column) -> Column:
    """``x`` as a percentage of ``base``, one decimal, halves away from zero.

    NULL when the base is 0.
    """
    x, base = col_of(x), col_of(base)
    return F.when(base != 0, F.round(x / base * 100, 1))


def format_percent(c: str | Column) -> Column:
    """A percentage as text with one decimal and '%'; never '-0.0%'."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.format_string("%.1f%%", c + F.lit(0.0)))


def parse_percent(c: str | Column) -> Column:
    """The number before the first '%', as a double; NULL if it is not one."""
    return F.regexp_extract(col_of(c), "^([^%]*)", 1).try_cast("double")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def before_utc_midnight(ts: str | Column, day: str | Column) -> Column:
    """True when the timestamp lies before midnight UTC starting ``day``."""
    return F.unix_micros(col_of(ts)) < F.unix_date(col_of(day)).cast("long") * F.lit(MICROS_PER_DAY)


def date_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
