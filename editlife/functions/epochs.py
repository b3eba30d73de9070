"""Conversions between epoch seconds and UTC dates. Integer arithmetic makes them independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_seconds(timestamp: Column) -> Column:
    return F.unix_seconds(timestamp)


def utc_date(epoch: Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch, DAY).cast("int"))


def utc_year(epoch: Column) -> Column:
    return F.year(utc_date(epoch))


def utc_month(epoch: Column) -> Column:
    """Return the first day of the UTC month containing ``epoch``."""
    return F.trunc(utc_date(epoch), "month")


def month_label(month: Column) -> Column:
    """Format a date as ``yyyy-MM``, e.g. ``2020-01``."""
    return F.format_string("%04d-%02d", F.year(month), F.month(month))


def year_start(year: Column) -> Column:
    """Return the start of ``year`` (1 January, 00:00:00 UTC) in epoch seconds."""
    return F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long") * DAY


def year_of(epoch: int) -> int:
    return datetime.fromtimestamp(epoch, timezone.utc).year
