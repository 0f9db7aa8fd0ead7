"""Column builders for trip measures, calendar parts and the cleaning rules.

Every rule is a plain boolean Column, so rules can be combined into one filter (Catalyst
merges them and pushes the stored-column bounds into the Parquet scan), counted step by
step, or turned into a reject reason.  Comparisons follow SQL three-valued logic: a null
operand makes a rule null, which a filter treats as false.  Spark orders NaN above every
number, so NaN passes ``>= 0`` and fails ``< 200``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Upper bounds of the plausibility rules: trips of three hours or more and distances of
# 200 miles or more are meter glitches.
MAX_MINUTES = 180
MAX_MILES = 200
# Rate codes above this are unknown or special tariffs.
MAX_RATECODE = 5

# Columns the strict recipe requires to be present.
REQUIRED_COLUMNS = ("RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "Airport_fee")
# Floating columns among them, where NaN also counts as missing.
_FLOATING_REQUIRED = ("congestion_surcharge", "Airport_fee")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Dropoff minus pickup in fractional minutes; each end is cut to whole seconds first.

    Zone-free timestamps are compared as wall-clock times, so no clock change applies.
    The result may be zero or negative.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / 60


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds of a zone-free time since the start of 1970."""
    fraction = F.date_part(F.lit("SECOND"), _col(ts)) % 1
    return F.unix_timestamp(_col(ts)) * 1_000_000 + (fraction * 1_000_000).cast("long")


def log_duration(minutes: str | Column = "duration_minutes") -> Column:
    """ln(1 + minutes), the model target and the unit of the duration reports."""
    return F.log1p(_col(minutes))


def minutes_from_log(log_minutes: str | Column) -> Column:
    """Back from ln(1 + minutes) to minutes, per row."""
    return F.expm1(_col(log_minutes))


def pickup_hour(ts: str | Column = PICKUP) -> Column:
    """Hour of the pickup, 0 to 23."""
    return F.hour(_col(ts))


def pickup_day_of_week(ts: str | Column = PICKUP) -> Column:
    """Weekday of the pickup, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(ts))


def pickup_month(ts: str | Column = PICKUP) -> Column:
    """Month of the pickup, 1 to 12."""
    return F.month(_col(ts))


CALENDAR_PARTS = {
    "pickup_hour": pickup_hour,
    "day_of_week": pickup_day_of_week,
    "month": pickup_month,
}


def is_present(c: str, floating: bool = False) -> Column:
    """Not null and, for a floating column, not NaN."""
    present = F.col(c).isNotNull()
    return present & ~F.isnan(F.col(c)) if floating else present


def complete(cols: tuple[str, ...] = REQUIRED_COLUMNS,
             floating: tuple[str, ...] = _FLOATING_REQUIRED) -> Column:
    """None of ``cols`` is null, and none of the floating ones is NaN."""
    return reduce(lambda a, b: a & b, [is_present(c, c in floating) for c in cols])


def valid_duration(minutes: str | Column = "duration_minutes", lo: float = 0,
                   hi: float = MAX_MINUTES) -> Column:
    """lo < minutes < hi, both ends open."""
    m = _col(minutes)
    return (m > lo) & (m < hi)


def valid_distance(c: str | Column = "trip_distance", lo: float = 0,
                   hi: float = MAX_MILES) -> Column:
    """lo < distance < hi, both ends open."""
    d = _col(c)
    return (d > lo) & (d < hi)


def has_passengers(c: str | Column = "passenger_count") -> Column:
    """At least one passenger."""
    return _col(c) > 0


def non_negative(*cols: str) -> Column:
    """Every listed amount is >= 0; zero stays."""
    cols = cols or ("fare_amount", "total_amount")
    return reduce(lambda a, b: a & b, [F.col(c) >= 0 for c in cols])


def known_ratecode(c: str | Column = "RatecodeID", max_code: int = MAX_RATECODE) -> Column:
    """Rate code at most ``max_code``; there is no lower bound."""
    return _col(c) <= max_code


def holds(rule: Column) -> Column:
    """A rule as a two-valued flag: a null result counts as failed."""
    return F.coalesce(rule, F.lit(False))
