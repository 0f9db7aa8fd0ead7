"""The two service reports: mean trip duration per pickup hour and per payment type.

Both read silver trips, whose ``trip_duration`` is ln(1 + minutes).  By default they
average that log value, as the service always has; ``unit="minutes"`` converts each row
back to minutes *before* averaging (the exponential of a mean log is not a mean).

Each report is one grouped aggregate with partial aggregation, so only one row per group
and task is shuffled however large silver is, and a hot group costs nothing extra.
The ``*_SQL`` constants state the same reports in DuckDB SQL over a ``taxi_trips`` view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.trips import minutes_from_log
from farebox.operators.cleaning import STRICT_SILVER_SQL


def _measure(unit: str, column: str) -> Column:
    if unit == "log":
        return F.col(column)
    if unit == "minutes":
        return minutes_from_log(column)
    raise ValueError(f"unit must be 'log' or 'minutes', not {unit!r}")


def avg_duration_by_hour(silver: DataFrame, unit: str = "log",
                         duration_col: str = "trip_duration") -> DataFrame:
    """Mean duration per pickup hour, rounded to 2 places, ascending by hour.

    Hours without trips are absent.  Columns ``hour, average_duration`` (log units) or
    ``hour, average_minutes``.
    """
    name = "average_duration" if unit == "log" else "average_minutes"
    # At most 24 rows (plus a null hour): sort them in one partition rather than paying
    # for the sampling job of a global range-partitioned sort.
    return (
        silver.groupBy(F.col("pickup_hour").alias("hour"))
        .agg(F.round(F.avg(_measure(unit, duration_col)), 2).alias(name))
        .coalesce(1)
        .sortWithinPartitions(F.asc_nulls_last("hour"))
    )


def payment_analysis(silver: DataFrame, unit: str = "log",
                     duration_col: str = "trip_duration") -> DataFrame:
    """Trips and mean duration per payment type; a null type is its own group.

    Columns ``payment_type, total_trips, average_duration`` (or ``average_minutes``).
    Row order is not defined.
    """
    name = "average_duration" if unit == "log" else "average_minutes"
    return silver.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.round(F.avg(_measure(unit, duration_col)), 2).alias(name),
    )


HOURLY_REPORT_SQL = f"""
WITH silver AS ({STRICT_SILVER_SQL})
SELECT CAST(pickup_hour AS INTEGER) AS hour, round(avg(trip_duration), 2) AS average_duration
FROM silver GROUP BY pickup_hour ORDER BY hour
"""

HOURLY_MINUTES_REPORT_SQL = f"""
WITH silver AS ({STRICT_SILVER_SQL})
SELECT CAST(pickup_hour AS INTEGER) AS hour, round(avg(exp(trip_duration) - 1), 2) AS average_minutes
FROM silver GROUP BY pickup_hour ORDER BY hour
"""

PAYMENT_REPORT_SQL = f"""
WITH silver AS ({STRICT_SILVER_SQL})
SELECT payment_type, CAST(count(*) AS BIGINT) AS total_trips,
       round(avg(trip_duration), 2) AS average_duration
FROM silver GROUP BY payment_type
"""

PAYMENT_MINUTES_REPORT_SQL = f"""
WITH silver AS ({STRICT_SILVER_SQL})
SELECT payment_type, CAST(count(*) AS BIGINT) AS total_trips,
       round(avg(exp(trip_duration) - 1), 2) AS average_minutes
FROM silver GROUP BY payment_type
"""
