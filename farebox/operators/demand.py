"""Forecast of pickups per zone and hour of the week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.trips import PICKUP, epoch_micros
from farebox.operators.travel import HOUR_MICROS, hour_start

WEEK_HOURS = 168

#: Weeks before the forecast that it learns from.
WEEKS = 8

#: The citywide pattern weighs as much as so many weeks of a zone's own counts.
PATTERN_WEEKS = 4.0


def forecast_pickups(silver: DataFrame, start: datetime, weeks: int = WEEKS) -> DataFrame:
    """Expected and actual pickups of every zone in each hour of the week that begins at ``start``.

    ``start`` is a full hour.  Every zone with a trip before it gets all 168 hours.  A zone's
    expected count is the mean of the same hour in the last ``weeks`` weeks, drawn towards the
    zone's share of the city's pattern, since a single hour of a quiet zone says little.
    ``last_week`` counts the pickups 168 hours earlier.
    """
    first = int((start - datetime(1970, 1, 1)) / timedelta(hours=1))
    trips = silver.select("PULocationID", F.floor(epoch_micros(PICKUP) / HOUR_MICROS).alias("hour"))
    counts = trips.where(F.col("hour") < first + WEEK_HOURS).groupBy("PULocationID", "hour").agg(F.count(F.lit(1)).alias("n"))
    slot = F.pmod(F.col("hour") - first, F.lit(WEEK_HOURS)).alias("slot")
    recent = (F.col("hour") < first) & (F.col("hour") >= first - weeks * WEEK_HOURS)

    # Per zone and hour of the week: at most 168 rows a zone.
    hours = counts.groupBy("PULocationID", slot).agg(
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("seen"),
        F.sum(F.when(F.col("hour") >= first, F.col("n")).otherwise(0)).alias("actual"),
        F.sum(F.when(F.col("hour") == first + slot - WEEK_HOURS, F.col("n")).otherwise(0)).alias("last_week"))
    zones = counts.where(F.col("hour") < first).groupBy("PULocationID").agg(F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("zone_seen"))
    grid = zones.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))

    # The city's pattern: 168 rows, however many trips there are.
    city = hours.groupBy("slot").agg(F.sum("seen").alias("city_seen"))
    pattern = city.selectExpr("slot", "try_divide(city_seen, sum(city_seen) OVER ()) AS share")
    found = grid.join(F.broadcast(pattern), "slot", "left").join(hours, ["PULocationID", "slot"], "left")
    expected = F.coalesce(F.col("zone_seen") * F.col("share"), F.lit(0.0))
    forecast = (F.coalesce("seen", F.lit(0)) + PATTERN_WEEKS * expected / weeks) / (weeks + PATTERN_WEEKS)
    return found.select(
        "PULocationID", hour_start(f"{first} + slot").alias("hour_start"), forecast.alias("forecast"),
        F.coalesce("actual", F.lit(0)).alias("actual"), F.coalesce("last_week", F.lit(0)).alias("last_week"))
