"""Cleaning rules on hand-built boundary rows, and the laws tying recipes together."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.operators import cleaning
from farebox.operators.cleaning import EXPLORATORY, SCHEDULED, STRICT
from farebox.sources.layouts import TRIP_LAYOUT

BASE = {
    "VendorID": 1, "tpep_pickup_datetime": datetime(2025, 1, 5, 8, 0, 0),
    "tpep_dropoff_datetime": datetime(2025, 1, 5, 8, 15, 0), "passenger_count": 1,
    "trip_distance": 3.0, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 100,
    "DOLocationID": 200, "payment_type": 1, "fare_amount": 15.0, "extra": 1.0, "mta_tax": 0.5,
    "tip_amount": 3.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 23.75,
    "congestion_surcharge": 2.5, "Airport_fee": 0.0, "cbd_congestion_fee": 0.75,
}
NAN = float("nan")

# (changed column, value, kept by scheduled, exploratory, strict)
CASES = [
    (None, None, True, True, True),
    ("tpep_dropoff_datetime", datetime(2025, 1, 5, 7, 59), False, False, False),
    ("tpep_dropoff_datetime", datetime(2025, 1, 5, 8, 0), False, False, False),
    ("tpep_dropoff_datetime", datetime(2025, 1, 5, 8, 0, 0, 900000), False, False, False),
    ("tpep_dropoff_datetime", datetime(2025, 1, 5, 8, 0, 1), True, True, True),
    ("tpep_dropoff_datetime", datetime(2025, 1, 5, 10, 59, 59), True, True, True),
    ("tpep_dropoff_datetime", datetime(2025, 1, 5, 11, 0), False, False, False),
    ("tpep_pickup_datetime", None, False, False, False),
    ("trip_distance", 0.0, False, False, False),
    ("trip_distance", 199.99, True, True, True),
    ("trip_distance", 200.0, False, False, False),
    ("trip_distance", NAN, False, False, False),
    ("passenger_count", 0, True, False, False),
    ("passenger_count", None, True, False, False),
    ("fare_amount", 0.0, True, True, True),
    ("fare_amount", -0.01, True, False, False),
    ("fare_amount", NAN, True, True, True),
    ("total_amount", 0.0, True, True, True),
    ("total_amount", -0.01, True, False, False),
    ("tip_amount", -1.0, True, True, True),
    ("RatecodeID", 0, True, True, True),
    ("RatecodeID", 5, True, True, True),
    ("RatecodeID", 6, True, False, False),
    ("RatecodeID", None, True, False, False),
    ("store_and_fwd_flag", None, True, True, False),
    ("congestion_surcharge", None, True, True, False),
    ("Airport_fee", None, True, True, False),
    ("Airport_fee", NAN, True, True, False),
    ("payment_type", None, True, True, True),
]


@pytest.fixture(scope="module")
def boundary(spark):
    rows = []
    for i, (col, value, *_) in enumerate(CASES):
        row = dict(BASE)
        if col is not None:
            row[col] = value
        row["VendorID"] = i  # the case number, to find the row again
        rows.append(tuple(row[c] for c in TRIP_LAYOUT.fieldNames()))
    return spark.createDataFrame(rows, TRIP_LAYOUT)


@pytest.mark.parametrize("recipe,position", [(SCHEDULED, 2), (EXPLORATORY, 3), (STRICT, 4)])
def test_boundary_rows(boundary, recipe, position):
    source = boundary.withColumn("case", F.col("VendorID"))
    keep_case = replace(recipe, columns=None if recipe.columns is None else recipe.columns + ("case",))
    kept = {r.case for r in cleaning.to_silver(source, keep_case).collect()}
    expected = {i for i, case in enumerate(CASES) if case[position]}
    assert kept == expected


def test_base_row_derived_values(boundary):
    row = cleaning.to_silver(boundary.where("VendorID = 0"), EXPLORATORY).first()
    assert row.duration_minutes == 15.0
    assert row.duration_log == pytest.approx(2.772589, abs=1e-6)
    assert (row.pickup_hour, row.day_of_week, row.month) == (8, 1, 1)


def test_rejects_name_first_failed_rule(boundary):
    reasons = {r.VendorID: r.reject_rule for r in cleaning.rejects(boundary, STRICT).collect()}
    assert reasons[1] == "duration"
    assert reasons[8] == "distance"
    assert reasons[12] == "passengers"
    assert reasons[15] == "amounts"
    assert reasons[22] == "ratecode"
    assert reasons[24] == "complete"
    assert 0 not in reasons


def test_rejects_and_silver_partition_the_input(spark, odd):
    raw = spark.read.parquet(f"{odd}/taxi_trips.parquet")
    n = raw.count()
    assert cleaning.rejects(raw, STRICT).count() + cleaning.to_silver(raw, STRICT).count() == n


def test_funnel_laws(spark, odd):
    raw = spark.read.parquet(f"{odd}/taxi_trips.parquet")
    rows = cleaning.funnel(raw).collect()
    for recipe in (STRICT, SCHEDULED, EXPLORATORY):
        steps = sorted((r.step_no, r.rows_after) for r in rows if r.recipe == recipe.name)
        counts = [c for _, c in steps]
        assert counts[0] == raw.count()
        assert counts == sorted(counts, reverse=True)
        assert counts[-1] == cleaning.to_silver(raw, recipe).count()


def test_clock_change_does_not_apply(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = dict(BASE, tpep_pickup_datetime=datetime(2025, 3, 9, 1, 50),
                   tpep_dropoff_datetime=datetime(2025, 3, 9, 3, 10))
        df = spark.createDataFrame([tuple(row[c] for c in TRIP_LAYOUT.fieldNames())], TRIP_LAYOUT)
        assert cleaning.to_silver(df, EXPLORATORY).first().duration_minutes == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
