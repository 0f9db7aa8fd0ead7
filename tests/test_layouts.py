"""Layout checks and the mapping of the older drop onto the current layout."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import types as T

from farebox.plans import catalog
from farebox.sources.layouts import LEGACY_LAYOUT, TRIP_LAYOUT, conform_trips, schema_report


def test_schema_report_statuses():
    found = T.StructType([T.StructField("VendorID", T.LongType()), T.StructField("airport_fee", T.DoubleType()),
                          T.StructField("trip_distance", T.DoubleType()), T.StructField("note", T.StringType())])
    status = {r[0]: r[3] for r in schema_report(found, TRIP_LAYOUT)}
    assert status["VendorID"] == "type_differs"
    assert status["Airport_fee"] == "case_differs"
    assert status["trip_distance"] == "ok"
    assert status["note"] == "unexpected"
    assert status["cbd_congestion_fee"] == "missing"


def test_schema_check_of_legacy_drop(spark, sf):
    rows = {r.column_name: r for r in catalog.bronze_schema_check(spark, sf).collect()}
    assert rows["Airport_fee"].status == "case_differs"
    assert rows["cbd_congestion_fee"].status == "missing" and rows["cbd_congestion_fee"].found_type is None
    assert rows["tpep_pickup_datetime"].found_type == "timestamp"
    assert rows["passenger_count"].status == "type_differs"


def test_legacy_mapping(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up rows: a fall-back hour instant, a fractional and a NaN count.
        t1 = datetime(2024, 11, 3, 5, 30, tzinfo=timezone.utc)
        t2 = datetime(2024, 11, 3, 6, 30, tzinfo=timezone.utc)
        base = [1, t1, t2, 2.0, 1.5, 1.0, " n", 10, 20, 1] + [1.0] * 9
        odd_row = list(base)
        odd_row[3], odd_row[5] = 1.5, float("nan")
        df = spark.createDataFrame([tuple(base), tuple(odd_row)], LEGACY_LAYOUT)
        out = conform_trips(df, LEGACY_LAYOUT).collect()
        assert out[0].tpep_pickup_datetime == datetime(2024, 11, 3, 5, 30)
        assert out[0].tpep_dropoff_datetime == datetime(2024, 11, 3, 6, 30)
        assert (out[0].passenger_count, out[0].RatecodeID) == (2, 1)
        assert (out[1].passenger_count, out[1].RatecodeID) == (None, None)
        assert out[0].store_and_fwd_flag == " n" and out[0].cbd_congestion_fee is None
        assert conform_trips(df, LEGACY_LAYOUT).schema == TRIP_LAYOUT
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_column_fails(spark, sf):
    df = spark.read.parquet(f"{sf}/legacy_trips.parquet").drop("payment_type")
    with pytest.raises(ValueError, match="payment_type"):
        conform_trips(df, LEGACY_LAYOUT)
