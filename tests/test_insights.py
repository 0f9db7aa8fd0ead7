"""Monitoring, planning and retraining queries against SQL, brute force and their laws."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import count

import pytest
from farebox.operators import drift, modeling
from farebox.workspace import run_folder


FEATURE_SCHEMA = ", ".join(f"{f} DOUBLE" for f in modeling.FEATURES)


def features(value):
    return (value, *[1.0] * (len(modeling.FEATURES) - 1))


def test_drift_of_small_samples(spark):
    training = spark.createDataFrame([features(v) for v in (1.0, 2.0, 2.0, 4.0)] + [features(None), features(float("nan"))], FEATURE_SCHEMA)
    at = datetime(2025, 3, 9)
    rows = [(1, at, *features(2.0)), (1, at + timedelta(days=1), *features(2.0)), (2, at, *features(3.0)), (3, at, *features(None))]
    history = spark.createDataFrame(rows, f"request_id LONG, scored_at TIMESTAMP_NTZ, {FEATURE_SCHEMA}")
    found = {r.feature: r for r in drift.feature_drift(training, history).collect()}
    distance = found["trip_distance"]
    assert (distance.served_month, distance.train_rows, distance.served_rows) == (date(2025, 3, 1), 4, 2)
    assert (distance.train_mean, distance.served_mean, distance.distance) == (2.25, 2.5, 0.25)
    assert found["fare_amount"].distance == 0.0
    unknown = drift.feature_drift(training.limit(0), history).first()
    assert (unknown.train_rows, unknown.train_mean, unknown.distance) == (0, None, None)
    assert drift.feature_drift(training, history.limit(0)).count() == 0
