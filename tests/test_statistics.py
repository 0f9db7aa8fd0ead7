"""Small numeric fixtures and brute-force checks for profiles and statistics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from farebox.plans import catalog


def test_approx_distinct_within_five_percent(spark, sf):
    exact = catalog.distinct_row_count(spark, sf).first().distinct_rows
    est = catalog.approx_distinct_row_count(spark, sf).first().distinct_rows_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_preview_and_sample_hold_table_rows(spark, sf):
    trips = catalog.trips(spark, sf)
    preview = catalog.preview_rows(spark, sf)
    assert preview.count() == 20 and preview.exceptAll(trips).count() == 0
    sample, total = catalog.sample_rows(spark, sf), trips.count()
    assert sample.exceptAll(trips).count() == 0
    assert abs(sample.count() - 0.1 * total) <= 5 * (0.09 * total) ** 0.5
    assert sample.exceptAll(catalog.sample_rows(spark, sf)).count() == 0


def test_correlation_matrix_is_symmetric_and_bounded(spark, sf):
    rows = catalog.correlation_matrix(spark, sf).collect()
    got = {(r.col_a, r.col_b): r.corr for r in rows}
    assert len(got) == 256
    for (a, b), v in got.items():
        assert v == got[(b, a)]
        assert v is None or -1.0 <= v <= 1.0


def _rank_ok(values: np.ndarray, q: float, p: float) -> bool:
    n = len(values)
    target = math.ceil(p * n)
    s = np.sort(values)
    ranks = np.nonzero(s == q)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= 0.01 * n


def test_approx_quantiles_rank_error(spark, sf):
    values = np.array([r.duration_minutes for r in
                       catalog.silver_exploratory(spark, sf).select("duration_minutes").collect()])
    r = catalog.approx_quantiles(spark, sf).first()
    assert r.q1 <= r.q3
    assert _rank_ok(values, r.q1, 0.25) and _rank_ok(values, r.q3, 0.75)


def test_approx_box_stats_whiskers_exact_for_fences(spark, sf):
    rows = catalog.profiling_rows(spark, sf)
    long = rows.select("trip_duration", F.col("payment_type").cast("string").alias("level"))
    for r in catalog.approx_box_stats(spark, sf).where("variable = 'payment_type'").collect():
        lo, hi = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
        grp = long.where(F.col("level") == r.level)
        inside = grp.where(F.col("trip_duration").between(lo, hi))
        assert r.n == grp.count()
        assert r.n_outliers == grp.count() - inside.count()
        assert r.whisker_lo == inside.agg(F.min("trip_duration")).first()[0]
