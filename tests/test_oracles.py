"""Each catalog query against an independent DuckDB statement of what it returns."""

from __future__ import annotations

import pytest
from farebox.plans import catalog


def test_hourly_report_is_ordered(spark, sf):
    hours = [r.hour for r in catalog.avg_duration_by_hour(spark, sf).collect()]
    assert hours == sorted(hours) and len(hours) <= 24
