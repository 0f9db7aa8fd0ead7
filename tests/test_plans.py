"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from farebox.plans import catalog


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_strict_filters_pushed_to_scan(spark, sf):
    plan = plan_text(catalog.strict_silver(spark, sf))
    assert "PushedFilters" in plan
    for pushed in ("GreaterThan(trip_distance,0.0)", "LessThan(trip_distance,200.0)",
                   "GreaterThan(passenger_count,0)", "LessThanOrEqual(RatecodeID,5)"):
        assert pushed in plan


def test_hourly_report_reads_only_needed_columns(spark, sf):
    plan = plan_text(catalog.avg_duration_by_hour(spark, sf))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "VendorID" not in schema and "cbd_congestion_fee" not in schema
    assert "tpep_pickup_datetime" in schema


def test_reports_use_partial_aggregation_and_no_python(spark, sf):
    for df in (catalog.avg_duration_by_hour(spark, sf), catalog.payment_analysis(spark, sf),
               catalog.correlation_matrix(spark, sf), catalog.distinct_row_count(spark, sf)):
        plan = plan_text(df)
        assert "partial_" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_validation_runs_without_python(spark, sf):
    plan = plan_text(catalog.validate_requests(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_summaries_run_as_generated_code(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans are marked only once they have run
    try:
        plan = plan_text(catalog.describe_stats(spark, sf))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "- * HashAggregate" in plan and "- HashAggregate" not in plan
