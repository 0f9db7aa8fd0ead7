"""Jobs write what they promise: single files, replacement on rerun, month-only merges."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import as_rows
from farebox import workspace
from farebox.operators import cleaning, modeling, validation
from farebox.operators.cleaning import SCHEDULED, STRICT
from farebox.plans import catalog, jobs
from farebox.sources import jdbc
from farebox.sources.layouts import LEGACY_LAYOUT, conform_trips
from farebox.sources.parquet import write_table
from farebox.workspace import run_folder, table_path


@pytest.fixture(scope="module")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


def data_files(spark, path: str) -> int:
    return spark.read.parquet(path).select(F.input_file_name()).distinct().count()


def test_bronze_copy_is_one_file_and_rerun_replaces(spark, tiny):
    out = run_folder(spark, "test_bronze")
    raw = table_path(tiny, "taxi_trips")
    first = jobs.bronze_copy(spark, raw, f"{out}/bronze").count()
    second = jobs.bronze_copy(spark, raw, f"{out}/bronze").count()
    assert first == second == spark.read.parquet(raw).count()
    assert data_files(spark, f"{out}/bronze") == 1


def test_strict_silver_single_file_rerun(spark, tiny):
    out = run_folder(spark, "test_strict")
    raw = table_path(tiny, "taxi_trips")
    for _ in range(2):
        silver = jobs.silver_job(spark, raw, f"{out}/silver", STRICT, files=1)
    assert silver.count() == cleaning.to_silver(spark.read.parquet(raw), STRICT).count()
    assert data_files(spark, f"{out}/silver") == 1
    assert silver.columns == list(cleaning.STRICT_COLUMNS)


def test_quarantine_and_silver_cover_the_drop(spark, tiny):
    out = run_folder(spark, "test_quarantine")
    raw = table_path(tiny, "taxi_trips")
    rejected = jobs.strict_with_quarantine(spark, raw, f"{out}/silver", f"{out}/quarantine")
    silver = spark.read.parquet(f"{out}/silver")
    assert rejected.count() + silver.count() == spark.read.parquet(raw).count()
    assert rejected.where(F.col("reject_rule").isNull()).count() == 0


def test_month_merge_replaces_only_new_months_and_is_idempotent(spark, tiny):
    out = run_folder(spark, "test_merge")
    silver = f"{out}/silver"
    legacy = conform_trips(spark.read.parquet(table_path(tiny, "legacy_trips")), LEGACY_LAYOUT)
    jobs.write_month_partitioned(legacy, silver, SCHEDULED)
    new = spark.read.parquet(table_path(tiny, "taxi_trips"))
    first = jobs.merge_months(spark, new, silver, SCHEDULED)
    rows_first = as_rows(first.collect())
    count_first = len(rows_first)
    rows_second = as_rows(jobs.merge_months(spark, new, silver, SCHEDULED).collect())
    assert rows_first == rows_second
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    new_months = {r[0] for r in cleaning.to_silver(new, SCHEDULED).select(month).distinct().collect()}
    old_silver = cleaning.to_silver(legacy, SCHEDULED)
    kept_old = old_silver.where(~month.isin(list(new_months))).count()
    assert count_first == cleaning.to_silver(new, SCHEDULED).count() + kept_old


def test_refresh_rerun_keeps_one_silver_and_model(spark, tiny):
    out = run_folder(spark, "test_refresh")
    raw = table_path(tiny, "taxi_trips")
    reports = [jobs.refresh(spark, raw, f"{out}/silver", f"{out}/model").first() for _ in range(2)]
    assert reports[0].silver_rows == reports[1].silver_rows == spark.read.parquet(f"{out}/silver").count()
    assert r_law(reports[1])
    assert len(jobs.load_model(f"{out}/model").stages) == 3


def r_law(r) -> bool:
    return r.train_rows + r.test_rows + r.skipped_rows == r.silver_rows and r.num_trees == 100


def test_score_table_quarantines_rejects(spark, tiny):
    _, model_path = catalog.trained_forest(spark, tiny, "test_score_table")
    out = run_folder(spark, "test_score_table")
    requests_path = table_path(tiny, "trip_requests")
    scored = jobs.score_request_table(spark, requests_path, model_path, f"{out}/scored", f"{out}/quarantine")
    checked = validation.checked_requests(spark.read.parquet(requests_path))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert scored.count() == checked.where("valid").count()
    assert quarantine.count() == checked.where("NOT valid").count()
    assert quarantine.where(F.col("errors").isNull()).count() == 0


def test_exploratory_run_reports_its_numbers(spark, tiny):
    summary = {(r.section, r.metric): r.value for r in catalog.eda_exploratory_notebook(spark, tiny).collect()}
    assert summary[("clean", "silver_rows")] == catalog.silver_exploratory(spark, tiny).count()
    for model in ("linear", "random_forest"):
        assert summary[(model, "rmse")] >= summary[(model, "mae")] > 0


def test_failed_write_keeps_the_old_table(spark):
    path = f"{run_folder(spark, 'test_failed_write')}/table"
    write_table(spark.range(10), path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id")), path)
    assert spark.read.parquet(path).count() == 10
    write_table(spark.read.parquet(path).where("id < 3"), path, files=1)
    assert spark.read.parquet(path).count() == 3 and data_files(spark, path) == 1


def test_overwriting_leaves_no_copy(spark):
    root = Path(workspace.work_root(spark))
    path = f"{run_folder(spark, 'test_overwrite')}/table"
    write_table(spark.range(100), path)
    before = {p for p in root.rglob("*.parquet") if path not in str(p)}
    for rows in (50, 20):
        write_table(spark.range(rows), path)
    assert spark.read.parquet(path).count() == 20
    assert {p for p in root.rglob("*.parquet") if path not in str(p)} == before


@pytest.mark.parametrize("partitions", [1, 3])
def test_training_runs_in_the_given_number_of_tasks(spark, tiny, partitions, monkeypatch):
    found = []
    fit = modeling.fit
    monkeypatch.setattr(modeling, "fit", lambda rows, *rest: found.append(rows.rdd.getNumPartitions()) or fit(rows, *rest))
    silver = cleaning.to_silver(spark.read.parquet(table_path(tiny, "taxi_trips")), SCHEDULED)
    jobs.train_forest(silver, f"{run_folder(spark, 'test_tasks')}/model", trees=2, partitions=partitions)
    assert found == [partitions]


def test_training_tasks_follow_the_number_of_rows(spark, tiny, monkeypatch):
    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 50)
    silver = cleaning.to_silver(spark.read.parquet(table_path(tiny, "taxi_trips")), SCHEDULED)
    split = modeling.split_for_training(silver, "trip_duration")
    rows = split.frame.count()
    assert rows > 50 * modeling.TRAINING_PARTITIONS and split.frame.rdd.getNumPartitions() == -(-rows // 50)
    split.release()


def test_reconcile_counts(spark):
    a = spark.range(5)
    r = jdbc.reconcile(a, spark.range(5)).first()
    assert (r.source_rows, r.target_rows, r.matches) == (5, 5, True)
    assert jdbc.reconcile(a, spark.range(4)).first().matches is False
    with pytest.raises(ValueError):
        jdbc.read_jdbc(spark, "jdbc:unused", "silver_table", {}, split_column="trip_distance")
