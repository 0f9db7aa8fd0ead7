"""Batch jobs that read and write tables by path.

Each job takes its input and output locations as arguments, reads inputs with their stored
schema and replaces its outputs, so rerunning a job with the same arguments leaves the same
tables, and one that fails while computing its rows leaves the old ones.  Jobs never stop the caller's Spark session.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import cleaning, modeling, reports, validation
from farebox.operators.cleaning import SCHEDULED, STRICT, Recipe
from farebox.sources.layouts import LEGACY_LAYOUT, TRIP_LAYOUT, conform_trips
from farebox.sources import jdbc, prediction_log
from farebox.sources.parquet import read_table, replace_partitions, write_table

MONTH_PARTITION = "pickup_month"


def bronze_copy(spark: SparkSession, raw_path: str, bronze_path: str, files: int | None = 1) -> DataFrame:
    """Lands a raw drop unchanged as bronze, replacing any earlier bronze.

    The copy is one data file by default, as the downstream notebook expects; pass
    ``files=None`` for a parallel write of large drops.
    """
    write_table(read_table(spark, raw_path), bronze_path, files=files)
    return read_table(spark, bronze_path)


def unified_trips(spark: SparkSession, current_path: str, legacy_path: str) -> DataFrame:
    """The current drop and the older-layout drop as one frame in the current layout.

    Each drop is checked against its expected layout first; a missing column fails.
    """
    current = conform_trips(read_table(spark, current_path), TRIP_LAYOUT, "current drop")
    legacy = conform_trips(read_table(spark, legacy_path), LEGACY_LAYOUT, "legacy drop")
    return current.unionByName(legacy)


def bronze_unify(spark: SparkSession, current_path: str, legacy_path: str, bronze_path: str) -> DataFrame:
    """Writes the unified bronze table (parallel write) and returns it."""
    write_table(unified_trips(spark, current_path, legacy_path), bronze_path)
    return read_table(spark, bronze_path)


def silver_job(spark: SparkSession, raw_path: str, silver_path: str,
               recipe: Recipe = SCHEDULED, files: int | None = None) -> DataFrame:
    """Cleans a raw drop with ``recipe`` and overwrites the silver folder."""
    write_table(cleaning.to_silver(read_table(spark, raw_path), recipe), silver_path, files=files)
    return read_table(spark, silver_path)


def silver_all_drops(spark: SparkSession, current_path: str, legacy_path: str,
                     silver_path: str, recipe: Recipe = STRICT) -> DataFrame:
    """Maps the older drop to the current layout, combines both drops and cleans them."""
    trips = unified_trips(spark, current_path, legacy_path)
    write_table(cleaning.to_silver(trips, recipe), silver_path)
    return read_table(spark, silver_path)


def strict_with_quarantine(spark: SparkSession, raw_path: str, silver_path: str,
                           quarantine_path: str) -> DataFrame:
    """Writes strict silver and, beside it, every rejected raw row with its first failed rule.

    Returns the quarantine table.  Silver rows plus quarantined rows equal the raw rows.
    """
    raw = read_table(spark, raw_path)
    write_table(cleaning.to_silver(raw, STRICT), silver_path)
    write_table(cleaning.rejects(raw, STRICT), quarantine_path)
    return read_table(spark, quarantine_path)


def with_month_partition(silver: DataFrame) -> DataFrame:
    """Adds the (year, month) of pickup as a ``yyyy-MM`` partition value.

    Rows are gathered by month, so that a month gets few files; large months are split.
    """
    with_month = silver.withColumn(MONTH_PARTITION, F.date_format("tpep_pickup_datetime", "yyyy-MM"))
    return with_month.hint("rebalance", F.col(MONTH_PARTITION))


def merge_months(spark: SparkSession, new_trips: DataFrame, silver_path: str,
                 recipe: Recipe = SCHEDULED) -> DataFrame:
    """Cleans a new drop and replaces only the pickup months it covers in silver.

    Silver is partitioned by pickup month; months without new rows are kept as they are,
    and every month with at least one new row is replaced whole.  Returns silver without
    the partition column.
    """
    replace_partitions(with_month_partition(cleaning.to_silver(new_trips, recipe)),
                       silver_path, (MONTH_PARTITION,))
    return read_table(spark, silver_path).drop(MONTH_PARTITION)


def write_month_partitioned(trips: DataFrame, silver_path: str, recipe: Recipe = SCHEDULED) -> None:
    """Writes a full silver table partitioned by pickup month, replacing it."""
    write_table(with_month_partition(cleaning.to_silver(trips, recipe)), silver_path,
                partition_by=(MONTH_PARTITION,))


TRAINING_REPORT_SCHEMA = (
    "train_rows BIGINT, test_rows BIGINT, skipped_rows BIGINT, num_trees INT, "
    "mae DOUBLE, rmse DOUBLE, r2 DOUBLE"
)


def train_forest(silver: DataFrame, model_path: str,
                 features: tuple[str, ...] = modeling.FEATURES, target: str = "trip_duration",
                 trees: int = modeling.FOREST_TREES, seed: int = modeling.SEED,
                 partitions: int | None = None) -> DataFrame:
    """Daily training: split silver 80/20, fit the scaled forest, save it, report metrics.

    Only the features and the target of ``silver`` are read.  Training runs in ``partitions``
    tasks, by default as many as the rows ask for.  The saved pipeline (assembler, scaler,
    forest) replaces any earlier model at ``model_path``.  Returns one row: train_rows,
    test_rows, skipped_rows (rows with a null or NaN feature), num_trees and held-out mae,
    rmse, r2.
    """
    split = modeling.split_for_training(silver, target, 0.8, seed, features, partitions)
    try:
        counts = modeling.split_counts(split, features).first()
        model = modeling.fit(split.train, features, modeling.forest_regressor(trees, seed))
        save_model(model, model_path)
        m = modeling.metrics(model.transform(split.test)).first()
    finally:
        split.release()
    row = (counts.train_rows, counts.test_rows, counts.skipped_rows,
           int(model.stages[-1].getNumTrees), m.mae, m.rmse, m.r2)
    return silver.sparkSession.createDataFrame([row], TRAINING_REPORT_SCHEMA)


def save_model(model: PipelineModel, path: str) -> None:
    """Persists a fitted pipeline, replacing any earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Restores a fitted pipeline."""
    return PipelineModel.load(path)


REFRESH_REPORT_SCHEMA = "silver_rows BIGINT, " + TRAINING_REPORT_SCHEMA


def refresh(spark: SparkSession, raw_path: str, silver_path: str, model_path: str,
            seed: int = modeling.SEED, partitions: int | None = None) -> DataFrame:
    """Scheduled refresh: rebuild scheduled silver, then retrain the forest on it.

    Training starts only after silver is fully written; if cleaning fails the exception
    propagates and no model is written.  Both outputs are overwritten, so a rerun on the
    same input leaves the same silver rows and one saved model.
    """
    silver = silver_job(spark, raw_path, silver_path, SCHEDULED)
    silver_rows = silver.count()
    report = train_forest(silver, model_path, seed=seed, partitions=partitions).first()
    return spark.createDataFrame([(silver_rows, *report)], REFRESH_REPORT_SCHEMA)


def score_request_table(spark: SparkSession, requests_path: str, model_path: str,
                        scored_path: str, quarantine_path: str) -> DataFrame:
    """Batch prediction service: validate queued requests, score the valid ones.

    The model is loaded once.  Scored rows overwrite ``scored_path``; rejected rows, with
    their reasons, overwrite ``quarantine_path``.  Returns the scored table.
    """
    model = load_model(model_path)
    checked = validation.checked_requests(read_table(spark, requests_path))
    # Both outputs come from one parse of the bodies.
    checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(validation.score(model, validation.valid_requests(checked))
                    .select(*validation.SCORED_REQUEST_COLUMNS), scored_path)
        write_table(validation.rejected_requests(checked), quarantine_path)
    finally:
        checked.unpersist()
    return read_table(spark, scored_path)


def model_id_for_today(prefix: str = "rf") -> str:
    """A model identifier of the form ``rf-YYYY-MM-DD`` for the current date (UTC)."""
    return f"{prefix}-{datetime.now(timezone.utc).date().isoformat()}"


def log_new_predictions(spark: SparkSession, requests_path: str, model_path: str,
                        base_history: list[str], log_path: str, model_id: str) -> DataFrame:
    """Scores requests not yet in the history and appends them once each to the log.

    Candidates are the valid requests whose id is in neither the base history tables nor
    the log; each id is taken from its earliest valid row.  Returns the rows appended by
    this run; a rerun with the same input appends none.
    """
    prediction_log.create_log(spark, log_path)
    model = load_model(model_path)
    checked = validation.checked_requests(read_table(spark, requests_path))
    candidates = prediction_log.earliest_per_request(validation.valid_requests(checked))
    candidates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        logged = prediction_log.read_history(spark, base_history, log_path)
        fresh = prediction_log.not_yet_logged(candidates, logged)
        rows = prediction_log.log_rows(validation.score(model, fresh), model_id)
        append_id = prediction_log.append_to_log(rows, log_path)
    finally:
        candidates.unpersist()
    return prediction_log.read_append(spark, log_path, append_id)


def compact_history(spark: SparkSession, history_paths: list[str], compacted_path: str) -> DataFrame:
    """Overwrites ``compacted_path`` with one row per request (its latest scoring)."""
    history = prediction_log.read_history(spark, history_paths)
    write_table(prediction_log.compact(history), compacted_path)
    return read_table(spark, compacted_path)


SERVING_TABLE = "silver_table"


def silver_to_database(spark: SparkSession, raw_path: str, url: str, properties: dict,
                       table: str = SERVING_TABLE) -> DataFrame:
    """Replaces the serving table with strict silver and reconciles the row counts.

    Inserts go in batches of 50,000 rows over at most 10 connections; the table is then
    read back to count.  Returns ``source_rows, target_rows, matches``.
    """
    silver = cleaning.to_silver(read_table(spark, raw_path), STRICT)
    jdbc.write_jdbc(silver, url, table, properties)
    return jdbc.reconcile(silver, jdbc.read_jdbc(spark, url, table, properties))


def database_hourly_report(spark: SparkSession, raw_path: str, url: str, properties: dict,
                           table: str = SERVING_TABLE) -> DataFrame:
    """Loads strict silver into the serving table, then reports from the database copy."""
    jdbc.write_jdbc(cleaning.to_silver(read_table(spark, raw_path), STRICT), url, table, properties)
    return reports.avg_duration_by_hour(jdbc.read_jdbc(spark, url, table, properties))


def database_scan(spark: SparkSession, raw_path: str, url: str, properties: dict,
                  split_column: str | None = None, lower: float | None = None,
                  upper: float | None = None, partitions: int | None = None,
                  table: str = SERVING_TABLE) -> DataFrame:
    """Loads strict silver into the serving table and reads it back, in ranges if asked."""
    jdbc.write_jdbc(cleaning.to_silver(read_table(spark, raw_path), STRICT), url, table, properties)
    return jdbc.read_jdbc(spark, url, table, properties, split_column, lower, upper, partitions)
