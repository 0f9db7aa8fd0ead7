"""Structured Streaming jobs over trip drops and prediction requests.

Every job reads Parquet files as they land in a folder, with a declared schema, keeps its
progress (and any aggregation state) in a checkpoint folder and resumes from it after a
stop, so a restart neither loses nor repeats input.  Outputs:

* cleaned rows and scored requests go to Parquet file sinks, which commit each
  micro-batch exactly once;
* running reports are complete-mode aggregates whose every micro-batch rewrites the
  report table (idempotent if a batch is replayed);
* the prediction log is appended per micro-batch under an append id derived from the
  batch id, skipping requests already logged; a replayed batch replaces its own append.

No watermark is used: late and out-of-order rows are always counted.  Running reports keep
one state row per group (hours, payment types), so their state does not grow with the
data.  The default trigger processes everything available and stops; pass
``trigger={"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import cleaning, reports, validation
from farebox.operators.cleaning import SCHEDULED, STRICT
from farebox.sources import prediction_log
from farebox.sources.layouts import RAW_REQUEST_SCHEMA, TRIP_LAYOUT
from farebox.sources.parquet import write_table

AVAILABLE_NOW = {"availableNow": True}


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stream_source(spark: SparkSession, table_location: str) -> tuple[str, str]:
    """The folder to watch and the file-name pattern for a stored Parquet table.

    A table stored as one file is watched in its parent folder under its own name; a table
    stored as a folder of part files is watched as that folder.
    """
    location = table_location.rstrip("/")
    parent, name = location.rsplit("/", 1)
    row = spark.read.parquet(location).select("_metadata.file_name").first()
    if row is not None and row.file_name == name:
        return parent, name
    return location, "*.parquet"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def stream_silver(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str,
                  file_glob: str = "*.parquet", recipe=SCHEDULED, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cleans arriving raw trips with ``recipe`` and appends them to the silver folder."""
    trips = read_stream(spark, source_dir, TRIP_LAYOUT, file_glob, max_files_per_trigger)
    silver = cleaning.to_silver(trips, recipe)
    writer = silver.writeStream.format("parquet").option("path", silver_path).outputMode("append")
    return _start(writer, checkpoint, trigger)


def _rewrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, path)
    return write


def stream_report(spark: SparkSession, source_dir: str, report_path: str, checkpoint: str,
                  report: str = "hourly", file_glob: str = "*.parquet", unit: str = "log",
                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """A running ``hourly`` or ``payment`` report over strict-cleaned arriving trips.

    The aggregation state lives in the checkpoint; each micro-batch rewrites the report
    table at ``report_path`` with the complete current result.
    """
    trips = read_stream(spark, source_dir, TRIP_LAYOUT, file_glob, max_files_per_trigger)
    silver = cleaning.to_silver(trips, STRICT)
    if report == "hourly":
        result = reports.avg_duration_by_hour(silver, unit=unit)
    elif report == "payment":
        result = reports.payment_analysis(silver, unit=unit)
    else:
        raise ValueError(f"report must be 'hourly' or 'payment', not {report!r}")
    writer = result.writeStream.outputMode("complete").foreachBatch(_rewrite_table(report_path))
    return _start(writer, checkpoint, trigger)


def stream_score(spark: SparkSession, model: PipelineModel, source_dir: str, scored_path: str,
                 quarantine_path: str, checkpoint: str, file_glob: str = "*.parquet",
                 trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Validates arriving requests, scores the valid ones with ``model`` (loaded once by
    the caller) and appends them to ``scored_path``; rejected requests and their reasons
    are appended to ``quarantine_path``.  Returns the two running queries."""
    raw = read_stream(spark, source_dir, RAW_REQUEST_SCHEMA, file_glob, max_files_per_trigger)
    checked = validation.checked_requests(raw)
    scored = validation.score(model, validation.valid_requests(checked)).select(
        *validation.SCORED_REQUEST_COLUMNS)
    rejected = validation.rejected_requests(checked)
    q_scored = _start(scored.writeStream.format("parquet").option("path", scored_path),
                      f"{checkpoint}/scored", trigger)
    q_rejected = _start(rejected.writeStream.format("parquet").option("path", quarantine_path),
                        f"{checkpoint}/quarantine", trigger)
    return [q_scored, q_rejected]


def _append_new_predictions(model: PipelineModel, base_history: list[str], log_path: str,
                            model_id: str, stream_name: str, checkpoint: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch numbers restart with a new checkpoint, so the checkpoint's own id is part of the name.
        stream_id = spark.read.schema("id string").json(f"{checkpoint}/metadata").first().id
        append_id = f"{stream_name}-{stream_id}-{batch_id:010d}"
        candidates = prediction_log.earliest_per_request(batch)
        candidates.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            logged = prediction_log.read_history(spark, base_history, log_path, exclude_append=append_id)
            fresh = prediction_log.not_yet_logged(candidates, logged)
            rows = prediction_log.log_rows(validation.score(model, fresh), model_id)
            prediction_log.append_to_log(rows, log_path, append_id)
        finally:
            candidates.unpersist()
    return append


def stream_log(spark: SparkSession, model: PipelineModel, source_dir: str, base_history: list[str],
               log_path: str, model_id: str, checkpoint: str, file_glob: str = "*.parquet",
               stream_name: str = "stream", trigger: dict | None = None,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Scores arriving valid requests and appends each request id once to the log.

    A request already in the base history or the log, re-sent later, or seen again after
    a restart is not appended again.
    """
    prediction_log.create_log(spark, log_path)
    raw = read_stream(spark, source_dir, RAW_REQUEST_SCHEMA, file_glob, max_files_per_trigger)
    valid = validation.valid_requests(validation.checked_requests(raw))
    writer = valid.writeStream.foreachBatch(
        _append_new_predictions(model, base_history, log_path, model_id, stream_name, checkpoint))
    return _start(writer, checkpoint, trigger)


def wait_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Blocks until every query has stopped (with the default trigger: caught up)."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_error_summary(spark: SparkSession, source_dir: str, summary_path: str, checkpoint: str,
                         file_glob: str = "*.parquet", trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """A running count of rejected requests by field and problem over arriving requests.

    One state row per (field, problem) pair, so the state stays small; each micro-batch
    rewrites the summary table with the complete current counts.
    """
    raw = read_stream(spark, source_dir, RAW_REQUEST_SCHEMA, file_glob, max_files_per_trigger)
    summary = validation.error_summary(raw)
    writer = summary.writeStream.outputMode("complete").foreachBatch(_rewrite_table(summary_path))
    return _start(writer, checkpoint, trigger)
