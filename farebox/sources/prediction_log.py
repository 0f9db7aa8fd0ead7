"""The prediction history: an append-only Parquet log of served predictions.

The log is a folder with one sub-folder per append (``append_id=...``), so every append
is an atomic, separately addressable write and existing rows are never rewritten.  The
full history is any base tables plus the log folder.  Appending skips request ids that
are already in the history, so a rerun with the same input appends nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.layouts import PREDICTION_LOG_COLUMNS, PREDICTION_LOG_SCHEMA, REQUEST_FIELD_NAMES

APPEND = "append_id"
LOG_FOLDER_SCHEMA = T.StructType(PREDICTION_LOG_SCHEMA.fields + [T.StructField(APPEND, T.StringType())])
# The append that creates an empty log, so a new log can be read before its first rows.
EMPTY_APPEND = "empty"


def create_log(spark: SparkSession, log_path: str) -> None:
    """Makes ``log_path`` a readable, empty log if it is new; existing appends are kept."""
    empty = spark.createDataFrame([], PREDICTION_LOG_SCHEMA)
    empty.write.mode("overwrite").parquet(f"{log_path}/{APPEND}={EMPTY_APPEND}")


def read_history(spark: SparkSession, base_paths: list[str], log_path: str | None = None,
                 exclude_append: str | None = None) -> DataFrame:
    """Every logged prediction: the base tables plus the log folder, 14 columns.

    ``exclude_append`` leaves out one append of the log (used when an append is redone).
    """
    parts = [spark.read.parquet(p).select(*PREDICTION_LOG_COLUMNS) for p in base_paths]
    if log_path is not None:
        log = spark.read.schema(LOG_FOLDER_SCHEMA).parquet(log_path)
        if exclude_append is not None:
            log = log.where(F.col(APPEND) != exclude_append)
        parts.append(log.select(*PREDICTION_LOG_COLUMNS))
    if not parts:
        return spark.createDataFrame([], PREDICTION_LOG_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def earliest_per_request(valid: DataFrame, order_by: str = "received_at") -> DataFrame:
    """One row per request id: its ten fields from the earliest row by ``order_by``.

    A partially aggregated ``min_by``, so a request retried many times collapses inside
    each task before the shuffle.
    """
    fields = F.struct(*REQUEST_FIELD_NAMES)
    return (
        valid.groupBy("request_id")
        .agg(F.min_by(fields, F.col(order_by)).alias("_f"))
        .select("request_id", *[F.col(f"_f.{n}").alias(n) for n in REQUEST_FIELD_NAMES])
    )


def not_yet_logged(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates whose request id does not occur in the history.

    First the ids in both tables are found, then those few are removed.  Only the history's
    ``request_id`` column is read, and where the candidates are small enough to be sent to
    every task, the ever-growing history is probed in place instead of being shuffled.
    """
    seen = history.select("request_id").join(candidates.select("request_id"), "request_id", "left_semi")
    return candidates.join(seen.distinct(), "request_id", "left_anti")


def log_rows(scored: DataFrame, model_id: str) -> DataFrame:
    """Scored requests in the log layout, stamped with the model and the time of scoring."""
    return scored.withColumns(
        {"model_id": F.lit(model_id), "scored_at": F.localtimestamp()}
    ).select(*PREDICTION_LOG_COLUMNS)


def append_to_log(rows: DataFrame, log_path: str, append_id: str | None = None) -> str:
    """Writes ``rows`` as one new append of the log; returns the append id.

    Writing the same ``append_id`` again replaces that append only, which makes a retried
    append idempotent.
    """
    append_id = append_id or uuid.uuid4().hex
    rows.write.mode("overwrite").parquet(f"{log_path}/{APPEND}={append_id}")
    return append_id


def read_append(spark: SparkSession, log_path: str, append_id: str) -> DataFrame:
    """The rows of one append of the log."""
    return spark.read.schema(PREDICTION_LOG_SCHEMA).parquet(f"{log_path}/{APPEND}={append_id}")


def compact(history: DataFrame) -> DataFrame:
    """One row per request id: its latest scoring (ties: any one), all 14 columns.

    A partially aggregated ``max_by`` over the whole row, so no group is gathered in one
    task however often a request was logged.
    """
    row = F.struct(*PREDICTION_LOG_COLUMNS)
    return (
        history.groupBy("request_id")
        .agg(F.max_by(row, F.col("scored_at")).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in PREDICTION_LOG_COLUMNS])
    )


def daily_summary(history: DataFrame) -> DataFrame:
    """Per scoring date and model: logged predictions and their mean, min, max log duration.

    Exact repeated rows count once.
    """
    distinct = history.groupBy(*PREDICTION_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct.groupBy(F.to_date("scored_at").alias("scored_date"), "model_id")
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.avg("duration_log").alias("avg_duration_log"),
            F.min("duration_log").alias("min_duration_log"),
            F.max("duration_log").alias("max_duration_log"),
        )
    )


def backlog_by_day(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Per day of arrival: requests, those without a logged prediction, and how long the others waited.

    A request id counts once: it arrives when first sent and is scored when first logged.
    Both tables are reduced to one row per id, inside each task first, before they are joined.
    Waits are in seconds with fractions.
    """
    arrived = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    scored = history.groupBy("request_id").agg(F.min("scored_at").alias("scored_at"))
    wait = F.timestamp_diff("MICROSECOND", "received_at", "scored_at") / 1e6
    return (
        arrived.join(scored, "request_id", "left")
        .groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("scored_at").isNull()).alias("unlogged"),
            F.avg(wait).alias("avg_wait_seconds"),
            F.max(wait).alias("max_wait_seconds"),
        )
    )


BACKLOG_BY_DAY_SQL = """
WITH arrived AS (SELECT request_id, min(received_at) AS received_at FROM trip_requests GROUP BY request_id),
scored AS (SELECT request_id, min(scored_at) AS scored_at FROM prediction_history GROUP BY request_id)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS requests,
       count(*) FILTER (WHERE scored_at IS NULL) AS unlogged,
       avg(date_diff('microsecond', received_at, scored_at) / 1e6) AS avg_wait_seconds,
       max(date_diff('microsecond', received_at, scored_at) / 1e6) AS max_wait_seconds
FROM arrived LEFT JOIN scored USING (request_id) GROUP BY 1
"""
