"""Validation of raw prediction requests, error summaries and batch scoring.

``checked_requests`` parses every body once and carries, per row, the ten typed fields
and an array of ``(field, problem)`` entries.  Validation, the error summary and scoring
are all projections or partially aggregated group-bys of that frame, so they run in the
scan stage with at most one small shuffle.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import requests as rf
from farebox.sources.layouts import RAW_REQUEST_SCHEMA, REQUEST_FIELD_NAMES, REQUEST_FIELDS

PROBLEMS = "_problems"


def checked_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Request rows with the ten parsed fields (null when rejected) and their problems."""
    # Parse each body exactly once: the one-element inline is a generator, which later
    # filters and projections cannot inline the parse into.
    texts = {name: f"_text_{name}" for name in REQUEST_FIELD_NAMES}
    with_parsed = requests.select("*", F.inline(F.array(rf.parse_body(body))))
    with_parsed = with_parsed.withColumnsRenamed(texts)
    unparsable = F.col(rf.CORRUPT)
    values = {f.name: rf.field_value(F.col(texts[f.name]), f.dataType) for f in REQUEST_FIELDS.fields}
    entries = [
        F.struct(F.lit(name).alias("field"),
                 rf.field_problem(F.col(texts[name]), values[name]).alias("problem"))
        for name in REQUEST_FIELD_NAMES
    ]
    field_problems = F.filter(F.array(*entries), lambda e: e["problem"].isNotNull())
    problems = F.when(
        unparsable,
        F.array(F.struct(F.lit("body").alias("field"), F.lit("unparsable").alias("problem"))),
    ).otherwise(field_problems)
    staged = with_parsed.withColumn(PROBLEMS, problems)
    valid = F.size(F.col(PROBLEMS)) == 0
    typed = {name: F.when(valid, values[name]) for name in REQUEST_FIELD_NAMES}
    return staged.withColumns({**typed, "valid": valid}).drop(*texts.values(), rf.CORRUPT)


def error_text(problems: str = PROBLEMS) -> Column:
    """The problems of a row as ``field: problem`` entries joined by '; ' (null if none)."""
    text = F.array_join(F.transform(F.col(problems), lambda e: F.concat_ws(": ", e["field"], e["problem"])), "; ")
    return F.when(F.size(F.col(problems)) > 0, text)


VALIDATED_COLUMNS = ["request_id", "received_at", *REQUEST_FIELD_NAMES, "valid", "errors"]


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """One row per request: id, arrival time, the ten typed fields, ``valid`` and ``errors``.

    Fields are null on rejected rows; ``errors`` names each failing field and its problem,
    or ``body: unparsable``, and is null on valid rows.
    """
    checked = checked_requests(requests, body)
    return checked.withColumn("errors", error_text()).select(*VALIDATED_COLUMNS)


def error_summary(requests: DataFrame, body: str = "body") -> DataFrame:
    """Rejected requests counted by ``field`` and ``problem``; valid rows add nothing."""
    checked = checked_requests(requests, body)
    return (
        checked.select(F.explode(PROBLEMS).alias("p"))
        .groupBy(F.col("p.field").alias("field"), F.col("p.problem").alias("problem"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


SCORED_REQUEST_COLUMNS = ["request_id", "received_at", *REQUEST_FIELD_NAMES, "duration_log"]


def valid_requests(checked: DataFrame) -> DataFrame:
    """The accepted rows of :func:`checked_requests`."""
    return checked.where(F.col("valid"))


def rejected_requests(checked: DataFrame) -> DataFrame:
    """The rejected rows of :func:`checked_requests` with their reasons, raw body kept."""
    return checked.where(~F.col("valid")).select(
        "request_id", "received_at", "api_user", "body", error_text().alias("errors")
    )


def score(model: PipelineModel, valid: DataFrame) -> DataFrame:
    """Adds ``duration_log`` (the model's prediction, ln(1 + minutes)) to valid requests."""
    scored = model.transform(valid)
    return scored.withColumn("duration_log", F.col("prediction"))


def score_requests(model: PipelineModel, requests: DataFrame, body: str = "body") -> DataFrame:
    """Valid requests with their predicted log duration; rejected rows are left out."""
    checked = checked_requests(requests, body)
    return score(model, valid_requests(checked)).select(*SCORED_REQUEST_COLUMNS)


def account_summary(requests: DataFrame, body: str = "body") -> DataFrame:
    """Per calling account: calls, rejected calls and their share, distinct request ids and
    repeated calls (calls beyond the first for a request id).

    The distinct count is planned as a two-level aggregate keyed first by (account, id), so
    an account sending most calls is still spread over many tasks.
    """
    checked = checked_requests(requests, body)
    return (
        checked.groupBy("api_user")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(~F.col("valid")).alias("rejected"),
            F.count_distinct("request_id").alias("distinct_request_ids"),
        )
        .withColumns({
            "rejected_share": F.col("rejected") / F.col("requests"),
            "repeated_calls": F.col("requests") - F.col("distinct_request_ids"),
        })
        .select("api_user", "requests", "rejected", "rejected_share", "distinct_request_ids", "repeated_calls")
    )


def requests_from_records(spark: SparkSession, records: list[dict], api_user: str = "direct",
                          first_id: int = 1) -> DataFrame:
    """Request rows built from in-memory records (one dict of fields per request).

    Each record becomes a JSON body, so records go through exactly the same acceptance
    rules as requests received over the wire.  Meant for the handful of records of one
    call; tables of requests should be read from storage.
    """
    now = datetime.now()
    rows = [(first_id + i, now, api_user, json.dumps(r, allow_nan=True)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, RAW_REQUEST_SCHEMA)
