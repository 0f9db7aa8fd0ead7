"""Drift of served requests from the trips that the model was trained on.

The measure per feature is the largest gap between two cumulative distributions.  It needs
running totals over all values in order.  Values are counted first, so a common value costs one
row; the counts are then dealt in ranges, totalled per range, and summed up within each range,
so no task ever sorts a whole feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleaning import SCHEDULED_SILVER_SQL
from farebox.operators.modeling import FEATURES, scorable
from farebox.workspace import checkpointed


def _counted(rows: DataFrame, features: tuple[str, ...], month: Column) -> DataFrame:
    """``(served_month, feature, value, n)``: how often each value of each feature occurs."""
    values = rows.select(month.alias("served_month"), *(F.col(f).cast("double").alias(f) for f in features))
    long = values.unpivot("served_month", list(features), "feature", "value")
    return long.groupBy("served_month", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def served_once(history: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """The complete served requests of each month of ``scored_at``; equal loggings count once."""
    month = F.trunc(F.col("scored_at").cast("date"), "month").alias("served_month")
    return history.where(scorable(features)).select("request_id", month, *features).distinct()


def feature_drift(training: DataFrame, history: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per month of ``history`` and feature: rows and mean of both sides, and ``distance``.

    ``distance`` is the largest absolute difference, over all numbers x, between the share of
    training values up to x and the share of the month's served values up to x.  Rows with a null
    or NaN feature count on neither side.  Without training rows ``train_mean`` and ``distance``
    are null.
    """
    training_counts = _counted(training.where(scorable(features)), features, F.lit(None).cast("date"))
    served_counts = _counted(served_once(history, features), features, F.col("served_month"))
    counts = training_counts.union(served_counts).repartitionByRange("feature", "value")
    counts = checkpointed(counts.withColumn("part", F.spark_partition_id())).withColumn(
        "trained", F.when(F.col("served_month").isNull(), F.col("n")).otherwise(0))

    # Totals of the ranges before each one: a few rows per range.
    trained_before = counts.groupBy("feature", "part").agg(F.sum("trained").alias("trained")).selectExpr(
        "feature", "part", "sum(trained) OVER (PARTITION BY feature ORDER BY part) - trained AS trained_before")
    served = counts.where("served_month IS NOT NULL")
    served_before = served.groupBy("feature", "served_month", "part").agg(F.sum("n").alias("n")).selectExpr(
        "feature", "served_month", "part", "sum(n) OVER (PARTITION BY feature, served_month ORDER BY part) - n AS served_before")

    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    of_training = counts.where("served_month IS NULL").groupBy("feature").agg(
        F.sum("n").alias("train_rows"), mean.alias("train_mean"))
    of_month = served.groupBy("served_month", "feature").agg(F.sum("n").alias("served_rows"), mean.alias("served_mean"))
    totals = of_month.join(of_training, "feature", "left").withColumn("train_rows", F.coalesce("train_rows", F.lit(0)))

    # Between two served values one share stands still and the other only grows, so the largest
    # gap lies at a served value or just below it.
    within = counts.selectExpr(
        "*", "sum(trained) OVER (PARTITION BY part, feature ORDER BY value) AS trained_to",
        "sum(trained) OVER (PARTITION BY part, feature, value) AS trained_at",
        "sum(n) OVER (PARTITION BY part, feature, served_month ORDER BY value) AS served_to")
    placed = (
        within.where("served_month IS NOT NULL")
        .join(trained_before, ["feature", "part"])
        .join(served_before, ["feature", "served_month", "part"])
        .join(totals, ["feature", "served_month"])
    )

    def whole(count: Column | str) -> Column:
        return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")

    def gap(trained: Column, served: Column) -> Column:
        """Difference of the two shares times both row numbers: a whole number, so nothing is rounded."""
        return F.abs(whole(trained) * whole("served_rows") - whole(served) * whole("train_rows"))

    trained_to = F.col("trained_before") + F.col("trained_to")
    served_to = F.col("served_before") + F.col("served_to")
    largest = F.max(F.greatest(gap(trained_to, served_to), gap(trained_to - F.col("trained_at"), served_to - F.col("n"))))
    columns = ["served_month", "feature", "train_rows", "served_rows", "train_mean", "served_mean"]
    rows = F.col("train_rows").cast("double") * F.col("served_rows")
    return placed.groupBy(*columns).agg(largest.alias("gap")).select(
        *columns, F.try_divide(F.col("gap").cast("double"), rows).alias("distance"))


_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)
_FEATURES_SQL = ", ".join(FEATURES)

FEATURE_DRIFT_SQL = f"""
WITH train AS (SELECT {_FEATURES_SQL} FROM ({SCHEDULED_SILVER_SQL}) WHERE {_COMPLETE_SQL}),
served AS (
  SELECT DISTINCT request_id, CAST(date_trunc('month', scored_at) AS DATE) AS served_month, {_FEATURES_SQL}
  FROM prediction_history WHERE {_COMPLETE_SQL}
),
months AS (SELECT DISTINCT served_month FROM served),
long AS (
  SELECT served_month, feature, value, 1 AS t, 0 AS s
  FROM (UNPIVOT train ON {_FEATURES_SQL} INTO NAME feature VALUE value), months
  UNION ALL
  SELECT served_month, feature, value, 0, 1
  FROM (UNPIVOT (SELECT served_month, {_FEATURES_SQL} FROM served) ON {_FEATURES_SQL} INTO NAME feature VALUE value)
),
running AS (
  SELECT *, sum(t) OVER upto / sum(t) OVER whole AS trained, sum(s) OVER upto / sum(s) OVER whole AS asked
  FROM long
  WINDOW upto AS (PARTITION BY served_month, feature ORDER BY value), whole AS (PARTITION BY served_month, feature)
)
SELECT served_month, feature, CAST(sum(t) AS BIGINT) AS train_rows, CAST(sum(s) AS BIGINT) AS served_rows,
       avg(value) FILTER (WHERE t = 1) AS train_mean, avg(value) FILTER (WHERE s = 1) AS served_mean,
       max(abs(trained - asked)) AS distance
FROM running GROUP BY served_month, feature
"""
