"""The named queries, each a function of a Spark session and a folder of tables.

A folder of tables holds one Parquet table per name: ``taxi_trips`` (current raw drop),
``legacy_trips`` (older-layout drop), ``trip_requests`` (raw prediction requests) and
``prediction_history`` (the served-predictions log).  Queries that write tables, models or
checkpoints do so in a fresh run folder under the session's shared work folder (see
:mod:`farebox.workspace`) and return what they wrote, read back, so the result can be
evaluated any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import trips as tf
from farebox.operators import cleaning, modeling, profiling, reports, sampling, statistics, validation
from farebox.operators.cleaning import EXPLORATORY, PROFILING, SCHEDULED, STRICT
from farebox.operators.statistics import QUARTILES
from farebox.plans import jobs, notebooks
from farebox.sources import prediction_log
from farebox.sources.layouts import LEGACY_LAYOUT, TRIP_LAYOUT, conform_trips, schema_report
from farebox.sources.parquet import read_table
from farebox.streaming import jobs as streaming
from farebox.workspace import run_folder, table_path


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current raw trip drop."""
    return read_table(spark, table_path(tables_dir, "taxi_trips"))


def strict_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict silver of the current drop, computed without writing."""
    return cleaning.to_silver(trips(spark, tables_dir), STRICT)


# Cleaning


def silver_scheduled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cleaning job: duration and distance rules, overwrite the silver folder."""
    out = run_folder(spark, "silver_scheduled")
    return jobs.silver_job(spark, table_path(tables_dir, "taxi_trips"), f"{out}/silver", SCHEDULED)


def silver_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook cleaning recipe, written as one Parquet file."""
    out = run_folder(spark, "silver_strict")
    return jobs.silver_job(spark, table_path(tables_dir, "taxi_trips"), f"{out}/silver", STRICT, files=1)


def silver_exploratory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration cleaning recipe; nothing is written."""
    return cleaning.to_silver(trips(spark, tables_dir), EXPLORATORY)


# Reports


def avg_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log trip duration per pickup hour over strict silver, ascending by hour."""
    return reports.avg_duration_by_hour(strict_silver(spark, tables_dir))


def avg_duration_by_hour_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip minutes per pickup hour over strict silver, ascending by hour."""
    return reports.avg_duration_by_hour(strict_silver(spark, tables_dir), unit="minutes")


def payment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean log duration per payment type over strict silver."""
    return reports.payment_analysis(strict_silver(spark, tables_dir))


def payment_analysis_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean minutes per payment type over strict silver."""
    return reports.payment_analysis(strict_silver(spark, tables_dir), unit="minutes")


# Profiling of the raw drop


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw drop."""
    return profiling.row_count(trips(spark, tables_dir))


def distinct_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and distinct whole rows of the raw drop."""
    return profiling.distinct_row_count(trips(spark, tables_dir))


def approx_distinct_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows and a HyperLogLog estimate of distinct whole rows."""
    return profiling.approx_distinct_row_count(trips(spark, tables_dir))


def duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row that occurs more than once, with its copies."""
    return profiling.duplicate_rows(trips(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every raw column."""
    return profiling.null_counts(trips(spark, tables_dir))


def null_counts_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of passenger count and the strict required columns, before and after
    the completeness drop."""
    cols = ("passenger_count",) + tf.REQUIRED_COLUMNS
    stages = {"raw": F.lit(True), "strict_complete": tf.complete()}
    return profiling.null_counts_by_stage(trips(spark, tables_dir), stages, cols)


def describe_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric raw column."""
    return profiling.describe(trips(spark, tables_dir))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored column names and types of the raw drop."""
    return profiling.schema_profile(spark, trips(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty raw rows, in no defined order."""
    return profiling.preview(trips(spark, tables_dir), 20)


def dropna_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with no null and no NaN in any column."""
    return profiling.drop_any_missing(trips(spark, tables_dir))


def recipe_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each rule of each recipe."""
    return cleaning.funnel(trips(spark, tables_dir))


def strict_with_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict silver plus a quarantine of rejected raw rows with their first failed rule."""
    out = run_folder(spark, "strict_with_rejects")
    return jobs.strict_with_quarantine(spark, table_path(tables_dir, "taxi_trips"),
                                       f"{out}/silver", f"{out}/quarantine")


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About ten percent of raw rows, without replacement, seeded."""
    return sampling.sample_rows(trips(spark, tables_dir), 0.1, seed=42)


# Distribution statistics


def profiling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows after the strict rules except the rate-code rule, with calendar parts."""
    return cleaning.to_silver(trips(spark, tables_dir), PROFILING)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of sixteen trip columns."""
    return statistics.correlations(profiling_rows(spark, tables_dir), statistics.CORRELATION_COLUMNS)


def sampled_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation matrix over a seeded 10% sample, as the exploration heatmap uses."""
    rows = sampling.sample_rows(profiling_rows(spark, tables_dir), 0.1, seed=42)
    return statistics.correlations(rows, statistics.CORRELATION_COLUMNS)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot numbers of log duration per level of six trip categories."""
    return statistics.box_stats(profiling_rows(spark, tables_dir), statistics.BOX_CATEGORIES,
                                "trip_duration")


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers with approximate quartiles (bounded memory per group)."""
    return statistics.box_stats(profiling_rows(spark, tables_dir), statistics.BOX_CATEGORIES,
                                "trip_duration", rel_error=0.001)


def sampled_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot numbers over a seeded 10% sample, as the exploration plots use."""
    rows = sampling.sample_rows(profiling_rows(spark, tables_dir), 0.1, seed=42)
    return statistics.box_stats(rows, statistics.BOX_CATEGORIES, "trip_duration")


def exact_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of trip minutes over exploratory silver."""
    return statistics.quantiles(silver_exploratory(spark, tables_dir), "duration_minutes",
                                QUARTILES, ("q1", "median", "q3"), rel_error=0.0)


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and third quartile of trip minutes with a bounded rank error."""
    return statistics.quantiles(silver_exploratory(spark, tables_dir), "duration_minutes",
                                rel_error=0.001)


def filter_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory silver without duration outliers by the 1.5 IQR rule."""
    return statistics.trim_outliers(silver_exploratory(spark, tables_dir), "duration_minutes",
                                    rel_error=0.001)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict silver with the target renamed label and a seeded 80/20 split column."""
    return sampling.train_test_split(strict_silver(spark, tables_dir), "trip_duration", 0.2, seed=42)


NULL_COUNTS_SUBSET_SQL = (
    "SELECT 'raw' AS stage, "
    + ", ".join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}"
                for c in ("passenger_count",) + tf.REQUIRED_COLUMNS)
    + " FROM taxi_trips UNION ALL SELECT 'strict_complete' AS stage, "
    + ", ".join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}"
                for c in ("passenger_count",) + tf.REQUIRED_COLUMNS)
    + f" FROM taxi_trips WHERE {cleaning.RULES_SQL['complete']}"
)


# Bronze ingestion and drop merging


def bronze_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw drop landed unchanged as a single-file bronze table."""
    out = run_folder(spark, "bronze_copy")
    return jobs.bronze_copy(spark, table_path(tables_dir, "taxi_trips"), f"{out}/bronze", files=1)


def bronze_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each column of the older drop against the current bronze layout."""
    found = read_table(spark, table_path(tables_dir, "legacy_trips")).schema
    return spark.createDataFrame(schema_report(found, TRIP_LAYOUT), SCHEMA_REPORT_SCHEMA)


def bronze_unify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both drops mapped to the current layout and written as one bronze table."""
    out = run_folder(spark, "bronze_unify")
    return jobs.bronze_unify(spark, table_path(tables_dir, "taxi_trips"),
                             table_path(tables_dir, "legacy_trips"), f"{out}/bronze")


def silver_strict_all_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict silver of the full trip history (older drop mapped, both combined)."""
    out = run_folder(spark, "silver_strict_all_drops")
    return jobs.silver_all_drops(spark, table_path(tables_dir, "taxi_trips"),
                                 table_path(tables_dir, "legacy_trips"), f"{out}/silver")


def silver_month_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled silver of the older drop, then the months of the new drop replaced."""
    out = run_folder(spark, "silver_month_merge")
    silver = f"{out}/silver"
    legacy = conform_trips(read_table(spark, table_path(tables_dir, "legacy_trips")),
                           LEGACY_LAYOUT, "legacy drop")
    jobs.write_month_partitioned(legacy, silver, SCHEDULED)
    return jobs.merge_months(spark, trips(spark, tables_dir), silver, SCHEDULED)


SCHEMA_REPORT_SCHEMA = "column_name STRING, expected_type STRING, found_type STRING, status STRING"

BRONZE_SCHEMA_CHECK_SQL = f"""
WITH expected AS (
  SELECT column_name AS name, {profiling.SPARK_TYPE_SQL} AS t
  FROM information_schema.columns WHERE table_name = 'taxi_trips'
), found AS (
  SELECT column_name AS name, {profiling.SPARK_TYPE_SQL} AS t
  FROM information_schema.columns WHERE table_name = 'legacy_trips'
)
SELECT coalesce(e.name, f.name) AS column_name, e.t AS expected_type, f.t AS found_type,
       CASE WHEN e.name IS NULL THEN 'unexpected' WHEN f.name IS NULL THEN 'missing'
            WHEN e.name = f.name AND e.t = f.t THEN 'ok' WHEN e.name = f.name THEN 'type_differs'
            ELSE 'case_differs' END AS status
FROM expected e FULL OUTER JOIN found f ON lower(e.name) = lower(f.name)
"""


def _whole_sql(c: str) -> str:
    return f"CASE WHEN isfinite({c}) AND {c} = floor({c}) THEN TRY_CAST({c} AS BIGINT) END"


LEGACY_AS_CURRENT_SQL = (
    "SELECT CAST(VendorID AS INTEGER) AS VendorID,"
    " tpep_pickup_datetime AT TIME ZONE 'UTC' AS tpep_pickup_datetime,"
    " tpep_dropoff_datetime AT TIME ZONE 'UTC' AS tpep_dropoff_datetime,"
    f" {_whole_sql('passenger_count')} AS passenger_count, trip_distance,"
    f" {_whole_sql('RatecodeID')} AS RatecodeID, store_and_fwd_flag,"
    " CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,"
    " payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,"
    " total_amount, congestion_surcharge, airport_fee AS Airport_fee,"
    " CAST(NULL AS DOUBLE) AS cbd_congestion_fee FROM legacy_trips"
)

BRONZE_COPY_SQL = "SELECT * FROM taxi_trips"

BRONZE_UNIFY_SQL = f"SELECT * FROM taxi_trips UNION ALL {LEGACY_AS_CURRENT_SQL}"

SILVER_STRICT_ALL_DROPS_SQL = cleaning.silver_sql(STRICT, source=f"({BRONZE_UNIFY_SQL})")

SILVER_MONTH_MERGE_SQL = f"""
WITH new_silver AS ({cleaning.silver_sql(SCHEDULED, source="taxi_trips")}),
old_silver AS ({cleaning.silver_sql(SCHEDULED, source=f"({LEGACY_AS_CURRENT_SQL})")})
SELECT * FROM new_silver
UNION ALL
SELECT * FROM old_silver
WHERE strftime(tpep_pickup_datetime, '%Y-%m') NOT IN
      (SELECT DISTINCT strftime(tpep_pickup_datetime, '%Y-%m') FROM new_silver)
"""


# Models


def labelled_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict silver with the log duration as ``label``."""
    return sampling.rename_label(strict_silver(spark, tables_dir), "trip_duration")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six model features of strict silver as one ordered array per scorable trip."""
    return modeling.assembled(labelled_strict(spark, tables_dir))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six assembled features standardised with mean and sample standard deviation."""
    return modeling.scaled(labelled_strict(spark, tables_dir))


def _linear_on_strict(spark: SparkSession, tables_dir: str):
    data = labelled_strict(spark, tables_dir)
    return data, modeling.fit(data, modeling.FEATURES, modeling.linear_regressor())


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and standardised coefficients of the least-squares model on strict silver."""
    _, model = _linear_on_strict(spark, tables_dir)
    return spark.createDataFrame(modeling.coefficients(model), "term STRING, coefficient DOUBLE")


SCORED_COLUMNS = list(modeling.FEATURES) + ["label", "prediction"]


def batch_score_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scorable strict silver trip scored by the linear model fitted on them."""
    data, model = _linear_on_strict(spark, tables_dir)
    return model.transform(data).select(*SCORED_COLUMNS)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R² of the linear model's predictions on strict silver."""
    return modeling.metrics(batch_score_linear(spark, tables_dir))


def _comparison(data: DataFrame, target: str, features: tuple[str, ...]) -> DataFrame:
    split = modeling.split_for_training(data, target, 0.8, modeling.SEED, features)
    regressors = {"linear": modeling.linear_regressor(), "random_forest": modeling.forest_regressor()}
    try:
        return modeling.compare(split, features, regressors)[0]
    finally:
        split.release()


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model against forest on one shared 80/20 split of strict silver."""
    return _comparison(strict_silver(spark, tables_dir), "trip_duration", modeling.FEATURES)


def compare_models_exploratory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight features and raw minutes as label, linear model against forest."""
    data = silver_exploratory(spark, tables_dir)
    return _comparison(data, "duration_minutes", modeling.EXPLORATORY_FEATURES)


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled silver written, then the forest trained on it, saved and evaluated."""
    out = run_folder(spark, "train_forest")
    silver = jobs.silver_job(spark, table_path(tables_dir, "taxi_trips"), f"{out}/silver", SCHEDULED)
    return jobs.train_forest(silver, f"{out}/model")


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled silver rebuilt, then the forest retrained on it."""
    out = run_folder(spark, "daily_refresh")
    return jobs.refresh(spark, table_path(tables_dir, "taxi_trips"), f"{out}/silver", f"{out}/model")


def trained_forest(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    """Trains the daily forest on scheduled silver, without writing it; returns silver and the model's path."""
    silver = cleaning.to_silver(trips(spark, tables_dir), SCHEDULED)
    model_path = f"{run_folder(spark, job)}/model"
    jobs.train_forest(silver, model_path)
    return silver, model_path


def batch_score_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scheduled silver trips scored by the trained forest, beside their true duration."""
    silver, model_path = trained_forest(spark, tables_dir, "batch_score_forest")
    return jobs.load_model(model_path).transform(sampling.rename_label(silver, "trip_duration")).select(*SCORED_COLUMNS)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of strict silver scored, and rows whose prediction changed after save and load."""
    out = run_folder(spark, "model_roundtrip")
    data = labelled_strict(spark, tables_dir)
    split = modeling.split_for_training(strict_silver(spark, tables_dir), "trip_duration",
                                        features=modeling.FEATURES)
    try:
        model = modeling.fit(split.train, modeling.FEATURES, modeling.forest_regressor())
    finally:
        split.release()
    jobs.save_model(model, f"{out}/model")
    loaded = jobs.load_model(f"{out}/model")
    in_memory = model.transform(data).withColumnRenamed("prediction", "prediction_in_memory")
    both = loaded.transform(in_memory.drop("features_unscaled", "features"))
    return both.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(F.col("prediction") != F.col("prediction_in_memory")).alias("rows_different"),
    )


_SCORABLE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in modeling.FEATURES)

ASSEMBLE_FEATURES_SQL = (
    f"SELECT [{', '.join(modeling.FEATURES)}] AS features_unscaled, trip_duration AS label"
    f" FROM ({cleaning.STRICT_SILVER_SQL}) WHERE {_SCORABLE_SQL}"
)

SCALE_FEATURES_SQL = (
    "SELECT [" + ", ".join(
        f"CASE WHEN stddev_samp({c}) OVER () = 0 THEN 0.0"
        f" ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END" for c in modeling.FEATURES
    ) + f"] AS features, trip_duration AS label FROM ({cleaning.STRICT_SILVER_SQL}) WHERE {_SCORABLE_SQL}"
)


# Prediction requests and the prediction log


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw prediction requests."""
    return read_table(spark, table_path(tables_dir, "trip_requests"))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its ten typed fields, valid flag and reasons."""
    return validation.validate_requests(requests(spark, tables_dir))


def request_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests counted by field and problem."""
    return validation.error_summary(requests(spark, tables_dir))


def request_summary_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, rejections and repeated calls per calling account."""
    return validation.account_summary(requests(spark, tables_dir))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued requests validated and scored by the trained forest, loaded once.

    Rejected requests go with their reasons to a quarantine table beside the scores.
    """
    _, model_path = trained_forest(spark, tables_dir, "score_requests")
    out = run_folder(spark, "score_requests")
    return jobs.score_request_table(spark, table_path(tables_dir, "trip_requests"), model_path,
                                    f"{out}/scored", f"{out}/quarantine")


def log_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly scored requests appended once each to the prediction log."""
    _, model_path = trained_forest(spark, tables_dir, "log_predictions")
    out = run_folder(spark, "log_predictions")
    return jobs.log_new_predictions(
        spark, table_path(tables_dir, "trip_requests"), model_path,
        [table_path(tables_dir, "prediction_history")], f"{out}/log", jobs.model_id_for_today(),
    )


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served-predictions log."""
    return read_table(spark, table_path(tables_dir, "prediction_history"))


def prediction_history_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request with its latest scoring, written over the compacted table."""
    out = run_folder(spark, "prediction_history_compact")
    return jobs.compact_history(spark, [table_path(tables_dir, "prediction_history")], f"{out}/compacted")


def prediction_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged predictions per day and model with their mean, min and max log duration."""
    return prediction_log.daily_summary(history(spark, tables_dir))


def scoring_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long requests waited for their logged prediction, and how many still have none, per day."""
    requests = spark.read.parquet(table_path(tables_dir, "trip_requests"))
    return prediction_log.backlog_by_day(requests, history(spark, tables_dir))


# When several rows share a request's latest scored_at and differ, any one may be kept, so
# this statement is exact only for logs whose latest scorings are exact copies.
PREDICTION_HISTORY_COMPACT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC) AS rn
  FROM prediction_history
) WHERE rn = 1
"""

PREDICTION_DAILY_SUMMARY_SQL = """
SELECT CAST(scored_at AS DATE) AS scored_date, model_id, CAST(count(*) AS BIGINT) AS predictions,
       avg(duration_log) AS avg_duration_log, min(duration_log) AS min_duration_log,
       max(duration_log) AS max_duration_log
FROM (SELECT DISTINCT * FROM prediction_history)
GROUP BY CAST(scored_at AS DATE), model_id
"""


# Streams over the folder of tables; each runs until it has caught up.

def _source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    return streaming.stream_source(spark, table_path(tables_dir, name))


def stream_silver_scheduled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips read as a stream, cleaned with the scheduled rules, appended to silver."""
    out = run_folder(spark, "stream_silver_scheduled")
    folder, pattern = _source(spark, tables_dir, "taxi_trips")
    q = streaming.stream_silver(spark, folder, f"{out}/silver", f"{out}/checkpoint", pattern)
    streaming.wait_all(q)
    return read_table(spark, f"{out}/silver")


def _stream_report(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    out = run_folder(spark, f"stream_{report}_report")
    folder, pattern = _source(spark, tables_dir, "taxi_trips")
    q = streaming.stream_report(spark, folder, f"{out}/report", f"{out}/checkpoint", report, pattern)
    streaming.wait_all(q)
    return read_table(spark, f"{out}/report")


def stream_avg_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report kept up to date over trips read as a stream."""
    return _stream_report(spark, tables_dir, "hourly").orderBy("hour")


def stream_payment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment report kept up to date over trips read as a stream."""
    return _stream_report(spark, tables_dir, "payment")


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests read as a stream, validated and scored by the forest loaded once."""
    _, model_path = trained_forest(spark, tables_dir, "stream_score_requests")
    out = run_folder(spark, "stream_score_requests")
    folder, pattern = _source(spark, tables_dir, "trip_requests")
    qs = streaming.stream_score(spark, jobs.load_model(model_path), folder, f"{out}/scored",
                                f"{out}/quarantine", f"{out}/checkpoint", pattern)
    streaming.wait_all(qs)
    return read_table(spark, f"{out}/scored")


def stream_request_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests by field and problem, kept up to date over the request stream."""
    out = run_folder(spark, "stream_request_error_summary")
    folder, pattern = _source(spark, tables_dir, "trip_requests")
    q = streaming.stream_error_summary(spark, folder, f"{out}/summary", f"{out}/checkpoint", pattern)
    streaming.wait_all(q)
    return read_table(spark, f"{out}/summary")


def stream_log_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests read as a stream, scored and appended once each to the prediction log."""
    _, model_path = trained_forest(spark, tables_dir, "stream_log_predictions")
    out = run_folder(spark, "stream_log_predictions")
    log = f"{out}/log"
    folder, pattern = _source(spark, tables_dir, "trip_requests")
    q = streaming.stream_log(spark, jobs.load_model(model_path), folder,
                             [table_path(tables_dir, "prediction_history")], log,
                             jobs.model_id_for_today(), f"{out}/checkpoint", pattern)
    streaming.wait_all(q)
    return prediction_log.read_history(spark, [], log)


# Exploration runs


def eda_strict_notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict exploration run; returns its summary of reported numbers."""
    out = run_folder(spark, "eda_strict_notebook")
    return notebooks.strict_run(spark, table_path(tables_dir, "taxi_trips"), out)


def eda_exploratory_notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loose exploration run with the minutes label; returns its summary."""
    out = run_folder(spark, "eda_exploratory_notebook")
    return notebooks.exploratory_run(spark, table_path(tables_dir, "taxi_trips"), out)
