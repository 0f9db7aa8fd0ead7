"""Streams resume after a stop without losing or repeating rows."""

from __future__ import annotations

from farebox.operators import cleaning, reports
from farebox.operators.cleaning import SCHEDULED
from farebox.plans import catalog, jobs
from farebox.sources import prediction_log
from farebox.streaming import jobs as streaming
from farebox.workspace import run_folder, table_path


def _split_into_files(spark, source: str, folder: str, parts: int) -> list[str]:
    """Writes the source table as ``parts`` separate Parquet folders' worth of files."""
    df = spark.read.parquet(source)
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        path = f"{folder}/part{i}"
        piece.write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths: list[str], landing: str, start: int, upto: int) -> None:
    """Lands pieces ``start`` to ``upto`` - 1 in the landing folder as new files."""
    for i in range(start, upto):
        spark.read.parquet(paths[i]).coalesce(1).write.parquet(f"{landing}/batch{i}")


def test_silver_stream_resumes_without_duplicates(spark, odd):
    out = run_folder(spark, "test_stream_silver")
    pieces = _split_into_files(spark, table_path(odd, "taxi_trips"), f"{out}/pieces", 3)
    landing = f"{out}/landing"
    for start, upto in ((0, 1), (1, 3)):  # stop after the first piece, restart after the rest
        _stage(spark, pieces, landing, start, upto)
        q = streaming.stream_silver(spark, f"{landing}/*", f"{out}/silver", f"{out}/cp")
        streaming.wait_all(q)
    got = spark.read.parquet(f"{out}/silver")
    expected = cleaning.to_silver(spark.read.parquet(table_path(odd, "taxi_trips")), SCHEDULED)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_running_report_resumes_without_double_counting(spark, odd):
    out = run_folder(spark, "test_stream_report")
    pieces = _split_into_files(spark, table_path(odd, "taxi_trips"), f"{out}/pieces", 2)
    landing = f"{out}/landing"
    for start, upto in ((0, 1), (1, 2), (2, 2)):  # the last run has nothing new
        _stage(spark, pieces, landing, start, upto)
        q = streaming.stream_report(spark, f"{landing}/*", f"{out}/report", f"{out}/cp", "payment")
        streaming.wait_all(q)
    got = sorted(map(tuple, spark.read.parquet(f"{out}/report").collect()), key=repr)
    strict = cleaning.to_silver(spark.read.parquet(table_path(odd, "taxi_trips")), cleaning.STRICT)
    expected = sorted(map(tuple, reports.payment_analysis(strict).collect()), key=repr)
    assert got == expected


def test_stream_log_appends_each_request_once(spark, sf):
    _, model_path = catalog.trained_forest(spark, sf, "test_stream_log")
    model = jobs.load_model(model_path)
    out = run_folder(spark, "test_stream_log")
    pieces = _split_into_files(spark, table_path(sf, "trip_requests"), f"{out}/pieces", 2)
    landing = f"{out}/landing"
    base = [table_path(sf, "prediction_history")]
    for start, upto in ((0, 1), (1, 2)):
        _stage(spark, pieces, landing, start, upto)
        q = streaming.stream_log(spark, model, f"{landing}/*", base, f"{out}/log", "rf-test", f"{out}/cp")
        streaming.wait_all(q)
    streamed = prediction_log.read_history(spark, [], f"{out}/log")
    ids = [r.request_id for r in streamed.select("request_id").collect()]
    assert len(ids) == len(set(ids))
    batch = jobs.log_new_predictions(spark, table_path(sf, "trip_requests"), model_path, base,
                                     f"{out}/batch_log", "rf-test")
    assert set(ids) == {r.request_id for r in batch.select("request_id").collect()}

    # A second stream with a checkpoint of its own adds to the log and replaces nothing.
    q = streaming.stream_log(spark, model, f"{landing}/*", [], f"{out}/log", "rf-test", f"{out}/other_cp")
    streaming.wait_all(q)
    both = [r.request_id for r in prediction_log.read_history(spark, [], f"{out}/log").select("request_id").collect()]
    assert set(ids) < set(both) and len(both) == len(set(both))


def test_streamed_scores_match_batch_scores_across_a_restart(spark, sf):
    _, model_path = catalog.trained_forest(spark, sf, "test_stream_score")
    model = jobs.load_model(model_path)
    out = run_folder(spark, "test_stream_score")
    pieces = _split_into_files(spark, table_path(sf, "trip_requests"), f"{out}/pieces", 2)
    for start, upto in ((0, 1), (1, 2)):
        _stage(spark, pieces, f"{out}/landing", start, upto)
        streaming.wait_all(streaming.stream_score(
            spark, model, f"{out}/landing/*", f"{out}/scored", f"{out}/quarantine", f"{out}/cp"))
    batch = jobs.score_request_table(
        spark, table_path(sf, "trip_requests"), model_path, f"{out}/batch_scored", f"{out}/batch_quarantine")
    for streamed, expected in ((f"{out}/scored", batch), (f"{out}/quarantine", spark.read.parquet(f"{out}/batch_quarantine"))):
        got = spark.read.parquet(streamed).select(*expected.columns)
        assert got.count() == expected.count() > 0
        assert got.exceptAll(expected).count() == 0


def test_stream_source_for_file_and_folder_tables(spark, odd):
    folder, pattern = streaming.stream_source(spark, table_path(odd, "taxi_trips"))
    assert (folder, pattern) == (odd, "taxi_trips.parquet")
    out = run_folder(spark, "test_stream_source")
    spark.read.parquet(table_path(odd, "taxi_trips")).repartition(3).write.parquet(f"{out}/taxi_trips.parquet")
    folder, pattern = streaming.stream_source(spark, f"{out}/taxi_trips.parquet")
    assert (folder, pattern) == (f"{out}/taxi_trips.parquet", "*.parquet")
    got = catalog.stream_silver_scheduled(spark, out).count()
    assert got == cleaning.to_silver(spark.read.parquet(table_path(odd, "taxi_trips")), SCHEDULED).count()
