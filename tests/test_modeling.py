"""Models against NumPy least squares and fixed numeric fixtures, and forest properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators import modeling, sampling
from farebox.plans import catalog


def test_scaler_fixture(spark):
    df = spark.createDataFrame([(1.0, 5.0, 0.0), (2.0, 5.0, 0.0), (3.0, 5.0, 0.0), (None, 5.0, 0.0),
                                (float("nan"), 5.0, 0.0)], "a DOUBLE, b DOUBLE, label DOUBLE")
    got = sorted(tuple(r.features) for r in modeling.scaled(df, ("a", "b")).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_metrics_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label DOUBLE, prediction DOUBLE")
    r = modeling.metrics(df).first()
    assert r.rows == 3
    assert r.mae == pytest.approx(0.666667, abs=1e-6)
    assert r.rmse == pytest.approx(1.154701, abs=1e-6)
    assert r.r2 == pytest.approx(-1.0)


def test_linear_fit_matches_numpy(spark, sf):
    scored = catalog.batch_score_linear(spark, sf).collect()
    X = np.array([[getattr(r, c) for c in modeling.FEATURES] for r in scored])
    y = np.array([r.label for r in scored])
    A = np.column_stack([np.ones(len(X)), X])
    beta, *_ = np.linalg.lstsq(A, y, rcond=None)
    assert np.allclose(A @ beta, [r.prediction for r in scored], atol=1e-6)
    terms = {r.term: r.coefficient for r in catalog.linear_regression(spark, sf).collect()}
    assert terms["intercept"] == pytest.approx(y.mean(), abs=1e-9)


def test_forest_training_report_laws(spark, sf):
    r = catalog.train_forest(spark, sf).first()
    silver = catalog.silver_scheduled(spark, sf).count()
    assert r.train_rows + r.test_rows + r.skipped_rows == silver
    assert r.num_trees == 100
    assert r.rmse >= r.mae >= 0 and 0 < r.r2 <= 1


def test_forest_predictions_within_label_range(spark, sf):
    scored = catalog.batch_score_forest(spark, sf)
    lo, hi = scored.agg({"label": "min"}).first()[0], scored.agg({"label": "max"}).first()[0]
    p = scored.agg({"prediction": "min"}).first()[0], scored.agg({"prediction": "max"}).first()[0]
    assert lo <= p[0] and p[1] <= hi


def test_model_roundtrip_is_exact(spark, sf):
    r = catalog.model_roundtrip(spark, sf).first()
    assert r.rows_scored > 0 and r.rows_different == 0


@pytest.mark.parametrize("query", [catalog.compare_models, catalog.compare_models_exploratory])
def test_compare_models_laws(spark, sf, query):
    rows = {r.model: r for r in query(spark, sf).collect()}
    assert set(rows) == {"linear", "random_forest"}
    assert rows["linear"].test_rows == rows["random_forest"].test_rows
    for r in rows.values():
        assert r.rmse >= r.mae >= 0 and r.r2 <= 1


def test_split_is_complete_and_disjoint(spark, sf):
    split = catalog.train_test_split(spark, sf)
    assert "trip_duration" not in split.columns
    n = catalog.strict_silver(spark, sf).count()
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.8 * n) <= 4 * (0.16 * n) ** 0.5
    back = split.drop("split").withColumnRenamed("label", "trip_duration")
    strict = catalog.strict_silver(spark, sf).select(*back.columns)
    assert back.exceptAll(strict).count() == 0 and strict.exceptAll(back).count() == 0


def test_regression_metrics_match_numpy(spark, sf):
    scored = catalog.batch_score_linear(spark, sf).toPandas()
    error = scored.label - scored.prediction
    r = catalog.regression_metrics(spark, sf).first()
    assert r.rows == len(scored)
    assert (r.mae, r.rmse) == pytest.approx((error.abs().mean(), (error**2).mean() ** 0.5))
    assert r.r2 == pytest.approx(1 - (error**2).sum() / ((scored.label - scored.label.mean()) ** 2).sum())


def test_constant_and_collinear_features(spark):
    # Made-up rows: b is constant, c is exactly twice a.
    rows = [(float(i), 5.0, 2.0 * i, 1.0 + 0.5 * i + (i % 3) * 0.1) for i in range(40)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, label DOUBLE")
    model = modeling.fit(df, ("a", "b", "c"), modeling.linear_regressor())
    coef = dict(modeling.coefficients(model, ("a", "b", "c")))
    assert coef["b"] == 0.0
    assert coef["intercept"] == pytest.approx(sum(r[3] for r in rows) / len(rows), abs=1e-6)
    scored = model.transform(df).collect()
    X = np.array([[1.0, r.a, r.c] for r in scored])
    y = np.array([r.label for r in scored])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(X @ beta, [r.prediction for r in scored], atol=1e-6)


def test_keyed_split_does_not_depend_on_partitioning(spark, sf):
    requests = spark.read.parquet(f"{sf}/trip_requests.parquet").select("request_id")
    a = sampling.with_split(requests, 0.8, 42, key=["request_id"])
    b = sampling.with_split(requests.repartition(7), 0.8, 42, key=["request_id"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sides = a.groupBy("request_id").agg(F.count_distinct("split").alias("sides"))
    assert sides.where("sides > 1").count() == 0
    n = a.count()
    train = a.where("split = 'train'").count()
    assert abs(train - 0.8 * n) <= 4 * (0.16 * n) ** 0.5
