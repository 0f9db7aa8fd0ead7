"""Trip-duration models: feature assembly, scaling, linear and forest regressors, metrics.

A model is a three-stage MLlib pipeline: ``VectorAssembler`` (skipping rows with a null
or NaN feature), ``StandardScaler`` (training mean and sample standard deviation; a
constant feature becomes 0) and a regressor on ``features`` / ``label`` / ``prediction``.
Fitting and scoring are distributed MLlib jobs; metrics are one aggregate over the scored
rows, so MAE, RMSE and R² cost a single pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.trips import complete
from farebox.operators.sampling import rename_label, with_split

# The six model features, in vector order.
FEATURES = ("trip_distance", "fare_amount", "total_amount", "tip_amount", "Airport_fee", "tolls_amount")
# The exploration model adds the weekday and the payment type as plain numbers.
EXPLORATORY_FEATURES = FEATURES + ("day_of_week", "payment_type")

FOREST_TREES = 100
FOREST_DEPTH = 5
FOREST_BINS = 32
SEED = 42


def assembler(cols: tuple[str, ...] = FEATURES) -> VectorAssembler:
    """Packs ``cols`` into ``features_unscaled``; rows with a null or NaN value are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol="features_unscaled", handleInvalid="skip")


def scaler() -> StandardScaler:
    """Z-scores with the training mean and sample standard deviation."""
    return StandardScaler(inputCol="features_unscaled", outputCol="features", withMean=True, withStd=True)


def linear_regressor() -> LinearRegression:
    """Least squares with an intercept and no penalty."""
    return LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True)


def forest_regressor(trees: int = FOREST_TREES, seed: int = SEED, depth: int = FOREST_DEPTH) -> RandomForestRegressor:
    """Regression forest: depth 5 unless given, 32 bins, variance impurity, bootstrap, fixed seed.

    Fitting deeper trees keeps the node that each row has reached, so that no pass has to follow
    the rows from the root again; for shallow ones that costs more memory than it saves time.
    """
    return RandomForestRegressor(
        numTrees=trees, maxDepth=depth, maxBins=FOREST_BINS, impurity="variance",
        bootstrap=True, subsamplingRate=1.0, featureSubsetStrategy="auto", seed=seed,
        cacheNodeIds=depth > FOREST_DEPTH,
    )


def model_pipeline(cols: tuple[str, ...], regressor) -> Pipeline:
    """Assembler, scaler and a copy of ``regressor`` wired to the standard columns."""
    model = regressor.copy()
    model.setFeaturesCol("features").setLabelCol("label").setPredictionCol("prediction")
    return Pipeline(stages=[assembler(cols), scaler(), model])


def scorable(cols: tuple[str, ...] = FEATURES) -> Column:
    """True when every feature is present and not NaN (the rows the assembler keeps)."""
    return complete(cols, cols)


def assembled(df: DataFrame, cols: tuple[str, ...] = FEATURES, label: str = "label") -> DataFrame:
    """``features_unscaled`` as an array of doubles, with ``label``, for scorable rows."""
    vec = assembler(cols).transform(df)
    return vec.select(vector_to_array("features_unscaled").alias("features_unscaled"),
                      F.col(label).alias("label"))


def scaled(df: DataFrame, cols: tuple[str, ...] = FEATURES, label: str = "label") -> DataFrame:
    """Standardised ``features`` as an array of doubles, with ``label``, for scorable rows."""
    stages = Pipeline(stages=[assembler(cols), scaler()]).fit(df)
    out = stages.transform(df)
    return out.select(vector_to_array("features").alias("features"), F.col(label).alias("label"))


def fit(train: DataFrame, cols: tuple[str, ...], regressor) -> PipelineModel:
    """Fits the pipeline on ``train`` (which has a ``label`` column)."""
    return model_pipeline(cols, regressor).fit(train)


def coefficients(model: PipelineModel, cols: tuple[str, ...] = FEATURES) -> list[tuple[str, float]]:
    """Intercept and coefficients of a fitted linear pipeline, on the standardised scale."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (c, float(v)) for c, v in zip(cols, lr.coefficients.toArray())
    ]


def metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``mae``, ``rmse`` and ``r2`` = 1 − SSE/SST, from one aggregate.

    r2 is null when the label is constant (SST = 0) and may be negative.
    """
    err = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.when(F.min(label) != F.max(label), F.var_pop(label))))
        .alias("r2"),
    )


#: Tasks, at least, that the passes over the training rows run in.
TRAINING_PARTITIONS = 16
#: Rows, about, that one of them takes at most. A forest of 100 trees keeps over 500 bytes a row.
ROWS_PER_TASK = 250_000


def dealt(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """``rows`` dealt evenly over ``partitions`` tasks, by default as many as their number asks for.

    A forest depends on how its rows are dealt, so neither the input's files nor the cluster
    change the number of tasks.  The default counts the rows first.
    """
    if partitions is None:
        partitions = max(TRAINING_PARTITIONS, math.ceil(rows.count() / ROWS_PER_TASK))
    return rows.repartition(partitions)


@dataclass
class SplitData:
    """A persisted labelled frame with a ``split`` column and its train and test parts."""

    frame: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test")

    def release(self) -> None:
        self.frame.unpersist()


def split_for_training(df: DataFrame, target: str, train_fraction: float = 0.8,
                       seed: int = SEED, features: tuple[str, ...] | None = None,
                       partitions: int | None = None) -> SplitData:
    """Renames the target to ``label``, draws the split once and persists it.

    Persisting keeps train and test fixed while several models are fitted and scored;
    lost blocks are recomputed from the same seeded, deterministic plan.  With
    ``features``, only those columns and the target are kept, so the cache holds what
    training needs and nothing else.  The rows are dealt over ``partitions`` tasks; by default
    their number follows the number of rows (see :func:`dealt`).
    """
    if features is not None:
        df = df.select(*features, target)
    frame = dealt(with_split(rename_label(df, target), train_fraction, seed), partitions)
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    return SplitData(frame)


def split_counts(split: SplitData, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """Scorable train rows, scorable test rows and skipped rows, from one aggregate."""
    ok = scorable(cols)
    return split.frame.agg(
        F.count_if(ok & (F.col("split") == "train")).alias("train_rows"),
        F.count_if(ok & (F.col("split") == "test")).alias("test_rows"),
        F.count_if(~ok).alias("skipped_rows"),
    )


COMPARISON_SCHEMA = "model STRING, test_rows BIGINT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE"


def compare(split: SplitData, cols: tuple[str, ...], regressors: dict) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fits each regressor on the shared training rows; held-out metrics, and the fitted models.

    The metrics are computed at once, so the caller may release ``split`` afterwards.
    """
    models = {name: fit(split.train, cols, regressor) for name, regressor in regressors.items()}
    rows = [(name, *metrics(model.transform(split.test)).first()) for name, model in models.items()]
    return split.frame.sparkSession.createDataFrame(rows, COMPARISON_SCHEMA), models
