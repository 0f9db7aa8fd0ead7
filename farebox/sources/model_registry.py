"""Which saved model is in service.

A registry is a folder with one folder per model that was ever put in service, and a log table of
one row per promotion.  A new model is saved completely before its row is appended, and the row is
what puts it in service.  A reader therefore always finds a whole model, and a run that fails on
the way leaves the earlier one in service.  Earlier models stay, so one can be put back.

Promotions of one registry must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PROMOTION_SCHEMA = "version BIGINT, folder STRING, train_rows BIGINT"


def promotions(spark: SparkSession, registry: str) -> DataFrame:
    """The log of promotions: ``version`` (from 1), the model's ``folder``, ``train_rows`` and ``promoted_at``."""
    try:
        return spark.read.parquet(f"{registry}/promotions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PROMOTION_SCHEMA).withColumn("promoted_at", F.current_timestamp())


def in_service(spark: SparkSession, registry: str) -> Row | None:
    """The latest promotion, or None where no model was put in service yet."""
    return promotions(spark, registry).orderBy(F.desc("version")).first()


def load_serving(spark: SparkSession, registry: str) -> PipelineModel:
    """The model in service, loaded from its folder."""
    latest = in_service(spark, registry)
    if latest is None:
        raise LookupError(f"no model is in service in {registry}")
    return PipelineModel.load(f"{registry}/{latest.folder}")


def put_in_service(spark: SparkSession, model: PipelineModel, registry: str, train_rows: int) -> None:
    """Saves ``model`` in a new folder of the registry, then makes it the one in service."""
    latest = in_service(spark, registry)
    folder = f"model-{uuid.uuid4().hex[:12]}"
    model.save(f"{registry}/{folder}")
    row = spark.createDataFrame([((latest.version if latest else 0) + 1, folder, train_rows)], PROMOTION_SCHEMA)
    row.coalesce(1).withColumn("promoted_at", F.current_timestamp()).write.mode("append").parquet(f"{registry}/promotions")
