"""Where jobs put the tables, models and checkpoints they write.

Jobs write under a shared folder that the cluster names in ``spark.checkpoint.dir`` (the
same folder ``DataFrame.checkpoint`` uses).  When that is unset the session's warehouse
folder is used.  Every run takes a fresh, uniquely named sub-folder, so reruns and
concurrent runs never overwrite each other's outputs unless a caller passes the same path
on purpose.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`work_root`."""
    return f"{work_root(spark)}/farebox-runs/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Only a session without such a folder gets one, under :func:`work_root`.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{work_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to a new folder and read back; the folder is removed afterwards."""
    spark = df.sparkSession
    folder = run_folder(spark, "staging")
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
