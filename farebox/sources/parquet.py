"""Reading and writing Parquet trip tables.

Reads always use the schema stored in the files.  Writes replace the target folder, and only
after the new rows are computed: a job that fails while computing them leaves the old table as
it was.  By default a write is parallel (one file per task); ``files=n`` repartitions to exactly
``n`` writer tasks first, which keeps the upstream stages parallel (unlike ``coalesce``) and is
meant for small outputs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farebox.workspace import staged


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder with its stored schema."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, files: int | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing what was there.

    ``files``: number of data files (1 for a single-file table); ``None`` writes one file
    per task.  ``partition_by``: Hive-style partition columns.

    A new table is written directly.  Where one exists, Spark would delete it before computing
    the new rows, so those are first written to a staging folder, which is removed at the end.
    """

    def laid_out(rows: DataFrame) -> DataFrameWriter:
        return (rows if files is None else rows.repartition(files)).write

    partitions = list(partition_by) or None
    try:
        laid_out(df).mode("errorifexists").parquet(path, partitionBy=partitions)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        with staged(df) as rows:
            laid_out(rows).mode("overwrite").parquet(path, partitionBy=partitions)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Overwrites only the partitions of ``path`` that ``df`` has rows for.

    Uses dynamic partition overwrite, so partitions absent from ``df`` are kept and a
    rerun with the same ``df`` leaves the same rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
