"""Random sampling and the train/test split.

Both are per-row Bernoulli draws inside the scan stage: no shuffle, no sort, and every row
is decided independently, so repeated rows are drawn separately.

* Without a key, draws come from a seeded generator; a given seed gives the same rows for
  the same input layout (the same files and partitioning).
* With ``key``, a row's draw is a hash of the seed and its key columns, so the same rows
  are chosen whatever the partitioning, and rows with equal keys land on the same side.
  Use a key that identifies a record (for example a request id) to keep splits stable
  across reruns, cluster sizes and appends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Resolution of the keyed draw: the hash is reduced to one of this many buckets.
KEYED_BUCKETS = 1_000_000


def keyed_uniform(key: list[str], seed: int) -> Column:
    """A value in [0, 1) fixed by the seed and the key columns of a row."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return F.pmod(h, F.lit(KEYED_BUCKETS)) / F.lit(float(KEYED_BUCKETS))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42,
                key: list[str] | None = None) -> DataFrame:
    """Keeps each row independently with probability ``fraction``, unchanged."""
    if key:
        return df.where(keyed_uniform(key, seed) < fraction)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def rename_label(df: DataFrame, target: str, label: str = "label") -> DataFrame:
    """Renames the target column to ``label``; fails when the target is absent."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is not in {df.columns}")
    return df.withColumnRenamed(target, label)


def with_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42,
               column: str = "split", key: list[str] | None = None) -> DataFrame:
    """Adds ``split`` = 'train' with probability ``train_fraction``, else 'test'.

    One pass: every row is kept exactly once, so train and test are disjoint and complete.
    """
    draw = keyed_uniform(key, seed) if key else F.rand(seed)
    return df.withColumn(column, F.when(draw < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def train_test_split(df: DataFrame, target: str, test_size: float = 0.2, seed: int = 42,
                     key: list[str] | None = None) -> DataFrame:
    """The target renamed ``label`` and a ``split`` column of about (1 − test_size) train."""
    return with_split(rename_label(df, target), 1.0 - test_size, seed, key=key)
