"""Per-key selection and per-group top-k.

Both use a ranking window filtered to a small rank, which Spark plans as a
partial WindowGroupLimit before the shuffle and a final one after it: each map
task forwards only its best rows per key, so a hot key never reaches the
reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")


def top_dense_per_group(df: DataFrame, groups: Sequence[str], measure: str, k: int = 3) -> DataFrame:
    """Rows whose measure is among the k highest distinct values of their group.

    Ties share a rank and all are kept, so a group can return more than k rows.
    """
    window = Window.partitionBy(*groups).orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.dense_rank().over(window)).where(F.col("_rank") <= k).drop("_rank")


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first n rows of each group by a total order, with their 1-based rank."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)
