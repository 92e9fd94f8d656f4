"""Top-k reports over aggregated groups.

``top_k`` keeps exactly k rows (ties at the cut settled by the given order) and
plans as ``TakeOrderedAndProject``: each partition keeps its own k best rows and
only those reach the final merge.

``top_k_with_ties`` keeps every row whose rank is at most k. The k best rows give the
values that still count and their ranks, and the rows with those values are joined back, so
that rows tied at the cut stay spread over their partitions, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def top_k_with_ties(df: DataFrame, k: int, metric: str, rank_col: str | None = None) -> DataFrame:
    """Rows whose ``RANK() OVER (ORDER BY metric DESC NULLS FIRST)`` is at most k.

    Keeps the rank in ``rank_col`` when a name is given.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    name = rank_col or "_rnk"
    best = df.select(metric).orderBy(F.col(metric).desc_nulls_first()).limit(k)
    ranks = (best.withColumn(name, F.rank().over(Window.orderBy(F.col(metric).desc_nulls_first())).cast("bigint"))
             .distinct().withColumnRenamed(metric, "_best"))
    kept = df.join(ranks, F.col(metric).eqNullSafe(F.col("_best"))).drop("_best")
    return kept if rank_col else kept.drop(name)
