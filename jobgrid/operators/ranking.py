"""Top-k helpers that never route a whole table through one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by `order` with a 1-based rank.

    `orderBy().limit()` plans as TakeOrderedAndProject (a per-partition top-k then a merge of
    k rows per partition); the rank window then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: list, k: int,
                    rank: str = "rank") -> DataFrame:
    """The first k rows of every group, ranked 1..k.

    The filter on row_number lets Spark insert a WindowGroupLimit below the shuffle, so each
    partition keeps only k rows per group before exchanging.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank) <= k)
