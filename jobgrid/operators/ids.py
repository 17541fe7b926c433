"""Deterministic unique row ids for appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def next_id(existing: DataFrame, column: str, name: str = "_base") -> DataFrame:
    """One-row frame holding max(existing id) + 1 (1 for an empty table)."""
    return existing.agg((F.coalesce(F.max(column), F.lit(0)) + 1).cast("bigint").alias(name))


def unique_ids(df: DataFrame, order: list[str], base: DataFrame, name: str,
               partitions: int | None = None) -> DataFrame:
    """Attach ids above every existing id, the same on every re-run over the same input.

    Rows are hash-partitioned on the first ordering column into a fixed number of partitions and
    sorted within each, so `monotonically_increasing_id` (partition index in the high bits, row
    index in the low bits) is a pure function of the input and the partition count. No global
    sort or single-partition step is involved; ids are unique but not dense.
    """
    if not partitions:
        # The session's shuffle width: sized by whoever sized the cluster.
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartition(partitions, order[0]).sortWithinPartitions(*order)
    with_local = placed.withColumn("_local_id", F.monotonically_increasing_id())
    out = with_local.crossJoin(F.broadcast(base))
    return out.withColumn(name, (F.col("_base") + F.col("_local_id")).cast("bigint")).drop(
        "_local_id", "_base")
