"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is kept as its mean and standard deviation. From
those alone the squared distance of two vectors is bounded from below, and with their norms the
inner product from above: per segment of n values, n (mean mean' + deviation deviation').

A stated query set meets all candidates in blocks. Per pair of blocks the bounds are computed with
few segments first and more later; candidates whose bound stays below the k-th best exact score
so far are out, and the exact products of the survivors decide. Nothing is approximate. Each
block pair returns at most k rows per query, which one ranking per query merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table

LEVELS = (1, 4, 16)  # segments per vector, coarse to fine


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that products sum to the bound."""
    parts = np.array_split(np.arange(vectors.shape[1]), min(segments, max(1, vectors.shape[1])))
    columns = [f(vectors[:, p], axis=1) * np.sqrt(len(p)) for p in parts if len(p) for f in (np.mean, np.std)]
    return np.stack(columns, axis=1) if columns else np.zeros((len(vectors), 1))


def best_of_block(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple]:
    """(query index, row indices, scores) with each query's k best rows or more, ties included.

    `own` marks the pairs of a query with itself. All values are whole numbers; products are exact
    below 2^53.
    """
    scores = np.full((len(queries), len(rows)), -np.inf)
    stats = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in LEVELS]
    bound = stats[0][0] @ stats[0][1].T
    first = np.argsort(-bound.max(axis=0), kind="stable")[:4 * k + 1]
    scores[:, first] = queries @ rows[first].T
    scores[own] = -np.inf
    known = min(k, len(first)) - 1
    floor = -np.partition(-scores[:, first], known, axis=1)[:, known] if len(first) >= k else np.full(len(queries), -np.inf)
    left = np.setdiff1d(np.arange(len(rows)), first)
    slack = 1e-6 * (1 + np.abs(bound).max(initial=0))  # for rounding in the statistics
    for q, r in stats:
        left = left[((q @ r[left].T) + slack >= floor[:, None]).any(axis=0)]
    scores[:, left] = queries @ rows[left].T
    scores[own] = -np.inf
    for i, row in enumerate(scores):
        at = np.flatnonzero(row > -np.inf)
        if len(at) > k:
            at = at[row[at] >= -np.partition(-row[at], k - 1)[k - 1]]
        yield i, at, row[at]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products over all `vectors`.

    Both tables have vec_id and `values`, an array<double> of whole numbers. A query never matches
    rows of its own vec_id; ties go to the smaller vec_id; vectors only meet vectors of the same
    length. Null vectors and vectors with null or non-finite values take no part. A repeated
    candidate counts as often as it appears; a repeated query is answered once.
    """
    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall("values", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.filter(F.col("vec_id").isNotNull() & fine).select(
            "vec_id", "values", F.size("values").alias("width"))

    def blocks(df: DataFrame, name: str) -> DataFrame:
        n = F.greatest(F.lit(1), F.ceil(F.count("*").over(Window.partitionBy("width", "_slice")) / block_rows))
        # Slices keep the counting spread; each is cut into blocks of about block_rows rows.
        sliced = df.withColumn("_slice", F.spark_partition_id())
        return (sliced.withColumn("_block", F.pmod(F.xxhash64("vec_id"), n))
                .groupBy("width", "_slice", "_block")
                .agg(F.collect_list(F.struct("vec_id", "values")).alias(name)).select("width", name))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, rows in zip(batch["asked"], batch["rows"]):
                ids, ask_ids = (np.array([x["vec_id"] for x in y], np.int64) for y in (rows, asked))
                matrix, ask = (np.array([x["values"] for x in y], np.float64).reshape(len(y), -1) for y in (rows, asked))
                found = best_of_block(ask, matrix, ask_ids[:, None] == ids[None, :], k)
                yield pd.DataFrame([(ask_ids[i], ids[j], int(s)) for i, at, score in found
                                    for s, j in sorted(zip(-score, at), key=lambda x: (x[0], ids[x[1]]))[:k]],
                                   columns=["query_id", "vec_id", "score"]).assign(score=lambda x: -x["score"])

    asked = blocks(usable(queries).dropDuplicates(["vec_id", "values"]), "asked")
    pairs = blocks(usable(vectors), "rows").join(asked, "width").repartition(F.xxhash64("rows", "asked"))
    found = pairs.select("asked", "rows").mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches, in whole 1024ths, of every hundredth embedding among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = read_table(spark, folder, "embeddings").filter(finite).select("vec_id", whole.alias("values"))
    return top_matches(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)
