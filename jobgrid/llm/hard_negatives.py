"""Hard negatives: rows of another label that score just below an anchor's positives.

Rows are kept in shards of bounded size, each an inverted multi-index: vectors are cut in two
halves, a small codebook is learned for each half, and a pair of codewords is a cell. For an anchor
the inner product with any row of a cell is at most the sum of two half scores, each the product
with the codeword plus the anchor's length times the codeword's radius. A heap visits cells by that
sum, highest first, and stops once no cell left can change a result. Results are exact.

The same search runs twice: first for the best rows of the anchor's own label (its positives), then
for the best rows of other labels within a score window below each positive. Anchors are a stated
set that meets all shards in blocks; a block and a shard give a few rows per anchor.

Rows with a null id, label or vector, or with null or non-finite values, take no part. Vectors only
meet vectors of equal length. An anchor never meets rows of its own id; of several anchor rows with
one id the first by label and values counts. A repeated row counts as often as it appears. Scores
are exact for whole-numbered values while they stay below 2^53.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import written


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def codebook(half: np.ndarray, words: int, rounds: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords by k-means, the codeword of each row, and each codeword's radius."""
    centers = half[np.linspace(0, len(half) - 1, words).astype(int)]
    for _ in range(rounds):
        nearest = np.argmin((centers ** 2).sum(axis=1) - 2 * half @ centers.T, axis=1)
        sizes = np.bincount(nearest, minlength=words)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, half)
        centers = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
    nearest = np.argmin((centers ** 2).sum(axis=1) - 2 * half @ centers.T, axis=1)
    radii = np.zeros(words)
    np.maximum.at(radii, nearest, np.sqrt(((half - centers[nearest]) ** 2).sum(axis=1)))
    return centers, nearest, radii


def build_index(ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
    """The inverted multi-index of a shard's rows, which are sorted by cell."""
    words = max(1, min(64, math.isqrt(len(ids) // 32)))
    cut = values.shape[1] // 2
    first, at_first, radii_first = codebook(values[:, :cut], words)
    second, at_second, radii_second = codebook(values[:, cut:], words)
    cell = at_first * words + at_second
    order = np.argsort(cell, kind="stable")
    return {"ids": ids[order], "labels": labels[order], "values": values[order],
            "starts": np.searchsorted(cell[order], np.arange(words * words + 1)),
            "first": first, "second": second, "radii_first": radii_first, "radii_second": radii_second}


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(bound, i, j) for every pair of half bounds, highest sum first."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    a, b = first[rows].tolist(), second[columns].tolist()
    rows, columns = rows.tolist(), columns.tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, rows[i], columns[j]
        # Each pair enters once: from its left neighbour, or from above in the first column.
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def best_in_windows(index: dict[str, np.ndarray], bounds: tuple[np.ndarray, np.ndarray], anchor: np.ndarray,
                    fits: np.ndarray, low: np.ndarray, high: np.ndarray, want: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Per window low <= score <= high the `want` best rows that fit, and how many rows were scored.

    Rows are places in the index; ties go to the smaller id.
    """
    starts, ids, words = index["starts"], index["ids"], len(index["second"])
    found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in low]
    needed = low.copy()  # a row below this score can't change its window
    waiting, size, scored, batch = [], 0, 0, 64

    def take() -> None:
        nonlocal scored
        rows = np.concatenate([np.arange(a, b) for a, b in waiting])
        scored += len(rows)
        rows = rows[fits[rows]]
        scores = index["values"][rows] @ anchor
        for w in range(len(low)):
            mine = (scores >= needed[w]) & (scores <= high[w])
            if mine.any():
                best = np.concatenate([found[w][0], rows[mine]])
                score = np.concatenate([found[w][1], scores[mine]])
                order = np.lexsort((ids[best], -score))[:want]
                found[w] = best[order], score[order]
                if len(order) == want:
                    needed[w] = score[order[-1]]

    slack = 1e-9 * (1 + abs(bounds[0]).max() + abs(bounds[1]).max())  # for rounding in the bounds
    for bound, i, j in cells_by_bound(*bounds):
        if bound + slack < needed.min(initial=math.inf):
            break
        start, stop = starts[i * words + j], starts[i * words + j + 1]
        if start < stop:
            waiting.append((start, stop))
            size += stop - start
            if size >= batch:
                take()
                waiting, size, batch = [], 0, 2 * batch
    if waiting:
        take()
    return found, scored


def _blocks(rows: DataFrame, key: str, block_rows: int, extra: list[str]) -> DataFrame:
    """Rows with a block number per vector length, so that blocks hold about `block_rows` rows."""
    sizes = rows.groupBy("width").agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
    return rows.join(F.broadcast(sizes), "width").select(
        "width", F.pmod(F.xxhash64("vec_id"), "_blocks").alias(key), "vec_id", "label", "values", *extra)


def index_shards(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """(width, shard, data): one packed multi-index per shard of the usable rows."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.array(rows["values"].tolist(), np.float64).reshape(len(rows), -1)
        index = build_index(rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), values)
        return pd.DataFrame({"width": rows["width"][:1], "shard": rows["shard"][:1], "data": [_packed(**index)]})

    return (_blocks(vectors, "shard", shard_rows, []).groupBy("width", "shard")
            .applyInPandas(build, "width int, shard bigint, data binary"))


def _meetings(index: DataFrame, anchors: DataFrame, block_rows: int) -> DataFrame:
    """(data, asked): every shard with every block of anchors of the same vector length.

    Both sides carry the other's number, so the join has as many keys as there are meetings.
    """
    asked = (_blocks(anchors, "block", block_rows, ["windows"]).groupBy("width", "block")
             .agg(F.collect_list(F.struct("vec_id", "label", "values", "windows")).alias("asked")))
    blocks = anchors.groupBy("width").agg(F.ceil(F.count("*") / block_rows).alias("_n"))
    shards = index.groupBy("width").agg((F.max("shard") + 1).alias("_n"))

    def numbers(name: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias(name)

    left = index.join(F.broadcast(blocks), "width").select("width", "shard", "data", numbers("block"))
    right = asked.join(F.broadcast(shards), "width").select("width", "block", "asked", numbers("shard"))
    return left.join(right, ["width", "block", "shard"]).repartition("width", "block", "shard").select("data", "asked")


def search(index: DataFrame, anchors: DataFrame, same_label: bool, want: int, block_rows: int = 4096) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank): the `want` best rows in each of an anchor's score windows.

    `anchors` has vec_id, label, values and windows, an array of structs (low, high) of bounds.
    """
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, asked in zip(batch["data"], batch["asked"]):
                rows = _unpacked(data)
                cut = rows["first"].shape[1]
                matrix = np.array([a["values"] for a in asked], np.float64).reshape(len(asked), -1)
                halves = [part @ rows[name].T + np.linalg.norm(part, axis=1)[:, None] * rows[f"radii_{name}"]
                          for name, part in (("first", matrix[:, :cut]), ("second", matrix[:, cut:]))]
                out = []
                for i, a in enumerate(asked):
                    fits = ((rows["labels"] == a["label"]) == same_label) & (rows["ids"] != a["vec_id"])
                    windows = np.array([(w["low"], w["high"]) for w in a["windows"]], np.float64).reshape(-1, 2)
                    best, _ = best_in_windows(rows, (halves[0][i], halves[1][i]), matrix[i], fits, *windows.T, want)
                    out += [(a["vec_id"], w, int(rows["ids"][r]), int(s)) for w, hits in enumerate(best) for r, s in zip(*hits)]
                yield pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"])

    found = _meetings(index, anchors, block_rows).mapInPandas(
        meet, "anchor_id bigint, window int, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= want)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, shard_rows: int = 8192,
                   block_rows: int = 4096) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables have vec_id, label and `values`, an array<double> of whole numbers. An anchor's
    positives are the `positives` best rows of its label. Its negatives for each are the
    `negatives` best rows of other labels that score from low_percent to high_percent of it.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("values", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
            F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "values", F.size("values").alias("width"))

    index = written(index_shards(usable(vectors), shard_rows), "multi-index")
    asked = (usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "values", "width")).alias("a"))
             .select("vec_id", "a.*"))
    everything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    near = written(search(index, asked.withColumn("windows", everything), True, positives, block_rows), "positives")
    # Whole scores within the window: the bounds are rounded inwards, exactly.
    score = F.col("score")
    low, high = -F.floor(-score * low_percent / F.lit(100)), F.floor(score * high_percent / F.lit(100))
    window = F.struct("rank", F.col("vec_id").alias("positive_id"), "score", low.cast("double").alias("low"),
                      high.cast("double").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(window)).alias("windows"))
    far = search(index, asked.join(windows, "vec_id"), False, negatives, block_rows)
    return far.join(near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                                F.col("score").alias("positive_score")), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame, anchor_every: int = 50) -> DataFrame:
    """Hard negatives among embeddings, in whole 256ths, for rows whose vec_id `anchor_every` divides.

    `embeddings` has vec_id, label and embedding, an array of floats.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = embeddings.filter(finite).select("vec_id", "label", whole.alias("values"))
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % anchor_every == 0))
