"""Text quality by logistic regression over hashed word n-grams.

Tokens are runs of word characters and runs of other visible characters; a token that repeats one
of the two before it becomes a marker of its own, so endless repetition looks alike in every
language.
Each token and each pair of neighbours is hashed to one of 2^bits weights. A document's score is
the sparse dot product of its n-gram frequencies with the weights.

Training follows the regularised leader (FTRL-proximal, one learning rate per weight). It reads at
most `max_rows` labelled documents, chosen by a hash of doc_id and dealt to a fixed number of
learners that run in parallel; their weights are averaged. Scoring covers every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .tables import written

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_PIECE = 1 << 20  # characters tokenised at once
_REPEAT = 1  # the hash that stands for a token just seen


class TokenHashes(dict):
    """Token hashes, remembered for as long as the table stays small."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = value = int.from_bytes(token.encode("utf-8", "replace")[-64:], "little") % 4294967291
        return value


def ngram_slots(text: str, hashes: TokenHashes, bits: int) -> Iterator[np.ndarray]:
    """Weight indices of all tokens and neighbour pairs of a text, piece by piece."""
    last, start = np.zeros(2, np.uint64), 0
    while start < len(text):
        stop = min(len(text), start + _PIECE)
        while stop < len(text) and not text[stop].isspace() and stop < start + 2 * _PIECE:
            stop += 1
        tokens = _TOKEN.findall(text, start, stop)
        start = stop
        if not tokens:
            continue
        words = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
        around = np.concatenate([last, words])
        last = around[-2:]
        again = (words == around[1:-1]) | (words == around[:-2])
        words = np.where(again, np.uint64(_REPEAT), words)
        before = np.concatenate([words[:1], words[:-1]])
        pairs = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (words * np.uint64(0xC2B2AE3D27D4EB4F))
        both = np.concatenate([words * np.uint64(0x9E3779B97F4A7C15), pairs])
        yield (both >> np.uint64(64 - bits)).astype(np.int64)


def features(text: str, hashes: TokenHashes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct weight indices of a text and the share of its n-grams at each."""
    slots = np.concatenate([np.empty(0, np.int64), *ngram_slots(text, hashes, bits)])
    index, counts = np.unique(slots, return_counts=True)
    return index, counts / max(1, len(slots))


def follow_the_leader(rows: list[tuple[str, int]], bits: int, passes: int = 3, alpha: float = 2.0,
                      beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """FTRL-proximal weights from (text, label) rows; the last weight is the bias."""
    size = 1 << bits
    z, n, hashes = np.zeros(size + 1), np.zeros(size + 1), TokenHashes()

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    seen = [features(text, hashes, bits) for text, _ in rows]
    for _ in range(passes):
        for (index, share), (_, label) in zip(seen, rows):
            at, x = np.append(index, size), np.append(share * 10, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(np.arange(size + 1))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, learners: int = 4,
          bits: int = 18) -> np.ndarray:
    """Weights learned from (doc_id, label) rows joined with the texts of `docs`.

    `max_rows` bounds the labelled documents that are read; a document labelled more than once
    counts with its mean label, rounded. Without any labelled row all weights are 0.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
              .groupBy("doc_id").agg(F.round(F.avg("label")).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most max_rows short rows, so the broadcast has a fixed bound.
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .withColumn("learner", F.pmod(F.xxhash64("doc_id", F.lit("learner")), F.lit(learners))))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        order = np.random.default_rng(7).permutation(len(group))
        pairs = list(zip(group["text"].to_numpy()[order], group["label"].to_numpy()[order]))
        w = follow_the_leader(pairs, bits)
        index = np.flatnonzero(w)
        return pd.DataFrame({"slot": index, "weight": w[index], "rows": len(pairs)})

    learned = (written(rows, "labelled").groupBy("learner")
               .applyInPandas(learn, "slot bigint, weight double, rows bigint"))
    weights = np.zeros((1 << bits) + 1)
    total = written(learned, "weights")  # at most learners * 2^bits short rows
    mean = total.groupBy("slot").agg(F.sum("weight").alias("weight")).toPandas()
    weights[mean["slot"].to_numpy(np.int64)] = mean["weight"].to_numpy(float) / learners
    return weights


def with_score(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """`docs` with a double column `name`: the likelihood of label 1, from the text alone.

    Null and empty texts have no n-grams and get the score of the bias.
    """
    bits = (len(weights) - 1).bit_length() - 1
    table, bias, hashes = weights[:-1].astype(np.float32), float(weights[-1]), TokenHashes()

    def one(text: str | None) -> float:
        total, count = 0.0, 0
        for slots in ngram_slots(text or "", hashes, bits):
            total += float(table[slots].sum(dtype=np.float64))
            count += len(slots)
        return 1 / (1 + np.exp(-np.clip(10 * total / max(1, count) + bias, -35, 35)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([one(x) for x in texts.to_pylist()], pa.float64())

    return docs.withColumn(name, score(F.col("text")))


def is_held_out(doc_id="doc_id"):
    """A fixed quarter of all documents, by the CRC-32 of the id, that no model learns from."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(4)) == 2


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with `score`, learned from the `quality` labels of rows that are not held out."""
    return with_score(docs, _quality_weights(docs, labels))


def _quality_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    return train(docs, labels.select("doc_id", F.col("quality").alias("label")).filter(~is_held_out()))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of `docs` whose quality score is at least `least`, with their columns unchanged."""
    scored = with_score(docs, _quality_weights(docs, labels), "_quality_score")
    return scored.filter(F.col("_quality_score") >= least).drop("_quality_score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from a score of 0.7)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = scored_documents(docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
