"""Near-duplicate text pairs by MinHash with banded locality-sensitive hashing.

1. Shingles: runs of `k` consecutive words, hashed to 64-bit values (`xxhash64`), kept as a
   sorted distinct array per document.
2. Exact copies (the same shingle set) are collapsed to one representative first, so a text
   copied thousands of times does not flood the LSH buckets; all pairs inside such a group have
   Jaccard similarity 1 and are emitted from the group's member list.
3. Signatures: `bands * rows` min-hashes per representative, one vectorised numpy pass per
   document inside an Arrow-batched pandas UDF.
4. Bands of `rows` min-hashes are hashed to bucket ids; representatives sharing any bucket are
   candidates. A pair with similarity J becomes a candidate with probability
   1 - (1 - J^rows)^bands: with the default 25 bands of 6, 0.9995 at J = 0.8, 0.018 at J = 0.3 and
   0.00003 at J = 0.1. Most pairs of texts share a stock phrase or two, and their number grows with the
   square of the documents, so bands must be long enough to keep such pairs from the exact check.
   Adaptive execution splits the join of a bucket that many similar documents share.
5. Candidates are verified with the exact Jaccard similarity of their shingle sets, and kept
   when it reaches `threshold`.

Candidate pairs come only from equal bucket ids (an equi-join); no group is expanded into all
pairs except exact-copy groups, whose pairs are part of the answer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._ship import ship_by_value
from ..functions.text import WORD
from ..session import checkpoint_dir

ship_by_value()

BANDS, ROWS = 25, 6


def shingle_sets(docs: DataFrame, k: int = 5, min_words: int = 50) -> DataFrame:
    """(doc, shingles array<bigint>) for docs with at least `min_words` words."""
    words = docs.select("doc", F.regexp_extract_all(F.col("text"), F.lit(WORD), 0).alias("w"))
    words = words.filter(F.size("w") >= min_words)
    n = F.size("w") - (k - 1)
    starts = F.sequence(F.lit(0), n - 1)
    # Words are read by their place: a slice would copy all words of the text for each shingle.
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get("w", i + j) for j in range(k)]))
    return words.select("doc", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def _coefficients(num_hashes: int, seed: int = 20240331):
    import numpy as np

    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 63, size=num_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 1 << 63, size=num_hashes, dtype=np.uint64)
    return a, b


def _signature(num_hashes: int):
    """Min-hash signature column: for hash i, the smallest mixed value of x ^ b_i over shingles x.

    Mixing multiplies by an odd a_i and folds high bits into low ones twice, so each hash orders
    the shingles independently; one vectorised numpy pass per document inside Arrow batches.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    a, b = _coefficients(num_hashes)

    @pandas_udf("array<bigint>")
    def signature(shingles: pd.Series) -> pd.Series:
        out = []
        for arr in shingles:
            x = np.asarray(arr, dtype=np.int64).view(np.uint64)
            h = (x[None, :] ^ b[:, None]) * a[:, None]
            h = (h ^ (h >> np.uint64(32))) * a[:, None]
            out.append((h ^ (h >> np.uint64(32))).min(axis=1).view(np.int64))
        return pd.Series(out)

    return signature(F.col("shingles"))


def candidate_pairs(groups: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(a, b) with a < b: the (set_id, shingles) rows that share the min-hashes of a whole band."""
    sig = groups.select("set_id", _signature(bands * rows).alias("sig"))
    banded = sig.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    left = banded.select(F.col("set_id").alias("a"), "band", "bucket")
    right = banded.select(F.col("set_id").alias("b"), "band", "bucket")
    return (left.join(right, ["band", "bucket"]).filter(F.col("a") < F.col("b"))
            .select("a", "b").dropDuplicates())


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, k: int = 5,
                         min_words: int = 50, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_a, doc_b, similarity) with doc_a < doc_b and exact shingle Jaccard >= threshold."""
    # Identity of a shingle set: two independent hashes and the size (about 96 bits).
    set_id = F.concat_ws(":", F.xxhash64("shingles").cast("string"),
                         F.hash("shingles").cast("string"), F.size("shingles").cast("string"))
    # Shingling is the costly step and three branches read its result: write it once.
    checkpoint_dir(docs.sparkSession)
    sets = shingle_sets(docs, k, min_words).withColumn("set_id", set_id).checkpoint()
    groups = sets.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    members = sets.select("set_id", "doc")

    # Exact copies: every pair inside a group of identical shingle sets.
    ma = members.select("set_id", F.col("doc").alias("doc_a"))
    mb = members.select("set_id", F.col("doc").alias("doc_b"))
    copies = (ma.join(mb, "set_id").filter(F.col("doc_a") < F.col("doc_b"))
              .select("doc_a", "doc_b", F.lit(1.0).alias("similarity")))

    cand = candidate_pairs(groups, bands, rows)
    sa = groups.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    sb = groups.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    jac = inter / (F.size("sa") + F.size("sb") - inter)
    scored = (cand.join(sa, "a").join(sb, "b")
              .select("a", "b", jac.cast("double").alias("similarity"))
              .filter(F.col("similarity") >= threshold))
    # Expand group pairs to document pairs.
    xa = members.select(F.col("set_id").alias("a"), F.col("doc").alias("da"))
    xb = members.select(F.col("set_id").alias("b"), F.col("doc").alias("db"))
    spread = scored.join(xa, "a").join(xb, "b").select(
        F.least("da", "db").alias("doc_a"), F.greatest("da", "db").alias("doc_b"), "similarity")
    return copies.unionByName(spread)
