"""Near copies of documents by SimHash fingerprints, searched with BK-trees.

1. A fingerprint has 64 bits; bit i is set when over half of the document's word shingles have
   bit i set in their XXH64 hash.
2. Two fingerprints within `radius` bits agree on at least blocks - radius of `blocks` bit
   blocks. Each distinct fingerprint goes to one shard for every such choice of blocks, so any
   two linked fingerprints meet in a shard. With 5 blocks a shard shares 25 bits or more.
3. A shard holds one BK-tree: a child hangs at its integer Hamming distance from the parent, and a
   search follows only the edges within the radius of the distance it has just measured. Links
   found are joined into groups at once, and what lies in a joined group needs no further search.
4. Groups that share a fingerprint are joined over all shards by connected components.

Shard trees travel with the shuffle, not as a broadcast: the trees of all fingerprints grow with
the corpus and no executor has to hold them. Exact copies share a fingerprint, which is searched
once.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components_by_keys
from ..tables import read_table
from .tables import word_runs, written

_hash = functools.partial(xxhash.xxh64_digest, seed=42)


def fingerprint(data: bytes, width: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit value; 0 for a text without words."""
    ones, total = np.zeros(64, np.int64), 0
    for words in word_runs(data.lower(), width - 1):
        if not words:
            continue
        if len(words) < width:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        bits = np.frombuffer(b"".join(map(_hash, shingles)), np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1).sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = 3, text: str = "text") -> DataFrame:
    """`docs` with a bigint column `fingerprint`; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(x or b"", width) for x in texts.cast(pa.binary()).to_pylist()),
                        pa.int64())

    return docs.withColumn("fingerprint", simhash(F.col(text)))


class BKTree:
    """A shard's fingerprints in one tree whose children are keyed by their distance to the parent.

    Fingerprints within the radius of each other are joined into groups as they come. A subtree that
    lies in one group wholly is left out once that group is joined, so a new member of a large group
    doesn't meet all the others.
    """

    def __init__(self, radius: int):
        self.radius, self.compared = radius, 0
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self._below: list[int] = []  # a member of the group that a whole subtree lies in, or -1
        self._joined: list[int] = []

    def group(self, i: int) -> int:
        """The member that stands for the group of member i."""
        while (up := self._joined[i]) != i:
            self._joined[i] = i = self._joined[up]
        return i

    def add(self, value: int) -> None:
        """Add a fingerprint that the tree doesn't hold yet and join what it links."""
        new, stack = len(self.values), [0] if self.values else []
        self._joined.append(new)
        while stack:
            i = stack.pop()
            if self._below[i] >= 0 and self.group(self._below[i]) == self.group(new):
                continue
            distance = (self.values[i] ^ value).bit_count()
            self.compared += 1
            if distance <= self.radius:
                self._joined[self.group(new)] = self.group(i)
            stack += [child for d, child in self.children[i].items() if abs(d - distance) <= self.radius]
        at = 0 if self.values else None
        while at is not None:
            if self._below[at] >= 0 and self.group(self._below[at]) != self.group(new):
                self._below[at] = -1
            parent, distance = at, (self.values[at] ^ value).bit_count()
            at = self.children[parent].get(distance)
            if at is None:
                self.children[parent][distance] = new
        self.values.append(value)
        self.children.append({})
        self._below.append(new)


def linked_groups(values: list[int], radius: int) -> list[list[int]]:
    """Distinct unsigned fingerprints of one shard, grouped by links within `radius` bits."""
    tree, groups = BKTree(radius), {}
    for value in values:
        tree.add(value)
    for i, value in enumerate(values):
        groups.setdefault(tree.group(i), []).append(value)
    return [members for members in groups.values() if len(members) > 1]


def _shard_keys(value: Column, radius: int, blocks: int) -> Column:
    """One key for each choice of blocks - radius bit blocks: the choice and the bits in it."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for k, chosen in enumerate(itertools.combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(k).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _search_shards(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "key"]
        choice, bits, values = (np.empty(0, t) for t in (np.int32, np.int64, np.int64))
        for batch in itertools.chain(batches, [None]):
            if batch is not None:  # rows come sorted by shard; the last shard may go on
                choice, bits, values = (np.concatenate([x, batch.column(i).to_numpy()])
                                        for i, x in enumerate((choice, bits, values)))
            starts = np.flatnonzero((np.diff(choice) != 0) | (np.diff(bits) != 0)) + 1
            bounds = np.concatenate([[0], starts, [len(values)] if batch is None else []]).astype(int)
            nodes, keys = [], []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                shard = values[bounds[i]:bounds[i + 1]].view(np.uint64).tolist()
                for members in linked_groups(shard, radius):
                    nodes += members
                    keys += [f"{choice[bounds[i]]}:{bits[bounds[i]]}:{min(members)}"] * len(members)
            nodes = pa.array(np.array(nodes, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(keys, pa.string())], names=names)
            choice, bits, values = (x[bounds[-1]:] for x in (choice, bits, values))

    return search


def near_copy_groups(prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """(fingerprint, root, component_id) for every distinct fingerprint of (doc_id, fingerprint) rows.

    Fingerprints link at `radius` or fewer differing bits; root is one fingerprint of each group and
    component_id the smallest doc_id reachable over links. It is null only where every document reachable has a null doc_id.
    """
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")),
                       "fingerprints")
    shards = (distinct.select(F.explode(_shard_keys(F.col("fingerprint"), radius, blocks)).alias("s"),
                              "fingerprint")
              .select("s.choice", "s.bits", "fingerprint")
              .repartition("choice", "bits").sortWithinPartitions("choice", "bits", "fingerprint"))
    links = written(shards.mapInArrow(_search_shards(radius), "node bigint, key string"), "links")
    groups = components_by_keys(links).select(F.col("node").alias("fingerprint"), "component")
    rooted = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_copies(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text, ...).

    Texts are taken whole; null and empty texts have fingerprint 0 and link like any other.
    Repeated rows come back repeated. Other columns are ignored.
    """
    prints = written(fingerprints(docs.select("doc_id", "text"), width).drop("text"), "simhash")
    return (prints.join(near_copy_groups(prints, radius), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def without_near_copies(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """`docs` with one document, that of the smallest doc_id, from each group of near copies.

    Rows are told apart by doc_id and text, so each group keeps one also where ids are null or repeated.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    prints = written(fingerprints(docs.select("doc_id", "text"), width).select(
        "doc_id", "fingerprint", F.xxhash64("text").alias("text")), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text")).alias("first")
    kept = prints.join(near_copy_groups(prints, radius), "fingerprint").groupBy("root").agg(first).select(
        F.col("first.doc_id").alias("_kept"), F.col("first.text").alias("_kept_text"))
    return (keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("_kept_text")), "left_semi")
            .dropDuplicates(["doc_id", "_text"]).drop("_text"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of the whole `documents` table: 3-word shingles, links at 3 bits."""
    return near_copies(read_table(spark, folder, "documents"), width=3, radius=3)
