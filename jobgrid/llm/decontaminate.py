"""Benchmark decontamination by SimHash fingerprints of item-sized windows.

A document is searched through windows as long as each benchmark item. A window can only be
similar enough to an item when most of its word shingles occur in the benchmark, so windows with
fewer are skipped at once; this loses nothing. The others get a SimHash fingerprint, and items of
their length are looked up by Hamming blocks: two fingerprints within `RADIUS` bits differ in at
most RADIUS // BLOCKS bits of some block, so the tables of near block values hold every such item.
Candidates are then verified by the exact weighted Jaccard similarity of their shingles.

The benchmark is a stated query set. It meets the documents in slices of bounded size, one scan of
the documents per slice; a usual benchmark is one slice.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .tables import word_runs

# At a similarity of 0.8 fingerprints differ in about 10 of 64 bits, with a deviation of 3.
RADIUS, BLOCKS, BLOCK_BITS = 23, 8, 8

# Lower case; ASCII punctuation and control characters part words like white space.
_PLAIN = bytes(ord(" ") if i < 128 and not chr(i).isalnum() else ord(chr(i).lower()) if i < 128 else i
               for i in range(256))
_BITS = np.array([i.bit_count() for i in range(256)], np.uint8)


class WordHashes(dict):
    """64-bit word hashes, remembered for as long as the table stays small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(words: list[bytes], hashes: WordHashes, width: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each run of `width` words; of all words where there are fewer."""
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return values
    total = np.zeros(len(values) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x100000001B3) + values[i:len(values) - width + 1 + i]
    total = (total ^ (total >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return total ^ (total >> np.uint64(29))


def simhashes(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints (as 8 bytes each) of the windows of `size` shingles that begin at `starts`."""
    bits = np.unpackbits(shingles.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1)


class ItemIndex:
    """Benchmark items of one slice: their shingles, and Hamming blocks for each window size."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.width, hashes = width, WordHashes()
        self.sizes = {}
        by_size = defaultdict(list)
        for item, text in items:
            words = (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
            if len(words) >= width:
                shingles = shingle_hashes(words, hashes, width)
                by_size[len(shingles)].append((item, shingles))
        near = np.array([[_BITS[a ^ b] <= RADIUS // BLOCKS for a in range(256)] for b in range(256)])
        for size, group in sorted(by_size.items()):
            prints = np.concatenate([simhashes(s, np.zeros(1, int), size) for _, s in group])
            # near[v][:, block]: which items may be near a window whose block has the value v
            self.sizes[size] = (prints, [near[:, prints[:, b]] for b in range(BLOCKS)],
                                [(item, Counter(s.tolist())) for item, s in group])
        known = [s for group in by_size.values() for _, s in group] or [np.zeros(1, np.uint64)]
        self.known = np.unique(np.concatenate(known))
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(self.known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def matches(self, data: bytes, hashes: WordHashes, least: float) -> dict[int, tuple[float, int]]:
        """The best (similarity, first word) of each item found in a text."""
        best: dict[int, tuple[float, int]] = {}
        overlap = max(self.sizes, default=1) + self.width
        offset = 0
        for words in word_runs(data.translate(_PLAIN), overlap):
            if len(words) >= self.width:
                self._search(shingle_hashes(words, hashes, self.width), offset, least, best)
            offset += max(0, len(words) - overlap)
        return best

    def _search(self, shingles, offset, least, best):
        maybe = np.flatnonzero(self.sieve[(shingles & np.uint64((1 << 20) - 1)).astype(np.int64)])
        at = np.searchsorted(self.known, shingles[maybe])
        hits = maybe[self.known[np.minimum(at, len(self.known) - 1)] == shingles[maybe]]
        if len(hits) < least * min(self.sizes, default=1):
            return
        counts = np.zeros(len(shingles) + 1, np.int64)
        counts[hits + 1] = 1
        counts = np.cumsum(counts)
        for size, (prints, blocks, items) in self.sizes.items():
            window = min(size, len(shingles))
            inside = counts[window:] - counts[:len(counts) - window]
            starts = np.flatnonzero(inside >= least * size)
            if not len(starts):
                continue
            low, high = starts[0], starts[-1] + window  # windows in between share their sums
            found = simhashes(shingles[low:high], starts - low, window)
            near = functools.reduce(np.logical_or, (blocks[b][found[:, b]] for b in range(BLOCKS)))
            pairs = np.argwhere(near)
            distance = _BITS[found[pairs[:, 0]] ^ prints[pairs[:, 1]]].sum(axis=1)
            for w, i in pairs[distance <= RADIUS]:
                item, weights = items[i]
                start = int(starts[w])
                own = Counter(shingles[start:start + window].tolist())
                shared = sum(min(n, own[s]) for s, n in weights.items())
                similarity = shared / (size + window - shared)
                if similarity >= least and similarity > best.get(item, (0.0, 0))[0]:
                    best[item] = (similarity, offset + start)


def _slices(items: DataFrame, most_words: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark as lists of at most about `most_words` words each."""
    part, words = [], 0
    for row in items.select("item_id", "text").filter(F.col("text").isNotNull()).toLocalIterator():
        part.append((row.item_id, row.text))
        words += len(row.text) // 5 + 1
        if words >= most_words:
            yield part
            part, words = [], 0
    if part:
        yield part


def benchmark_matches(docs: DataFrame, items: DataFrame, width: int = 5, least: float = 0.8,
                      slice_words: int = 1_000_000) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): each benchmark item found in a document.

    `docs` has doc_id and text, `items` item_id and text. Words are compared in lower case without
    ASCII punctuation. A pair is listed once, with its most similar window. Null texts match
    nothing, nor do items with fewer than `width` words: such a phrase says nothing about copying.
    Repeated documents each get their rows.
    """
    texts = docs.select("doc_id", "text")
    schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint"
    out = None
    for part in _slices(items, slice_words):
        index = ItemIndex(part, width)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                rows = [(doc, item, *found) for doc, text in zip(
                            batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())
                        for item, found in index.matches(text or b"", hashes, least).items()]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    names=["doc_id", "item_id", "similarity", "first_word"])

        found = texts.mapInArrow(search, schema)
        out = found if out is None else out.unionByName(found)
    return docs.sparkSession.createDataFrame([], schema) if out is None else out


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark item."""
    leaked = benchmark_matches(docs, items).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the whole `documents` table, at a similarity of 0.8 or more."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
