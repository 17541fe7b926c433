"""Removal of passages that an earlier document already has, exact to the byte.

Every string of `size` bytes (a window) that also starts in a document with a smaller doc_id is
found with suffix arrays, without comparing documents pairwise:

1. Texts are stored once in blocks in the shared folder; later steps move positions, not texts.
2. Each window has an anchor, the smallest hash among the short strings inside it. Equal windows
   have equal anchors. A first pass counts in how many documents an anchor occurs; windows whose
   anchor is in one document only cannot repeat and go no further.
3. Runs of windows with the same repeated anchor are cut out and go to the shard of that anchor, a
   string that recurs within a block only once, so a passage that millions of documents share costs
   one entry per block. Where an anchor has too many different strings for one task, as a line shared
   in ever new surroundings does, its windows go one by one to the shards of their own hashes.
4. A shard takes the stretches that several of its distinct strings seem to share, sorts all their suffixes
   by induced sorting and takes common prefixes. Windows that share `size` bytes are neighbours; the smallest
   doc_id among them decides for the rest.
5. The repeated windows return to their block, where the bytes they cover are removed.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import feather
from pyarrow import fs as files
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..tables import read_table
from .suffixes import equal_to_previous, suffix_array
from .tables import written

_ANCHOR = 16  # bytes of the strings that windows are told apart by
_STEP = 1 << 18  # bytes hashed at once, to stay in the processor's cache
_LONGEST = 2000  # windows in one cut-out string
_NO_DOC = np.iinfo(np.int64).max  # a null doc_id comes after all others
_BYTE_HASHES = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(256)], np.uint64)


def window_anchors(text: np.ndarray, size: int) -> np.ndarray:
    """The smallest hash of an _ANCHOR-byte string inside the window that starts at each byte."""
    windows = len(text) - size + 1
    anchors = np.empty(max(0, windows), np.uint64)
    for start in range(0, windows, _STEP):
        stop = min(windows, start + _STEP)
        h, factor = _BYTE_HASHES[text[start:stop + size - 1]], 0x9E3779B97F4A7C15
        for step in (1, 2, 4, 8):
            h = h[:-step] * np.uint64(factor) + h[step:]
            factor = factor * factor % (1 << 64)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        span, step = size - _ANCHOR + 1, 1
        while 2 * step <= span:
            h = np.minimum(h[:-step], h[step:])
            step *= 2
        anchors[start:stop] = np.minimum(h[:stop - start], h[span - step:span - step + stop - start])
    return anchors


def window_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of all bytes of the window that starts at each byte."""
    hashes = np.empty(max(0, len(text) - size + 1), np.uint64)
    for start in range(0, len(hashes), _STEP):
        stop = min(len(hashes), start + _STEP)
        h, width, factor = _BYTE_HASHES[text[start:stop + size - 1]], 1, 0x9E3779B97F4A7C15
        while 2 * width <= size:
            h = h[:-width] * np.uint64(factor) + h[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
        h = h[:stop - start] * np.uint64(0x9FB21C651E98DF25) + h[size - width:]  # two overlapping parts
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes[start:stop] = h ^ (h >> np.uint64(32))
    return hashes


class Block:
    """Documents stored together, as one byte array with the start of each text."""

    def __init__(self, folder: str, name: str):
        system, root = files.FileSystem.from_uri(folder)
        with system.open_input_file(f"{root}/{name}") as file:
            table = feather.read_table(io.BytesIO(file.read()))
        self.doc_ids = table["doc_id"].to_pylist()
        self.order = np.array([_NO_DOC if d is None else d for d in self.doc_ids], np.int64)
        texts = [t or b"" for t in table["text"].to_pylist()]
        self.starts = np.cumsum([0, *map(len, texts)])
        self.text = np.frombuffer(b"".join(texts), np.uint8)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, first window, end window, anchor) of runs of windows with one anchor."""
        anchors = window_anchors(self.text, size)
        if not len(anchors):
            return (np.empty(0, np.int64),) * 3 + (anchors,)
        edges = np.zeros(len(anchors) + 1, bool)
        edges[1:-1] = anchors[1:] != anchors[:-1]
        edges[self.starts[self.starts <= len(anchors)]] = True
        last = self.starts[1:] - size + 1  # windows from here on would reach into the next text
        edges[last[(last >= 0) & (last <= len(anchors))]] = True
        edges[[0, -1]] = True
        at = np.flatnonzero(edges)
        first, end = at[:-1], at[1:]
        doc = np.searchsorted(self.starts, first, side="right") - 1
        inside = first + size <= self.starts[doc + 1]
        pieces = np.where(inside, -(-(end - first) // _LONGEST), 0)  # very long runs go in parts
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, end, doc = (np.repeat(x, pieces) for x in (first, end, doc))
        first = first + part * _LONGEST
        return doc, first, np.minimum(end, first + _LONGEST), anchors[first]


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; `_unpack` takes their types."""
    sink = io.BytesIO()
    table = pa.table([pa.array([a.tobytes()], pa.large_binary()) for a in arrays], names=list(map(str, range(len(arrays)))))
    feather.write_feather(table, sink, compression="zstd")
    return sink.getvalue()


def _unpack(data: bytes, *types) -> list[np.ndarray]:
    table = feather.read_table(io.BytesIO(data))
    return [np.frombuffer(table.column(i)[0].as_py(), t) for i, t in enumerate(types)]


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


_TO_SHARD = pa.schema([("shard", pa.int64()), ("block", pa.string()), ("data", pa.binary())])
_TO_BLOCK = pa.schema([("block", pa.string()), ("data", pa.binary())])


def store_blocks(docs: DataFrame, folder: str, block_bytes: int) -> DataFrame:
    """Store the texts of `docs` in blocks of about `block_bytes` and return the blocks' names.

    A block is named by its task's partition and place, so a task that runs again replaces it.
    """
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = files.FileSystem.from_uri(folder)
        task, kept, size, names = TaskContext.get(), [], 0, []

        def flush():
            names.append(f"{task.partitionId()}-{len(names)}")
            sink = io.BytesIO()
            feather.write_feather(pa.Table.from_batches(kept), sink, compression="zstd")
            own = f"{root}/{names[-1]}.{task.taskAttemptId()}"
            with system.open_output_stream(own, compression=None) as out:
                out.write(sink.getvalue())
            system.move(own, f"{root}/{names[-1]}")

        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            batch = pa.RecordBatch.from_arrays([batch.column(0), texts], names=["doc_id", "text"])
            rows = max(1, math.floor(len(batch) * block_bytes / max(1, texts.nbytes)))
            for start in range(0, len(batch), rows):
                kept.append(batch.slice(start, rows))
                size += kept[-1].column(1).nbytes
                if size >= block_bytes:
                    flush()
                    kept, size = [], 0
        if kept:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["block"])

    system, root = files.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    return written(docs.select("doc_id", "text").mapInArrow(store, "block string"), "blocks")


def shared_strings(blocks: DataFrame, n: int, folder: str, size: int, most_bytes: int) -> DataFrame:
    """(shard, block, data): the strings of each block that may hold repeated windows, for 8 * n shards.

    Equal windows go to one shard. An anchor whose different strings add up to more than a quarter of
    `most_bytes`, the size of a block, is spread over the shards.
    """
    def send_anchors(key: tuple[pa.Scalar, ...], _: pa.Table) -> pa.Table:
        block = Block(folder, key[0].as_py())
        doc, start, end, anchor = block.runs(size)
        # Equal strings of the block, told by their ends, are sent once and count once.
        hashes = window_hashes(block.text, size)
        _, once = np.unique(hashes[start] * np.uint64(3) + hashes[end - 1] + (end - start).astype(np.uint64), return_index=True)
        n_bytes = np.zeros(len(doc), np.int64)
        n_bytes[once] = (end - start + size - 1)[once]
        order = np.lexsort((block.order[doc], anchor))
        anchor, ids = anchor[order], block.order[doc][order]
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else order
        ends = np.append(first[1:], len(anchor)) - 1 if len(anchor) else order
        anchor, low, high = anchor[first], ids[first], ids[ends]
        n_bytes = np.add.reduceat(n_bytes[order], first) if len(anchor) else n_bytes
        shard = (anchor % np.uint64(n)).astype(np.int64)
        return _rows(_TO_SHARD, [(s, key[0].as_py(), _pack(anchor[at], low[at], high[at], n_bytes[at]))
                                 for s, at in _groups(shard)])

    def repeated_anchors(_: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        names = table["block"].to_pylist()
        parts = [_unpack(d, np.uint64, np.int64, np.int64, np.int64) for d in table["data"].to_pylist()]
        anchor, low, high, n_bytes = (np.concatenate(x) for x in zip(*parts))
        values, group = np.unique(anchor, return_inverse=True)
        least, most = np.full(len(values), _NO_DOC), np.full(len(values), -_NO_DOC - 1)
        np.minimum.at(least, group, low)
        np.maximum.at(most, group, high)
        repeated = (least < most)[group]
        spread = (np.bincount(group, n_bytes, len(values)) > most_bytes / 4)[group]  # twice a shard's usual size
        cuts = np.cumsum([0, *(len(p[0]) for p in parts)])
        found = [(name, anchor[a:b][repeated[a:b]], spread[a:b][repeated[a:b]]) for name, a, b in zip(names, cuts, cuts[1:])]
        return _rows(_TO_BLOCK, [(name, _pack(x, y)) for name, x, y in found if len(x)])

    def send_strings(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        known, spread = (np.concatenate(x) for x in zip(*(_unpack(d, np.uint64, bool) for d in table["data"].to_pylist())))
        order = np.argsort(known)
        known, spread = known[order], spread[order]
        block = Block(folder, key[0].as_py())
        doc, first, end, anchor = block.runs(size)
        place = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
        at = np.flatnonzero(known[place] == anchor)
        count = np.where(spread[place[at]], end[at] - first[at], 1)  # strings that a run is sent as
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        alone, at = np.repeat(spread[place[at]], count), np.repeat(at, count)
        doc, first, anchor = doc[at], first[at] + inner, anchor[at]
        end = np.where(alone, first + 1, end[at])
        anchor[alone] = window_hashes(block.text, size)[first[alone]] if alone.any() else 0
        data, rows = block.text.tobytes(), []
        # Sorting needs many times the memory of the strings, hence more and smaller shards.
        for shard, some in _groups((anchor % np.uint64(8 * n)).astype(np.int64)):
            strings: dict[bytes, int] = {}
            which = [strings.setdefault(data[a:b + size - 1], len(strings)) for a, b in zip(first[some], end[some])]
            rows.append((shard, key[0].as_py(), _pack(
                np.frombuffer(b"".join(strings), np.uint8), np.array([*map(len, strings)], np.int32),
                np.array(which, np.int32), first[some].astype(np.int32), block.order[doc[some]])))
        return _rows(_TO_SHARD, rows)

    # A given number of partitions keeps short rows that stand for much work in tasks of their own.
    anchors = blocks.repartition(n, "block").groupBy("block").applyInArrow(
        send_anchors, "shard bigint, block string, data binary")
    repeated = anchors.repartition(n, "shard").groupBy("shard").applyInArrow(repeated_anchors, "block string, data binary")
    return repeated.repartition(n, "block").groupBy("block").applyInArrow(
        send_strings, "shard bigint, block string, data binary")


def _least_by_sorting(text: np.ndarray, least: np.ndarray, first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """`least` with the smallest value among equal windows, for the windows in stretches first to end."""
    if not len(first):
        return least
    count = end - first
    sizes = count + size - 1
    base = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(first - base, sizes)
    is_window = np.arange(len(places)) - np.repeat(base, sizes) < np.repeat(count, sizes)
    part, values = text[places], np.where(is_window, least[places], _NO_DOC)
    order = suffix_array(part, size)
    starts = np.flatnonzero(~equal_to_previous(part, order, size))
    values[order] = np.repeat(np.minimum.reduceat(values[order], starts), np.diff(np.append(starts, len(order))))
    least[places[is_window]] = values[is_window]
    return least


def repeated_windows(table: pa.Table, size: int) -> pa.Table:
    """Per block, the stretches of windows that an earlier document has too, from one shard's strings."""
    parts = [_unpack(d, np.uint8, np.int32, np.int32, np.int32, np.int64) for d in table["data"].to_pylist()]
    # Blocks that share a passage send the same strings; each is sorted once.
    strings: dict[bytes, int] = {}
    which = []
    for data, lengths, places, *_ in parts:
        data, ends = data.tobytes(), np.cumsum(lengths, dtype=np.int64)
        known = [strings.setdefault(data[a:b], len(strings)) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
        which.append(np.array(known, np.int64)[places])
    which = np.concatenate(which)
    text = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([*map(len, strings)], np.int64)
    offsets = np.cumsum(sizes) - sizes
    doc = np.concatenate([p[4] for p in parts])
    owner = np.full(len(sizes), _NO_DOC)  # the smallest doc_id that has each string
    np.minimum.at(owner, which, doc)
    least = np.repeat(owner, sizes)  # the smallest doc_id that has each window, so far by string
    is_window = np.ones(len(text), bool)
    is_window[((offsets + sizes)[:, None] - np.arange(1, size)).ravel()] = False  # too close to the string's end
    # Only windows that several strings hold can still find a smaller one; the others needn't be sorted.
    at = np.flatnonzero(is_window)
    hashes = window_hashes(text, size)[at]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    several = np.zeros(len(text) + 1, np.int8)
    several[at[order[np.append(same, False) | np.append(False, same)]]] = 1
    step = np.diff(several, prepend=0)
    least = _least_by_sorting(text, least, np.flatnonzero(step > 0), np.flatnonzero(step < 0), size)
    rows, cuts = [], np.cumsum([0, *(len(p[2]) for p in parts)])
    for name, p, a, b in zip(table["block"].to_pylist(), parts, cuts, cuts[1:]):
        count = sizes[which[a:b]] - size + 1
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        gone = least[np.repeat(offsets[which[a:b]], count) + inner] < np.repeat(doc[a:b], count)
        found = (np.repeat(p[3], count) + inner)[gone]
        if len(found):  # as stretches of neighbouring windows
            cut = np.flatnonzero(np.diff(found) != 1)
            rows.append((name, _pack(found[np.append(0, cut + 1)].astype(np.int32),
                                     found[np.append(cut, len(found) - 1)].astype(np.int32))))
    return _rows(_TO_BLOCK, rows)


def without_repeats(docs: DataFrame, size: int = 50, block_bytes: int = 8 << 20) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of `docs` (doc_id, text, ...).

    Removed is every byte covered by a string of `size` (at least 16) UTF-8 bytes that also starts
    in a document with a smaller doc_id; what counts is the input, not what is left of it. n_spans
    counts the removed stretches and `kept` is the rest of the text as bytes. Null texts count as
    empty, a null doc_id as larger than all others, and rows with equal doc_ids as one document.
    """
    folder = scratch_path(docs.sparkSession, "texts")
    blocks = store_blocks(docs, folder, block_bytes)
    n = max(1, blocks.count())  # shards and tasks are as many as blocks, so each keeps its size

    result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = Block(folder, key[0].as_py())
        cover = np.zeros(len(block.text) + 1, np.int32)
        for data in table["data"].to_pylist():
            if data is not None:
                first, last = _unpack(data, np.int32, np.int32)
                np.add.at(cover, first, 1)
                np.add.at(cover, last + size, -1)
        gone, rows = np.cumsum(cover[:-1]) > 0, []
        for doc_id, a, b in zip(block.doc_ids, block.starts, block.starts[1:]):
            mask = gone[a:b]
            spans = np.count_nonzero(mask[1:] & ~mask[:-1]) + int(mask[:1].sum())
            rows.append((doc_id, b - a, int(mask.sum()), spans, block.text[a:b][~mask].tobytes()))
        return _rows(result, rows)

    strings = shared_strings(blocks, n, folder, size, block_bytes)
    windows = strings.repartition(n, "shard").groupBy("shard").applyInArrow(
        lambda table: repeated_windows(table, size), "block string, data binary")
    all_blocks = windows.unionByName(blocks.withColumn("data", F.lit(None).cast("binary")))
    return all_blocks.repartition(n, "block").groupBy("block").applyInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places where it stands."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    cuts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else order
    for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
        yield int(ordered[a]), order[a:b]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 50-byte strings leaves of each document: counts and a digest."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
