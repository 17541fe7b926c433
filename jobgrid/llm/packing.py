"""Packing token sequences: whole documents share sequences of a fixed size with almost no room left.

Documents are tokenised and end with a closing id. Longer ones are cut from the end into full
pieces, so only the first piece can be short. What is packed is then a histogram: how many pieces
have each length. Patterns of one to three lengths that fill a sequence exactly are enumerated,
their repeat counts are fitted to the histogram by non-negative least squares and rounded, and the
few pieces left over are placed by best fit. The histogram and the plan depend on the sequence
size, not on the number of documents.

Pieces get their places in tasks: each piece knows its number among the pieces of its length, and
the plan says which sequence takes that number. Null and empty texts are a closing id only. Rows
with equal or null ids are packed as separate documents; other columns are left out.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .tables import written

Group = tuple[int, tuple[int, ...]]  # how many sequences, and the lengths that each of them holds

# How byte-level BPE vocabularies of this kind cut a text before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """The tokens' bytes and ids if ids follow the order of merges in a plain byte-level BPE, else None."""
    model, split = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
    plain = (model.get("type", "BPE") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not tokenizer["normalizer"] and not model.get("ignore_merges"))
    if not plain:
        return None
    # Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = model["vocab"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if [vocabulary[m] for m in merged] != list(range(256, 256 + len(merged))):
        return None
    return {bytes(byte_of[c] for c in token): vocabulary[token] for token in [*byte_of, *merged]}


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """text -> ids of a `tokenizers` file, without added special tokens.

    Plain byte-level BPE is encoded by tiktoken, which gives the same ids in a fraction of the time.
    """
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(tokenizer_json)

    def slow(text: str) -> np.ndarray:
        return np.array(exact.encode(text, add_special_tokens=False).ids, "<u4")

    parsed = json.loads(tokenizer_json)
    ranks = _byte_ranks(parsed)
    if ranks is None:
        return slow
    import tiktoken

    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    fast = tiktoken.Encoding("ids", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
    marks = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def encode(text: str) -> np.ndarray:
        try:
            return slow(text) if marks.search(text) else fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        except ValueError:  # over a million white-space characters in a row
            return slow(text)

    return encode


def patterns(size: int, most: int = 90_000) -> list[tuple[int, ...]]:
    """Up to about `most` ways to fill `size` exactly with one, two or three lengths."""
    threes = [(size - a - b, b, a) for a in range(1, size // 3 + 1) for b in range(a, (size - a) // 2 + 1)]
    return [(size,), *((size - a, a) for a in range(1, size // 2 + 1)), *threes[::-(-len(threes) // most) or 1]]


def fitted_counts(histogram: np.ndarray, ways: list[tuple[int, ...]], sweeps: int = 8) -> list[float]:
    """Repeat counts x >= 0 of patterns that bring their sum close to the histogram, in least squares.

    Coordinate descent: one count at a time takes its best value while the others stay.
    """
    left, counts = histogram.astype(float).tolist(), [0.0] * len(ways)
    weights = [sum(way.count(n) for n in way) for way in ways]
    for _ in range(sweeps):
        for i, way in enumerate(ways):
            step = max(sum([left[n] for n in way]) / weights[i], -counts[i])
            if step:
                counts[i] += step
                for n in way:
                    left[n] -= step
    return counts


def best_fit(histogram: np.ndarray, size: int) -> list[Group]:
    """Place pieces, long ones first, where the least room is left; equal sequences are one group."""
    room: list[list[Group]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        count, free = int(histogram[length]), length
        while count and free <= size:
            if not room[free]:
                free += 1
                continue
            times, held = room[free].pop()
            used = min(times, count)
            count -= used
            if times > used:
                room[free].append((times - used, held))
            room[free - length].append((used, (*held, length)))
            free = length
        while count:
            each = min(size // length, count)
            room[size - each * length].append((count // each, (length,) * each))
            count -= count // each * each
    return [group for groups in room for group in groups]


def packing_plan(histogram: np.ndarray, size: int) -> list[Group]:
    """Groups of sequences that together hold every piece of the histogram once."""
    left, groups, ways = histogram.astype(np.int64), [], patterns(size)
    counts = np.array(fitted_counts(left, ways))
    for i in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts >= 0.5)]:
        times = min(int(counts[i] + 0.5), *(int(left[n]) // ways[i].count(n) for n in ways[i]))
        if times:
            groups.append((times, ways[i]))
            for n in ways[i]:
                left[n] -= times
    return groups + best_fit(left, size)


def _places(groups: list[Group]) -> dict[int, np.ndarray]:
    """Per length, rows (first number, first sequence, offset): where pieces from that number on go."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, held in groups:
        offset = 0
        for n in held:
            found.setdefault(n, []).append((used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        sequence += times
    return {n: np.array(rows, np.int64) for n, rows in found.items()}


def token_pieces(docs: DataFrame, tokenizer_json: str, size: int, end_id: int) -> DataFrame:
    """doc_id, piece, start, length, ids (unsigned 32-bit, little-endian), and a number per task and length."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("task", pa.int32()), ("number", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(tokenizer_json), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.concatenate([encode(text), end])
                bounds = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes(), task, int(seen[stop - start])))
                    seen[stop - start] += 1
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, number bigint")


def packed_sequences(docs: DataFrame, tokenizer_json: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids, sequence_id, offset.

    `start` counts the document's ids before the piece; offsets in a sequence run from 0 without gaps.
    """
    pieces = written(token_pieces(docs, tokenizer_json, size, end_id), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `size` rows
        histogram[row.length] = row.n
    places = _places(packing_plan(histogram, size))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        for n in np.unique(lengths):
            mine, table = lengths == n, places[int(n)]
            row = table[np.searchsorted(table[:, 0], numbers[mine], "right") - 1]
            out[mine] = np.stack([row[:, 1] + numbers[mine] - row[:, 0], row[:, 2]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Written first: Spark then knows how small it is, and need not move the pieces to join it.
    before = written(counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "numbers")
    numbered = pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("number")))
    return numbered.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids.

    `tokenizer` is a file of the `tokenizers` library, by default byte_bpe_50k.json in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = packed_sequences(read_table(spark, folder, "documents"), file.read())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
