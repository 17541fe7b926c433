"""Fill-in-middle examples: a text's middle moves behind its end, so that a model learns to fill gaps.

Each text is cut twice between code points. In one byte buffer it first reads prefix, middle,
suffix, each behind its sentinel; neighbouring segments are then exchanged in place by a rotation
made of three reversals. Rotating back and taking the sentinels out gives the exact text again.

Cuts and forms follow from the document's id alone, so reruns agree. A null text counts as empty.
Texts that are empty or hold a sentinel themselves stay as they are, like a fixed share of the
others. Documents without an id are all cut by the same numbers. Repeated rows give equal rows;
other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"  # the letters give the order of the segments


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange data[start:middle] and data[middle:end] in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearranged(text: bytes, form: str, first: int, second: int) -> bytearray:
    """The text with sentinels, cut after `first` and `second` bytes, in the order of `form`."""
    data = bytearray(text)
    if form == PLAIN:
        return data
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[0:0] = PREFIX
    middle = len(PREFIX) + first
    suffix = len(PREFIX) + len(MIDDLE) + second
    rotate(data, middle if form == PSM else 0, suffix, len(data))
    return data


def restored(output: bytes, form: str) -> bytearray:
    """The text that `rearranged` was given."""
    data = bytearray(output)
    if form == PLAIN:
        return data
    # Texts hold no sentinel, so each is found exactly where it was put.
    suffix = data.find(SUFFIX)
    moved = data.find(MIDDLE if form == PSM else PREFIX, suffix)
    rotate(data, suffix, moved, len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.find(sentinel)
        del data[at:at + len(sentinel)]
    return data


def plan(doc_id, text: bytes, seed: int, plain_percent: int, spm_percent: int) -> tuple:
    """(code points, form, cuts in code points, cuts in bytes) of one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, kept, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    # Code points start at every byte that doesn't continue another one.
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    n = len(starts)
    if not n or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or kept % 100 >= 100 - plain_percent:
        return n, PLAIN, (None, None), (0, 0)
    cuts = sorted((a % (n + 1), b % (n + 1)))
    places = [int(starts[c]) if c < n else len(text) for c in cuts]
    return n, SPM if order % 100 < spm_percent else PSM, tuple(cuts), places


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars and output.

    n counts code points. Lengths of prefix and middle are null for plain texts.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())])

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, form, (first, second), places = plan(doc_id, text, seed, plain_percent, spm_percent)
                rows.append((doc_id, n, form, first, None if form == PLAIN else second - first,
                             bytes(rearranged(text, form, *places))))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    made = docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).mapInArrow(
        arrange, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def texts_of(examples: DataFrame) -> DataFrame:
    """The rows of `fill_in_middle` with `restored`, the original text read back from the output."""
    @F.pandas_udf("binary")
    def read_back(output: pd.Series, form: pd.Series) -> pd.Series:
        return output.combine(form, lambda data, f: bytes(restored(data, f)))

    return examples.withColumn("restored", read_back(F.col("output").cast("binary"), "form").cast("string"))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-middle examples of all documents, as digests of the output and of the text read back."""
    rows = texts_of(fill_in_middle(read_table(spark, folder, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
