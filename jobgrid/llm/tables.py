"""Small helpers shared by the text operators: intermediate tables and word streams."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from ..session import scratch_path

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and return the table read back.

    Later steps read files instead of recomputing the rows, a lost executor costs nothing that
    was written, and Spark knows the table's real size when it picks a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_runs(data: bytes, overlap: int, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text as lists of about `size` bytes, so a very long text stays cheap.

    Each list repeats the last `overlap` words of the one before and adds new ones: every run of
    overlap + 1 words lies in exactly one list (the first list also holds texts shorter than that).
    """
    start, kept, seen, first = 0, [], 0, True
    while True:
        cut = _SPACE.search(data, start + size) if start + size < len(data) else None
        words = kept + data[start:cut.start() if cut else len(data)].split()
        if first and cut is None or len(words) > max(seen, overlap):
            yield words
            words = words[len(words) - overlap:] if overlap else []
            seen, first = len(words), False
        if cut is None:
            return
        start, kept = cut.end(), words
