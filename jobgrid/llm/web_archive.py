"""WARC archives with a two-level capture index.

Pages are written as gzip-compressed WARC records, one member per record. A page whose payload
equals that of another becomes a revisit record that refers to it.

The index sorts captures by reversed host (`com,example,www)/path`) and page id into compressed
blocks; a sparse directory keeps only each block's first key. A lookup searches the list of index
files, then one directory, then one block, each by bisection, and knows the byte range of the
record in its archive. Ranges are read in file order, with neighbours in one request.

All files lie below one shared folder, through any file system that Arrow can open. A task that is
run again writes new files, and only the files of finished tasks are ever referred to.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..tables import read_table
from .tables import written

_SALTS = 32  # tasks that share the copies of one payload
_NO_ID = -(1 << 63)  # sorts captures without a page id first
_CRLF = b"\r\n"


def url_key(url: str | None) -> str:
    """The sort key of a url: host labels reversed, then path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").split(".")
    except ValueError:  # not a url: it sorts by its own text
        return url
    return ",".join(reversed(host)) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One compressed WARC record; with `refers_to` set, a revisit without the payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    body = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Target-URI": json.dumps(url)[1:-1] if url else "",
            "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Length": len(body)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), "", ""]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + body + 2 * _CRLF) + pack.flush()


def read_record(data: bytes) -> dict:
    """The fields of one compressed record; fails when a payload does not match its digest."""
    plain = zlib.decompress(data, 31)
    head, _, rest = plain.partition(2 * _CRLF)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(2 * _CRLF)
    size = int(http.rpartition(b": ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def number(name):
        value = fields.get(name, "")[len("<urn:page:"):-1]
        return int(value) if value else None

    return {"page_id": number("WARC-Record-ID"), "url": json.loads(f'"{fields["WARC-Target-URI"]}"') or None,
            "record_type": kind, "refers_to": number("WARC-Refers-To"), "payload_bytes": size,
            "payload_digest": digest, "payload": payload if kind == "response" else None}


def _table(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 1000, max_bytes: int = 1 << 30,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) and return where each one lies.

    Of records with equal payloads of at least `min_revisit` bytes, that with the largest page_id
    holds the payload and the others revisit it. Rows repeated with that same page_id all hold it,
    as do all rows of a payload that only comes without page_id. A null html is an empty payload.
    Returns url_key, capture (the page id), archive, offset, length.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    holders = (rows.filter(F.length("payload") >= min_revisit).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1")
               .select("digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    # Copies of one payload spread over several tasks, each of which gets the holder's id.
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int")).join(
        holders, ["digest", "salt"], "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    schema = pa.schema([("url_key", pa.string()), ("capture", pa.int64()), ("archive", pa.string()),
                        ("offset", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = files.FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                placed = []
                for page_id, url, data, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or at >= max_bytes:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    packed = record(page_id, url, data, digest, refers_to, date)
                    out.write(packed)
                    placed.append({"url_key": url_key(url), "capture": _NO_ID if page_id is None else page_id,
                                   "archive": name, "offset": at, "length": len(packed)})
                    at += len(packed)
                yield _table(placed, schema)
        finally:
            if out is not None:
                out.close()

    _make_folder(folder)
    placed = rows.select("page_id", "url", "payload", "digest", refers.alias("refers_to")).mapInArrow(
        write, "url_key string, capture bigint, archive string, offset bigint, length bigint")
    return written(placed, "captures")


def _make_folder(folder: str) -> None:
    system, root = files.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)


def write_index(captures: DataFrame, folder: str, block_lines: int = 1000) -> list[tuple[tuple[str, int], str]]:
    """Index `captures` below `folder`; returns the first key and the name of each index file.

    There is one file per sorted partition, so the list grows with the number of tasks only.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = files.FileSystem.from_uri(folder)
        name, directory, at, lines = uuid.uuid4().hex, [], 0, []
        with system.open_output_stream(f"{root}/{name}.blocks", compression=None) as out:
            def flush():
                packed = zlib.compress(json.dumps(lines).encode())
                directory.append((*lines[0][:2], at, len(packed)))
                out.write(packed)
                return at + len(packed)

            for batch in batches:
                for line in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(line)
                    if len(lines) == block_lines:
                        at, lines = flush(), []
            if lines:
                at = flush()
        with system.open_output_stream(f"{root}/{name}.directory", compression=None) as out:
            out.write(json.dumps(directory).encode())
        if directory:
            yield pa.RecordBatch.from_pylist([{"url_key": directory[0][0], "capture": directory[0][1], "name": name}])

    _make_folder(folder)
    ordered = captures.select("url_key", "capture", "archive", "offset", "length").repartitionByRange(
        "url_key", "capture").sortWithinPartitions("url_key", "capture", "archive", "offset")
    parts = written(ordered.mapInArrow(write, "url_key string, capture bigint, name string"), "index")
    return sorted(((r.url_key, r.capture), r.name) for r in parts.collect())


class CaptureIndex:
    """Lookups in the index files of one folder; keeps the last directories and blocks."""

    def __init__(self, folder: str, parts: list[tuple[tuple[str, int], str]]):
        self.system, self.root = files.FileSystem.from_uri(folder)
        self.firsts, self.names = [p[0] for p in parts], [p[1] for p in parts]
        self.directory = functools.lru_cache(8)(self._directory)
        self.block = functools.lru_cache(8)(self._block)

    def _directory(self, part: int) -> list[tuple]:
        with self.system.open_input_file(f"{self.root}/{self.names[part]}.directory") as file:
            return [((key, capture), at, size) for key, capture, at, size in json.loads(file.read())]

    def _block(self, part: int, at: int, size: int) -> list[tuple]:
        with self.system.open_input_file(f"{self.root}/{self.names[part]}.blocks") as file:
            return [((line[0], line[1]), *line[2:]) for line in json.loads(zlib.decompress(file.read_at(size, at)))]

    def find(self, key: str, capture: int) -> Iterator[tuple[str, int, int]]:
        """(archive, offset, length) of each record with this key and page id."""
        wanted = (key, capture)
        # The first match may lie in the part, and the block, before the first one that starts with it.
        part = max(0, bisect.bisect_left(self.firsts, wanted) - 1)
        while part < len(self.names) and self.firsts[part] <= wanted:
            directory = self.directory(part)
            at = max(0, bisect.bisect_left(directory, wanted, key=lambda d: d[0]) - 1)
            while at < len(directory) and directory[at][0] <= wanted:
                lines = self.block(part, *directory[at][1:])
                i = bisect.bisect_left(lines, wanted, key=lambda x: x[0])
                while i < len(lines) and lines[i][0] == wanted:
                    yield lines[i][1:]
                    i += 1
                at += 1
            part += 1


def find_captures(wanted: DataFrame, folder: str, parts: list[tuple[tuple[str, int], str]]) -> DataFrame:
    """(archive, offset, length) of every record whose (url_key, capture) is in `wanted`."""
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, parts)
        for batch in batches:
            yield _table([dict(zip(schema.names, hit)) for key, capture in zip(*(c.to_pylist() for c in batch.columns))
                          for hit in index.find(key, capture)], schema)

    # Sorted requests use each block once.
    ordered = wanted.select("url_key", "capture").distinct().repartitionByRange(
        "url_key", "capture").sortWithinPartitions("url_key", "capture")
    return ordered.mapInArrow(find, "archive string, offset bigint, length bigint")


def _ranges(hits: Iterator[tuple[str, int, int]], most: int = 8 << 20) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted byte ranges in groups that one request can read: same archive, nearly adjacent."""
    group: list[tuple[str, int, int]] = []
    for hit in hits:
        if group and (hit[0] != group[0][0] or hit[1] > sum(group[-1][1:]) + 65_536
                      or sum(hit[1:]) - group[0][1] > most):
            yield group
            group = []
        group.append(hit)
    if group:
        yield group


def read_records(hits: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records at `hits` (archive, offset, length), by range reads of the archives in `folder`.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload, which
    is null for revisits. Payloads are checked against their digests.
    """
    names = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string()} | ({"payload": pa.binary()} if with_payload else {})
    schema = pa.schema(list(names.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = files.FileSystem.from_uri(folder)
        hits = (hit for batch in batches for hit in zip(*(c.to_pylist() for c in batch.columns)))
        file, name = None, None
        for group in _ranges(hits):
            if group[0][0] != name:
                name = group[0][0]
                file = system.open_input_file(f"{root}/{name}")
            start = group[0][1]
            data = file.read_at(sum(group[-1][1:]) - start, start)
            found = [read_record(data[at - start:at - start + size]) for _, at, size in group]
            yield _table([{n: r[n] for n in names} for r in found], schema)

    ordered = hits.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, "page_id bigint, url string, record_type string, refers_to bigint, "
                              "payload_bytes bigint, payload_digest string" + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all `pages`, index the archives, and read every record back through the index."""
    store = scratch_path(spark, "archive")
    captures = write_archives(read_table(spark, folder, "pages"), store)
    parts = write_index(captures, store)
    records = read_records(find_captures(captures, store, parts), store, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
