"""Web pages as WARC archives with a two-level capture index.

An archive folder holds

- ``warc``: WARC 1.1 files, every record a gzip member of its own. Of pages with
  equal payloads the one with the smallest id is a response; the others are
  revisits that refer to it and carry no payload.
- ``index``: lines of key, page id, file, offset and length, sorted by key. A key
  is the URL with its host reversed (``org,example,www)/path``), so a domain's
  pages lie together. Every few thousand lines are one gzip member.
- ``directory``: Parquet with the first key and the place of every such block,
  and the bytes of the records that it lists.

A look-up searches the sorted directory, then one block, then reads one record.

Files are named after the attempt that wrote them, and the index only lists
those of attempts that succeeded: what a lost executor leaves behind is never read.

Defined results for odd rows: a null html is an empty payload; a null URL has an
empty key; rows that repeat the smallest id of equal payloads are all responses;
a page without an id revisits like any other and is never referred to.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.storage import stored
from hearthcast.llm.url_filter import host_of

MIN_REVISIT_BYTES = 100
BLOCK_LINES = 3000
GZIP = 31  # zlib's window bits for gzip members
# One task reads about this much of the archives, which is several times as much HTML.
READ_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "key string, page_id long, file string, offset long, length long"


def url_key(url: Column) -> Column:
    """The URL with its host reversed and without its scheme."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.regexp_replace(F.concat(host, F.lit(")"), rest), r"[\t\n]", " "), F.lit(""))


def _open(path: str) -> tuple[FileSystem, str]:
    """The file system of a URI and the path there; Spark's names for object stores are known too."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its capture, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
              f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
              f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    header += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(header).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields of one record, from its bytes alone."""
    header, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = {name: fields[name][len("<urn:page:"):-1] for name in ("WARC-Record-ID", "WARC-Refers-To") if name in fields}
    is_response = fields["WARC-Type"] == "response"
    return {"page_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None,
            "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": len(payload) if is_response else int(http.rsplit(b": ", 1)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if is_response
            else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "refers_to": None if is_response else int(number["WARC-Refers-To"]),
            "payload": payload if is_response else None}


def with_refers_to(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Pages with the id of the response that they revisit, if any."""
    html = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"), html.alias("html"))
    # Joined as a table of its own, so that the pages of a common payload can be split.
    first = stored(rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
                   .select(F.col("digest").alias("shared"), "first"), "shared-payloads")
    # Short payloads all stay responses; a key of their own spreads them over the tasks.
    shared = F.when(F.col("size") >= MIN_REVISIT_BYTES, F.col("digest")).otherwise(
        F.concat_ws(" ", F.lit("short"), "page_id", "url"))
    return (rows.withColumn("shared", shared).join(first, "shared", "left")
            .select("page_id", "url", url_key(F.col("url")).alias("key"), "digest", "html",
                    F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))


def _attempt() -> str:
    task = TaskContext.get()
    return f"{task.partitionId():05d}-{task.taskAttemptId()}"


def write(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          date: datetime | None = None) -> None:
    """Write every page to the new archive folder ``path``, a URI that all executors reach."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(path)
        files.create_dir(f"{folder}/warc")
        name, offset = f"warc/{_attempt()}.warc.gz", 0
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for page_id, url, digest, html, refers_to in zip(
                        *(batch[c].to_pylist() for c in ("page_id", "url", "digest", "html", "refers_to"))):
                    data = _gzip(record(page_id, url, html, digest, refers_to, stamp))
                    out.write(data)
                    places.append((name, offset, len(data)))
                    offset += len(data)
                file, start, length = zip(*places) if places else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], batch["page_id"], pa.array(file, pa.string()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64())], ["key", "page_id", "file", "offset", "length"])

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(path)
        files.create_dir(f"{folder}/index")
        name, offset = f"index/{_attempt()}.gz", 0
        lines: list[str] = []
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in _with_end(batches):
                if batch is not None:
                    columns = [c.to_pylist() for c in batch.columns]
                    lines += ["\t".join("" if v is None else str(v) for v in row) for row in zip(*columns)]
                while len(lines) >= (BLOCK_LINES if batch is not None else 1):
                    block, lines = lines[:BLOCK_LINES], lines[BLOCK_LINES:]
                    data = _gzip("\n".join(block).encode())
                    out.write(data)
                    yield pa.RecordBatch.from_pylist([{"key": block[0].split("\t")[0], "file": name,
                                                       "offset": offset, "length": len(data),
                                                       "record_bytes": sum(int(line.rsplit("\t", 1)[1]) for line in block)}])
                    offset += len(data)

    captures = stored(with_refers_to(pages, id_col, url_col, html_col).mapInArrow(write_records, CAPTURE), "captures")
    (captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(write_index, "key string, file string, offset long, length long, record_bytes long")
     .write.parquet(f"{path}/directory"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _lines(data: bytes) -> list[tuple[str, int | None, str, int, int]]:
    rows = (line.split("\t") for line in zlib.decompress(data, GZIP).decode().split("\n"))
    return [(key, int(page_id) if page_id else None, file, int(offset), int(length))
            for key, page_id, file, offset, length in rows]


def captures(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the index."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(path)
        for batch in batches:
            for block in batch.to_pylist():
                with files.open_input_file(f"{folder}/{block['file']}") as file:
                    rows = _lines(file.read_at(block["length"], block["offset"]))
                yield pa.RecordBatch.from_arrays([pa.array(c) if i != 1 else pa.array(c, pa.int64())
                                                  for i, c in enumerate(zip(*rows))],
                                                 ["key", "page_id", "file", "offset", "length"])

    return spark.read.parquet(f"{path}/directory").mapInArrow(of_batches, CAPTURE)


def read(spark: SparkSession, path: str, read_bytes: int = READ_BYTES) -> DataFrame:
    """Every record that the index lists, read back by tasks of about ``read_bytes`` each."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    fields = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(path)
        name, file = None, None
        for batch in batches:
            rows = []
            for place, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if place != name:
                    name, file = place, files.open_input_file(f"{folder}/{place}")
                found = parse(zlib.decompress(file.read_at(length, offset), GZIP))
                rows.append([found[n] for n in names])
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    total = spark.read.parquet(f"{path}/directory").agg(F.sum("record_bytes")).first()[0] or 0
    # A given number of tasks, since their rows are small but stand for much to read.
    return (captures(spark, path).select("file", "offset", "length")
            .repartitionByRange(total // read_bytes + 1, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(of_batches, fields))


class Lookup:
    """Finds single pages by URL key; holds the directory, one row for thousands of captures."""

    def __init__(self, spark: SparkSession, path: str):
        self.files, self.folder = _open(path)
        directory = spark.read.parquet(f"{path}/directory").select("key", "file", "offset", "length")
        self.blocks = sorted(tuple(r) for r in directory.collect())
        self.keys = [b[0] for b in self.blocks]

    def _read(self, name: str, offset: int, length: int) -> bytes:
        with self.files.open_input_file(f"{self.folder}/{name}") as file:
            return file.read_at(length, offset)

    def find(self, key: str) -> Iterator[dict]:
        """The records of all captures with this key."""
        for i in count(max(bisect_left(self.keys, key) - 1, 0)):
            if i >= bisect_right(self.keys, key):
                return
            rows = _lines(self._read(*self.blocks[i][1:]))
            keys = [r[0] for r in rows]
            for row in rows[bisect_left(keys, key):bisect_right(keys, key)]:
                yield parse(zlib.decompress(self._read(*row[2:]), GZIP))
