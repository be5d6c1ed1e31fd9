"""Write web pages as WARC archives on shared storage, and read them back.

Records are sorted by page, so equal input gives equal files.  A file is rolled
when its compressed size reaches a limit, written under a temporary name and
renamed when complete.  A manifest lists the complete files with their sizes and
checksums, and readers open nothing else.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1, sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ROLL_BYTES = 256 << 20
READ_BYTES = 1 << 20
DATE = "1970-01-01T00:00:00Z"   # the pages carry no fetch time, and the clock would make every run differ
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return b32encode(sha1(payload).digest()).decode()


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = {"WARC-Type": kind, **headers, "WARC-Date": DATE, "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
             "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """A response with the page's HTML, or a revisit that only names the page with the same HTML."""
    payload = (html or "").encode()
    headers = {"WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        headers["WARC-Target-URI"] = "".join(quote(c) if ord(c) < 33 or ord(c) == 127 else c for c in url)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return record("response", headers, block + payload)
    return record("revisit", headers | {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}, block)


class Writer:
    """The archives of one task: rolls files by size and remembers what it completed."""

    def __init__(self, root: str, task: int, attempt: int, roll_bytes: int):
        self.store, self.root = FileSystem.from_uri(root)
        self.name, self.attempt, self.roll_bytes = f"pages-{task:06d}", attempt, roll_bytes
        self.done: list[tuple[str, int, int, str]] = []
        self.stream = None

    def add(self, data: bytes) -> None:
        if self.stream is None:
            self.file = f"{self.name}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.root}/{self.file}.{self.attempt}.tmp"
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
            self.size, self.records, self.check = 0, 0, sha256()
            self._put(record("warcinfo", {"WARC-Record-ID": f"<urn:archive:{self.file}>",
                                          "Content-Type": "application/warc-fields"}, b"format: WARC/1.1\r\n"))
        self._put(data)
        self.records += 1
        if self.size >= self.roll_bytes:
            self.close()

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.check.update(data)
        self.size += len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.store.move(self.temporary, f"{self.root}/{self.file}")
            self.done.append((self.file, self.records, self.size, self.check.hexdigest()))
            self.stream = None


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload a page with a larger id has too: ``page_id, payload, refers_to``."""
    facts = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "payload")
    last = facts.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (facts.join(last, "payload").where("page_id < refers_to OR (page_id IS NULL AND refers_to IS NOT NULL)")
            .select("page_id", "payload", "refers_to").distinct())


def write_archives(pages: DataFrame, root: str, least_bytes: int = 0, roll_bytes: int = ROLL_BYTES) -> None:
    """Write every row of ``pages`` (``page_id, url, html``) as a record of an archive under ``root``.

    ``root`` is a new folder on storage that all executors share.  Of pages with
    equal HTML of ``least_bytes`` or more, the one with the largest ``page_id``
    is a response and the others are revisits of it; all other pages are
    responses.  Null HTML is written as empty, and a null ``url`` is left out.
    Rows that repeat a ``page_id`` are all written.

    A task that is run again writes the same bytes under the same names.
    """
    store, folder = FileSystem.from_uri(root)
    store.create_dir(folder, recursive=True)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("payload", F.unhex(F.sha2("html", 256)))
    marks = _revisits(pages, least_bytes).select("page_id", "payload", F.lit(0).alias("page"), F.lit(None).cast("string").alias("url"),
                                                 F.lit(None).cast("string").alias("html"), "refers_to")
    rows = marks.union(pages.select("page_id", "payload", F.lit(1), "url", "html", F.lit(None).cast("long")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        writer, seen = Writer(root, task.partitionId(), task.taskAttemptId(), roll_bytes), None
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, payload, page, url, html, refers_to = (column[row].as_py() for column in batch.columns)
                if not page:  # the mark of a revisit comes just before its page
                    seen = (page_id, payload, refers_to)
                    continue
                writer.add(page_record(page_id, url, html, seen[2] if seen and seen[:2] == (page_id, payload) else None))
        writer.close()
        names, records, sizes, checks = zip(*writer.done) if writer.done else ([], [], [], [])
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(records, pa.int64()), pa.array(sizes, pa.int64()),
                               pa.array(checks, pa.string())], ["file", "records", "bytes", "sha256"])

    (rows.repartitionByRange("page_id", "payload").sortWithinPartitions("page_id", "payload", "page", "url")
     .mapInArrow(work, "file string, records long, bytes long, sha256 string")
     .write.parquet(f"{root}/manifest"))


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, one record in memory at a time."""
    store, name = FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as stream:
        left, opener, parts = b"", zlib.decompressobj(31), []
        while data := left or stream.read(READ_BYTES):
            parts.append(opener.decompress(data))
            left = opener.unused_data
            if opener.eof:
                head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, rest[:int(headers["Content-Length"])]
                opener, parts = zlib.decompressobj(31), []


PAGE = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string(), "payload_bytes": pa.int64(),
        "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}


def _page_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(PAGE)
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, PAGE.values())], list(PAGE))


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """The pages of all archives that the manifest under ``root`` lists.

    Returns ``page_id, url, html, payload_bytes, payload_digest, record_type,
    refers_to``; ``html`` is null for revisits.  Digests are checked, and a
    damaged record raises an error.
    """
    files = spark.read.parquet(f"{root}/manifest").select("file")

    def number(uri: str | None) -> int | None:
        digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def pages(file: str) -> Iterator[tuple]:
        for headers, block in read_records(f"{root}/{file}"):
            if headers["WARC-Type"] == "warcinfo":
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            full = headers["WARC-Type"] == "response"
            if headers["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}" or full and digest != payload_digest(payload):
                raise ValueError(f"{file} has a damaged record {headers['WARC-Record-ID']}")
            yield (number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), payload.decode() if full else None,
                   int(http.rpartition(b"Content-Length: ")[2]), digest, headers["WARC-Type"], number(headers.get("WARC-Refers-To")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in pages(file):
                    rows.append(row)
                    size += row[3]
                    if size > READ_BYTES:
                        yield _page_batch(rows)
                        rows, size = [], 0
                yield _page_batch(rows)

    return files.repartition(max(files.count(), 1)).mapInArrow(
        work, "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long")
