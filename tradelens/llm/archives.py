"""Web archives (WARC): writing, making them seekable, and reading them.

``write`` serialises pages, one archive for each task, as one gzip stream:
quick to write, but a reader must inflate everything before a record to reach
it. ``normalise`` reads such a stream once, from front to back, and writes each
record as a gzip member of its own, beside an index of where each begins. From
then on any record can be read alone. Archives are read and written through
``pyarrow.fs``, so they may lie wherever it reaches: a mounted folder, HDFS or
an object store. A file appears under its name only when it is complete, so a
task that is run again leaves no half-written archive.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.shared import read_table, stored
from tradelens.session import new_run_id, shared_path

#: Payloads from this size are stored once; later equal ones refer to the first.
REVISIT_BYTES = 100
CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STREAM, SEEKABLE, INDEX = ".stream.warc.gz", ".warc.gz", ".idx"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the store that Spark means by it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


class _Whole:
    """A binary file that takes its name only when all of it is written."""

    def __init__(self, uri: str):
        self.store, self.path = _place(uri)
        self.store.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"

    def __enter__(self):
        self.out = self.store.open_output_stream(self.part, compression=None)
        return self.out

    def __exit__(self, kind, *_):
        self.out.close()
        if kind is None:
            self.store.move(self.part, self.path)
        else:
            self.store.delete_file(self.part)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record around a page's HTTP response; a revisit has its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    name = lambda i: f"<urn:page:{'none' if i is None else i}>"
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives below ``folder``; returns their ``path``s.

    Of equal payloads of at least ``revisit_bytes`` bytes, that with the
    smallest page id is a response and the others revisit it. Rows that repeat
    both id and payload are all responses. A null page is an empty payload.
    """
    folder = qualified(pages.sparkSession, folder)
    full = pages.select(F.col("page_id").cast("bigint"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("body"))
    full = full.withColumn("digest", F.sha2("body", 256))
    first = (full.where(F.octet_length("body") >= revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = full.join(first, "digest", "left").select(
        "page_id", "url", "body", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}{STREAM}"
        with _Whole(path) as out:
            press = zlib.compressobj(1, wbits=31)
            while batch is not None:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(press.compress(record(*row)))
                batch = next(batches, None)
            out.write(press.flush())
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return stored(marked.mapInArrow(run, "path string"), "archives")


class Inflated:
    """Reads a gzip file, of one member or many, as one stream of bytes, a chunk at a time."""

    def __init__(self, file):
        self.file, self.left, self.held = file, b"", bytearray()
        self.gz = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        while True:
            data = self.left or self.file.read(CHUNK)
            self.left = b""
            if not data:
                if not self.gz.eof and (new := self.gz.decompress(b"", CHUNK * 16)):
                    self.held += new
                    return True
                if self.held and not self.gz.eof:
                    raise EOFError("the gzip stream ends early")
                return False
            if self.gz.eof:
                self.gz = zlib.decompressobj(wbits=31)
            new = self.gz.decompress(data, CHUNK * 16)
            self.left = self.gz.unconsumed_tail or self.gz.unused_data
            if new:
                self.held += new
                return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes up to and with ``mark``; None at the end of the file."""
        seen = 0
        while (at := self.held.find(mark, seen)) < 0:
            seen = max(0, len(self.held) - len(mark) + 1)
            if not self._more():
                if self.held.strip():
                    raise EOFError("the archive ends within a record")
                return None
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.held) < n:
            if not self._more():
                raise EOFError("the archive ends within a record")
        out = bytes(self.held[:n])
        del self.held[:n]
        return out


def headers(head: bytes) -> dict[str, str]:
    """Named fields of a record's head, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def records(stream: Inflated) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and full bytes of each record of a stream."""
    while (head := stream.until(b"\r\n\r\n")) is not None:
        fields = headers(head.lstrip(b"\r\n"))
        yield fields, head.lstrip(b"\r\n") + stream.take(int(fields["content-length"]) + 4)


def normalise(paths: DataFrame) -> DataFrame:
    """Rewrite each archive of ``paths`` with a gzip member for each record.

    The new archive lies beside the old one, with an index of one line for each
    record: its name, offset and length. Returns the new ``path``s. An archive
    that ends early is an error. Memory is bounded by the largest record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                new, at = path.removesuffix(STREAM) + SEEKABLE, 0
                store, name = _place(path)
                with store.open_input_stream(name, compression=None) as file, _Whole(new) as out, _Whole(new + INDEX) as index:
                    for fields, whole in records(Inflated(file)):
                        press = zlib.compressobj(6, wbits=31)
                        member = press.compress(whole) + press.flush()
                        out.write(member)
                        index.write(json.dumps([fields["warc-record-id"], at, len(member)]).encode() + b"\n")
                        at += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([new])], ["path"])

    return stored(_each(paths).mapInArrow(run, "path string"), "archives")


def _each(paths: DataFrame) -> DataFrame:
    """``paths`` dealt to about as many tasks; a number of partitions keeps Spark from merging such small ones."""
    return paths.repartition(max(1, paths.count()), "path")


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "none" else int(number)


def read(paths: DataFrame) -> DataFrame:
    """The records of seekable archives, each reached through the index and inflated alone.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256, of
    the bytes found for responses), ``record_type``, ``refers_to`` and ``url``.
    """

    def rows(path: str) -> Iterator[tuple]:
        store, name = _place(path)
        with store.open_input_file(name) as file, store.open_input_stream(name + INDEX, compression=None) as index:
            for line in index.read().splitlines():
                _, at, size = json.loads(line)
                head, _, rest = zlib.decompress(file.read_at(size, at), wbits=31).partition(b"\r\n\r\n")
                http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                fields = headers(head)
                whole = fields["warc-type"] == "response"
                yield (_page(fields["warc-record-id"]), len(payload) if whole else int(headers(http)["content-length"]),
                       hashlib.sha256(payload).hexdigest() if whole else fields["warc-payload-digest"].removeprefix("sha256:"),
                       fields["warc-type"], None if whole else _page(fields["warc-refers-to"]), fields["warc-target-uri"])

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held = []
                for row in rows(path):
                    held.append(row)
                    if len(held) == 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    return _each(paths).mapInArrow(
        run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the stored pages below the shared folder, make the archives seekable and list their records."""
    folder = shared_path(spark, "llm", f"warc-{new_run_id()}")
    return read(normalise(write(read_table(spark, base_dir, "pages"), folder)))
