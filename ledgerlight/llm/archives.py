"""WARC archives of web pages with a two-level capture index.

Pages are written as WARC records, one gzip member each, so any record can be
read on its own. Captures are sorted by URL key (host labels reversed, so a
site's pages lie together) and written as index files of compressed blocks.
Each index file ends with its block directory: every block's first key and
place. A look-up searches the files' first keys, then one directory, then reads
a single block and, from it, the byte range of the record.

Tasks read and write the shared folder through pyarrow's file systems. Every
attempt of a task writes files under new names and returns their names with its
rows; what a lost or repeated attempt has left is never referred to.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ledgerlight.session import checkpoint_dir, ship_package, work_dir

ARCHIVE_BYTES = 64 << 20
BLOCK_LINES = 1000
# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000

CAPTURES = "url_key binary, file string, offset long, length long"


def url_key(url: str | None, page_id: int | None) -> bytes:
    """Sort key of a capture: reversed host, path and query, then the page's id."""
    text = _visible(url)
    try:
        parts = urlsplit(text)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
        text = f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:  # no valid host or port: the whole text is the key
        pass
    return f"{text} {page_id}".encode()


def _visible(url: str | None) -> str:
    """A URL that fits a header line: white space and control characters percent-encoded."""
    return re.sub(r"[\s\x00-\x20\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else os.path.normpath(folder))


def _gzip(data: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC response record, or a revisit record without payload that refers to another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_visible(url)}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Page id, type, reference, payload size and digest of a record, and the payload a response holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: None if fields.get(name, "None>").endswith("None>") else int(fields[name][10:-1])
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files; returns where each capture lies.

    Null html is an empty payload. Of pages with equal payloads of at least
    REVISIT_BYTES, the one with the largest id holds it and the others refer to
    it; rows that repeat that id hold it too.
    """
    spark = pages.sparkSession
    ship_package(spark)
    own = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    own = own.withColumn("digest", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha2("html", 256)))
    # Written rather than checkpointed: the files' size lets Spark broadcast a small table.
    repeated = work_dir(spark, "repeated-payloads")
    holders = own.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    holders.where("n > 1 AND holder IS NOT NULL").select("digest", "holder").write.parquet(repeated)
    own = own.join(spark.read.parquet(repeated), "digest", "left")
    own = own.select("page_id", "url", "html", F.expr("nullif(holder, page_id)").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name, out, at = "", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c for c in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                page = page_id.as_py()
                data = _gzip(record(page, url.as_py(), html.as_py(), refers_to.as_py(), date))
                out.write(data)
                rows.append((url_key(url.as_py(), page), name, at, len(data)))
                at += len(data)
            yield _batch(rows, ["url_key", "file", "offset", "length"])
        if out:
            out.close()

    return own.mapInArrow(run, CAPTURES).checkpoint()


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"url_key": pa.binary(), "first_key": pa.binary(), "file": pa.string(), "record_type": pa.string()}
    kinds |= {"payload_digest": pa.string(), "payload": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    arrays = [pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


class CaptureIndex:
    """Index files in ``folder`` and, in memory, the first key and directory place of each."""

    def __init__(self, folder: str, files: list[tuple[bytes, str, int, int]]):
        self.folder = folder
        self.files = sorted(files)
        self._directory: tuple = (None, [])
        self._block: tuple = (None, [])

    def _read(self, name: str, offset: int, length: int) -> list[bytes]:
        store, path = _open(self.folder)
        with store.open_input_file(f"{path}/{name}") as f:
            return zlib.decompress(f.read_at(length, offset), 31).split(b"\n")

    def find(self, key: bytes) -> list[tuple[bytes, str, int, int]]:
        """All captures with a key: (key, archive file, offset, length)."""
        found = []
        # Equal keys may run on over several blocks and files.
        first = max(bisect_left(self.files, (key,)) - 1, 0)
        for _, name, at, size in self.files[first : bisect_right(self.files, key, key=lambda f: f[0])]:
            if self._directory[0] != name:
                lines = [line.rsplit(b"\t", 2) for line in self._read(name, at, size)]
                self._directory = name, [(k, int(o), int(n)) for k, o, n in lines]
            blocks = self._directory[1]
            start = max(bisect_left(blocks, (key,)) - 1, 0)
            for _, offset, length in blocks[start : bisect_right(blocks, key, key=lambda b: b[0])]:
                if self._block[0] != (name, offset):
                    lines = [line.rsplit(b"\t", 3) for line in self._read(name, offset, length)]
                    self._block = (name, offset), [(k, f.decode(), int(o), int(n)) for k, f, o, n in lines]
                lines = self._block[1]
                found += lines[bisect_left(lines, (key,)) : bisect_right(lines, key, key=lambda x: x[0])]
        return found

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "files": self.files, "_directory": (None, []), "_block": (None, [])}


def write_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort ``captures`` by key into index files; only one row per file comes to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, at, directory, lines = f"captures-{uuid.uuid4().hex}.cdx.gz", 0, [], []
        out = None

        def flush() -> int:
            data = _gzip(b"\n".join(lines))
            out.write(data)
            directory.append(b"%b\t%d\t%d" % (lines[0].rsplit(b"\t", 3)[0], at, len(data)))
            lines.clear()
            return at + len(data)

        for batch in batches:
            for key, file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                lines.append(b"%b\t%b\t%d\t%d" % (key, file.encode(), offset, length))
                if len(lines) == BLOCK_LINES:
                    at = flush()
        if out:
            at = flush() if lines else at
            data = _gzip(b"\n".join(directory))
            out.write(data)
            out.close()
            yield _batch([(directory[0].rsplit(b"\t", 2)[0], name, at, len(data))], ["first_key", "file", "offset", "length"])

    # The place breaks ties, so one key's many captures may spread over files.
    order = ["url_key", "file", "offset"]
    ranged = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    files = ranged.mapInArrow(run, "first_key binary, file string, offset long, length long").collect()
    return CaptureIndex(folder, [(bytes(r[0]), r[1], r[2], r[3]) for r in files])


def look_up(wanted: DataFrame, index: CaptureIndex) -> DataFrame:
    """Captures of the pages in ``wanted`` (``page_id``, ``url``); repeated rows ask once."""
    ship_package(wanted.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist(), strict=True)
            yield _batch([(url_key(url, page),) for url, page in rows], ["url_key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c for key in batch.column("url_key").to_pylist() for c in index.find(key)]
            yield _batch(found, ["url_key", "file", "offset", "length"])

    asked = wanted.select("page_id", "url").mapInArrow(keys, "url_key binary").distinct()
    # In key order a task meets each block once.
    return asked.repartitionByRange("url_key").sortWithinPartitions("url_key").mapInArrow(search, CAPTURES)


def read_records(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records at ``captures``, read by byte range: identity, type, payload size and digest, payload."""
    fields = [("page_id", LongType()), ("payload_bytes", LongType()), ("payload_digest", StringType())]
    fields += [("record_type", StringType()), ("refers_to", LongType())] + [("payload", BinaryType())] * with_payload
    names = [n for n, _ in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, file = None, None
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, len(batch), 256)):
                rows = []
                for own, offset, length in zip(*(part.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                    if own != name:
                        name, file = own, store.open_input_file(f"{path}/{own}")
                    found = parse_record(zlib.decompress(file.read_at(length, offset), 31))
                    rows.append(tuple(found[n] for n in names))
                yield _batch(rows, names)

    schema = StructType([StructField(n, t) for n, t in fields])
    # Each archive, of bounded size, is read by one task from front to back.
    return captures.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(run, schema)


def archive_round_trip(pages: DataFrame, with_payload: bool = False) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, index them, and read every page back by its URL.

    One row per row of ``pages``: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (SHA-1), ``record_type``, ``refers_to`` and, if asked
    for, ``payload`` (null for revisits). Null URLs and ids are kept as such.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    folder = work_dir(spark, "archives")
    index = write_index(write_archives(pages, folder), folder)
    return read_records(look_up(pages, index), folder, with_payload)
