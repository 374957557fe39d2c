"""Web archives in seekable Zstandard bundles.

A bundle is an ordinary ``.warc.zst`` file: independent Zstandard frames of
several WARC records each.  Behind them stand two skippable frames that plain
readers pass over.  The first maps record ids to a frame and an offset within
it; the last is the seek table of the Zstandard seekable format, which gives the
sizes of all frames.  A record is therefore read by decompressing one frame.

Payloads that repeat are stored once: the record with the smallest page id is
the response and the others are revisits that name it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.token_shards import open_store

FRAME_BYTES = 1 << 20
# Shorter payloads are always stored.
MIN_SHARED_BYTES = 100
RECORD_ID = "urn:page:"

_SKIPPABLE = 0x184D2A5E
_INDEX_FRAME = 0x184D2A5D
_SEEKABLE_MAGIC = 0x8F92EAB1
_INDEX_MAGIC = b"WARCIDX1"
_ENTRY = struct.Struct("<qIQ")


class BundleWriter:
    """Writes records to one bundle, a frame at a time."""

    def __init__(self, out):
        self.out = out
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.index: list[tuple[int, int, int]] = []
        self.pending: list[bytes] = []
        self.size = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        if page_id is not None:
            self.index.append((page_id, len(self.frames), self.size))
        self.pending.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.pending))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.pending, self.size = [], 0

    def close(self) -> None:
        if self.pending:
            self._end_frame()
        index = _INDEX_MAGIC + b"".join(_ENTRY.pack(*entry) for entry in sorted(self.index))
        self.out.write(struct.pack("<II", _INDEX_FRAME, len(index)) + index)
        self.frames.append((len(index) + 8, 0))
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads a bundle in order, or single records by page id."""

    def __init__(self, path: str):
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.starts, self.sizes, at = [], [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.starts.append(at)
            self.sizes.append(packed)
            at += packed
        index = self.file.read_at(self.sizes[-1], self.starts[-1])[8 + len(_INDEX_MAGIC):]
        self.index = {page: (frame, offset) for page, frame, offset in _ENTRY.iter_unpack(index)}
        self.n_frames = count - 1

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(self.sizes[number], self.starts[number]))

    def record(self, page_id: int) -> tuple[dict[str, str], bytes]:
        """Headers and payload of one record, from its frame alone."""
        number, offset = self.index[page_id]
        headers, content, _ = parse_record(self.frame(number), offset)
        return headers, http_payload(content)

    def records(self, number: int) -> Iterator[tuple[dict[str, str], bytes]]:
        """Headers and payload of every record of one frame."""
        data, at = self.frame(number), 0
        while at < len(data):
            headers, content, at = parse_record(data, at)
            yield headers, http_payload(content)


def format_record(headers: list[tuple[str, str]], content: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(content)))])
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + content + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and content of the record at ``at``, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    begin, size = end + 4, int(headers["Content-Length"])
    return headers, data[begin:begin + size], begin + size + 4


def http_response(payload: bytes) -> bytes:
    """The page as a server's answer, which is what readers expect in a response record."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload


def http_payload(content: bytes) -> bytes:
    """What follows the header block of an answer; nothing for records without one."""
    return content.partition(b"\r\n\r\n")[2]


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload``, its ``digest`` and ``first_id``, the page that a repeat refers to.

    Digests are counted before they are joined back, so a payload that very many
    pages share is one row there.
    """
    payload = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    shared = pages.select(pages["page_id"].cast("long").alias("page_id"), F.sha2(payload.cast("binary"), 256).alias("digest"),
                          F.octet_length(payload).alias("size")) \
        .where(f"size >= {MIN_SHARED_BYTES} and page_id is not null") \
        .groupBy("digest").agg(F.min("page_id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(shared.withColumnRenamed("digest", "shared_digest"), F.col("digest") == F.col("shared_digest"), "left")
    return joined.select("page_id", "url", "payload", "digest",
                         F.when(F.col("page_id") > F.col("low"), F.col("low")).alias("first_id"))


def _page_record(page_id: int | None, url: str | None, payload: str, digest: str, first_id: int | None) -> bytes:
    content = payload.encode("utf-8", "surrogatepass")
    target = "".join(c for c in url or "" if c > " ")
    headers = [("WARC-Type", "response" if first_id is None else "revisit"),
               ("WARC-Record-ID", f"<{RECORD_ID}{page_id if page_id is not None else uuid.uuid4()}>"),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", target or "about:blank"),
               ("WARC-Payload-Digest", f"sha256:{digest}"), ("Payload-Length", str(len(content)))]
    if first_id is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", f"<{RECORD_ID}{first_id}>")]
        return format_record(headers, b"")
    return format_record([*headers, ("Content-Type", "application/http; msgtype=response")], http_response(content))


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    ``folder`` must be shared by all executors.  A null page is an empty payload.
    Rows without an id are stored under a random one and never merged; rows with
    equal ids and payloads are all stored in full.  An empty table writes nothing.
    Returns ``file`` and ``n_records`` of every bundle; every evaluation writes
    anew, so checkpoint or store the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        name, writer, count = f"{uuid.uuid4().hex}.warc.zst", None, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    writer = BundleWriter(store.open_output_stream(f"{base}/{name}", compression=None))
                writer.add(row[0], _page_record(*row))
                count += 1
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [count]})

    return mark_revisits(pages).mapInArrow(run, "file string, n_records long")


def _describe(headers: dict[str, str], payload: bytes) -> dict:
    def page(name: str) -> int | None:
        number = headers[name].strip("<>").removeprefix(RECORD_ID)
        return int(number) if number.removeprefix("-").isdigit() else None

    revisit = headers["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": int(headers["Payload-Length"]) if revisit else len(payload),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
        else hashlib.sha256(payload).hexdigest(),
        "record_type": headers["WARC-Type"],
        "refers_to": page("WARC-Refers-To") if revisit else None,
        "url": headers["WARC-Target-URI"],
    }


def read_bundles(bundles: DataFrame, folder: str) -> DataFrame:
    """A row for every record of the bundles.

    Digest and size of stored payloads are taken from the payload; revisits keep
    those that were noted when they were written.
    """
    files = bundles.select("file").repartition(bundles.sparkSession.sparkContext.defaultParallelism * 4, "file")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                bundle = BundleReader(f"{folder}/{name}")
                for frame in range(bundle.n_frames):
                    rows = [_describe(headers, payload) for headers, payload in bundle.records(frame)]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    return files.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                 "refers_to long, url string")
