"""Web archives with one Zstandard frame per record.

An archive starts with a skippable frame that holds the dictionary of all its
frames. Pages with the same payload are stored once; the others are revisit
records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import run_folder
from adpulse.sources.scratch import stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
ARCHIVE_BYTES = 128 << 20
READ_BYTES = 128 << 10
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of the page ``refers_to``, which keeps
    the HTTP header with the payload's length but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Date", DATE)]
    if page_id is not None:
        fields.append(("WARC-Record-ID", f"<urn:page:{page_id}>"))
    if url:
        fields.append(("WARC-Target-URI", "".join(url.split())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http;msgtype=response"),
               ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def headers(data: bytes, first: str) -> dict[str, str]:
    lines = data.decode().split("\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"expected {first}, found {lines[0][:40]!r}")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def parse(data: bytes) -> dict:
    """Fields of a record; raises ValueError if a length, a header or the
    payload's digest is wrong."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = headers(head, "WARC/1.")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a block of {len(rest) - 4} bytes is declared as {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(headers(http, "HTTP/")["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields.get('warc-record-id')} does not match its length and digest")
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": page("warc-refers-to"),
            "payload_bytes": size, "payload_digest": digest, "payload": payload if kind == "response" else None}


class ArchiveWriter:
    """Writes records to archives of about ``ARCHIVE_BYTES`` in one folder."""

    def __init__(self, folder: str, prefix: str):
        self.fs, self.folder = pafs.FileSystem.from_uri(folder)
        self.prefix, self.files, self.file, self.sample = prefix, [], None, []

    def add(self, data: bytes) -> None:
        if self.file:
            self._write(data)
            return
        self.sample.append(data)
        if sum(map(len, self.sample)) >= SAMPLE_BYTES:
            self._open()

    def _open(self) -> None:
        """Starts an archive with a dictionary made from its first records."""
        import zstandard

        try:
            words = zstandard.train_dictionary(DICTIONARY_BYTES, self.sample, k=256, d=8).as_bytes()
        except zstandard.ZstdError:  # too few records to train on
            words = b"".join(self.sample)[-DICTIONARY_BYTES:]
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
        name = f"{self.prefix}-{len(self.files):04d}.warc.zst"
        self.files.append([name, 0])
        self.file = self.fs.open_output_stream(f"{self.folder}/{name}", compression=None)
        self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
        for data in self.sample:
            self._write(data)
        self.sample = []

    def _write(self, data: bytes) -> None:
        self.file.write(self.packer.compress(data))
        self.files[-1][1] += 1
        if self.file.tell() >= ARCHIVE_BYTES:
            self.file.close()
            self.file = None

    def close(self) -> list[list]:
        if self.sample:
            self._open()
        if self.file:
            self.file.close()
        return self.files


def read_archive(fs: pafs.FileSystem, path: str) -> Iterator[dict]:
    """Records of one archive, holding one of them at a time."""
    import zstandard

    with fs.open_input_stream(path, compression=None) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary")
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
        data = file.read(READ_BYTES)
        while data:
            frame, parts = opener.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(READ_BYTES)
            yield parse(b"".join(parts))
            data = data or file.read(READ_BYTES)


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html) and returns the
    archives: path and records.

    ``folder`` must be one that all executors reach. Of pages with the same
    payload (html in UTF-8; null counts as empty) the one with the largest
    page_id is the response. Rows without a page_id, and rows that repeat that
    largest one, are responses too. An archive counts once the task that wrote
    it has ended well, so tasks may run again.
    """
    fs, path = pafs.FileSystem.from_uri(folder)
    fs.create_dir(path)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = pages.groupBy("sha1").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = pages.join(shared, "sha1", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("newest"), F.col("newest")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        writer = ArchiveWriter(folder, f"pages-{task.partitionId():05d}-{task.taskAttemptId()}")
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                writer.add(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py()))
        if files := writer.close():
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in files]), pa.array([k for _, k in files])], ["path", "records"])

    return stored(rows.mapInArrow(run, "path string, records long"), "archives")


def read_pages(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives (path): page_id, url, record_type, refers_to,
    payload_bytes and payload_digest (both of the full payload) and payload
    (null for revisits, or without ``payloads``). Damaged archives raise."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            for found in read_archive(*pafs.FileSystem.from_uri(path)):
                size += len(found["payload"] or b"")
                rows.append(found if payloads else found | {"payload": None})
                if size > 4 << 20 or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    count = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return archives.select("path").repartition(count).mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Writes the pages to archives in the cluster's shared folder and reads
    them back."""
    return read_pages(write_pages(pages, run_folder(pages.sparkSession, "warc")), payloads=False).drop("payload")
