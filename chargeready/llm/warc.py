"""Write pages as WARC records in seekable Zstandard bundles, and read them back.

Records are grouped into independent Zstandard frames. A bundle ends with a seek table, a
skippable frame that lists the frames' compressed and plain sizes, so a reader reaches any
record through its frame and the offset in it without decompressing what stands before.
Of pages with equal content one is stored as a response; the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.session import reliable_checkpoint, ship_by_value

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Magic numbers of a skippable frame and of the seekable format's footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
# A response record holds what a server would send: a short head, then the page.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
LOCATION = "id long, bundle string, frame long, frame_offset long, record_offset long, record_bytes long"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arrow_uri(uri: str) -> str:
    """A URI as Spark writes it, in the form that Arrow reads."""
    return "s3://" + uri.removeprefix("s3a://") if uri.startswith("s3a://") else uri


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path there."""
    return fs.FileSystem.from_uri(arrow_uri(uri))


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One WARC record of a page, with the time of writing; a revisit has no content of its own."""
    revisit = refers_to is not None
    block = b"" if revisit else HTTP_HEAD + payload
    url = "".join(c for c in url or "" if c not in "\r\n")
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {written}", f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}", f"X-Payload-Length: {len(payload)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of the record at the start of ``data``, and the page in it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


class Bundle:
    """A bundle file being written. The file counts only once ``close`` has written its seek table."""

    def __init__(self, folder: str) -> None:
        self.path = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.zst")
        files, path = storage(self.path)
        files.create_dir(posixpath.dirname(path), recursive=True)
        self.out, self.coder = files.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.size, self.frames, self.waiting, self.held, self.places = 0, [], [], 0, []

    def add(self, page: int, data: bytes) -> None:
        self.places.append((page, len(self.frames), self.size, self.held, len(data)))
        self.waiting.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.waiting:
            frame = self.coder.compress(b"".join(self.waiting))
            self.out.write(frame)
            self.frames.append((len(frame), self.held))
            self.size, self.waiting, self.held = self.size + len(frame), [], 0

    def close(self) -> pa.RecordBatch:
        """Write the seek table and return where each record is."""
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        ids, frame, offset, inside, length = zip(*self.places, strict=True)
        columns = [pa.array(ids, pa.int64()), pa.array([self.path] * len(ids)), *(pa.array(x, pa.int64()) for x in (frame, offset, inside, length))]
        return pa.RecordBatch.from_arrays(columns, ["id", "bundle", "frame", "frame_offset", "record_offset", "record_bytes"])


def seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Offset, compressed size and plain size of each frame, from the end of a bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes, at, frames = struct.iter_unpack("<II", file.read(8 * count)), 0, []
    for packed, plain in sizes:
        frames.append((at, packed, plain))
        at += packed
    return frames


def read_frame(file: pa.NativeFile, at: int, packed: int, plain: int) -> bytes:
    file.seek(at)
    return zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=plain)


def write_bundles(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every page and return its index: ``id, bundle, frame, frame_offset, record_offset, record_bytes``.

    Of pages with equal content the one with the largest id is the response. ``folder`` is a URI or path that
    all executors reach. A task that runs twice writes new files; the index names those of the attempt that counted.
    A null page is an empty one. Ids are integers; pages without an id are left out. Repeated rows are written each.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    # Equal content is found on digests alone; the pages themselves are moved once, by their ids, which spreads a hot group.
    sums = reliable_checkpoint(rows.select("id", F.unhex(F.sha1("payload")).alias("sum")))
    kept = sums.groupBy("sum").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sums.join(kept, "sum").where("id != refers_to").select("id", "refers_to").distinct()

    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or Bundle(folder)
                bundle.add(page, record(page, url, payload, refers_to, written))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return reliable_checkpoint(rows.join(revisits, "id", "left").select("id", "url", "payload", "refers_to").mapInArrow(write, LOCATION))


def read_bundles(bundles: DataFrame) -> DataFrame:
    """All records of the bundle files in the column ``bundle``: ``id, url, type, payload_digest, payload_bytes, refers_to, payload``.

    The payload of a revisit is null. Each file is read by one task, frame by frame.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "url", "type", "payload_digest", "payload_bytes", "refers_to", "payload"]
        page = lambda name: int(name[len("<urn:page:") : -1])
        for batch in batches:
            for path in batch["bundle"].to_pylist():
                files, local = storage(path)
                with files.open_input_file(local) as file:
                    for frame in seek_table(file):
                        data, start, rows = read_frame(file, *frame), 0, []
                        while start < len(data):
                            end = data.index(b"\r\n\r\n", start) + 4
                            h, _ = parse(data[start:end])
                            stop = end + int(h["Content-Length"])
                            revisit = h["WARC-Type"] == "revisit"
                            payload = None if revisit else data[end + len(HTTP_HEAD) : stop]
                            found = h["WARC-Payload-Digest"].removeprefix("sha1:")
                            if not revisit and digest(payload) != found:
                                raise ValueError(f"the content of page {h['WARC-Record-ID']} in {path} doesn't match its digest")
                            rows.append((page(h["WARC-Record-ID"]), h["WARC-Target-URI"], h["WARC-Type"], found, int(h["X-Payload-Length"]), page(h["WARC-Refers-To"]) if revisit else None, payload))
                            start = stop + 4
                        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    files = bundles.select("bundle").distinct()
    # The short list of files would else end up in one task.
    return files.repartitionByRange(max(1, files.count()), "bundle").mapInArrow(read, "id long, url string, type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def read_record(location: dict) -> tuple[dict[str, str], bytes]:
    """Headers and content of one record, from its row of the index: only its frame is read and decompressed."""
    files, path = storage(location["bundle"])
    with files.open_input_file(path) as file:
        data = read_frame(file, *seek_table(file)[location["frame"]])
    return parse(data[location["record_offset"] :][: location["record_bytes"]])


ship_by_value(__name__)
