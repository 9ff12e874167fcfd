"""WARC archives: write pages as gzip-compressed records, and read archives in parallel byte ranges.

Each record is a gzip member of its own, so an archive can be read from any record on. The
reader gives tasks byte ranges of the files. A task looks for gzip's magic bytes from the
start of its range, accepts a place only if it decodes to a WARC header, and owns the records that
begin inside its range, reading the last one beyond the range's end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.tables import file_system, materialize, text_or_empty

MAGIC = b"\x1f\x8b\x08"
RANGE = 8 << 20
READ = 1 << 20
#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT = 0


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: an HTTP response, or a revisit without payload that names the response."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Payload-Length": len(payload),
    }
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http + payload if refers_to is None else http
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives in ``folder``; return ``path, bytes, records`` of the files.

    Of pages with equal payloads, that with the largest page_id is stored in full and the others
    refer to it. A null html is an empty payload. A page without page_id is stored in full.
    A task that runs again writes a new file; only files in the returned table belong to the result.
    """
    payload = text_or_empty("html")
    keyed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"), F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    newest = keyed.where(F.octet_length("html") >= least_revisit).groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
    refers = F.when(F.col("page_id") < F.col("newest"), F.col("newest")).alias("refers_to")
    joined = keyed.join(newest.where("n > 1").drop("n"), "digest", "left").select("page_id", "url", "html", refers)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        name, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    out.write(record(page_id, url, html.encode(), refers_to, date))
                    count += 1
            size = out.tell()
        if count:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [count]})

    return materialize(joined.mapInArrow(written, "path string, bytes long, records long"))


class Window:
    """Bytes of a file from a moving start on, read in blocks."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        block = self.file.read(READ)
        self.data += block
        return bool(block)

    def drop(self, count: int) -> None:
        self.data, self.start = self.data[count:], self.start + count


def is_record(window: Window) -> bool:
    """Does the gzip member at the window's start decode to a WARC header?"""
    while len(window.data) < 512 and window.more():
        pass
    try:
        return zlib.decompressobj(31).decompress(window.data[:512], 16).startswith(b"WARC/")
    except zlib.error:
        return False


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded records that begin in [start, end) of an archive; damaged ones are passed over."""
    window = Window(file, start)
    while window.start < end:
        at = window.data.find(MAGIC)
        if at < 0:
            window.drop(max(len(window.data) - len(MAGIC) + 1, 0))
            if not window.more():
                return
            continue
        window.drop(at)
        if window.start >= end:
            return
        if not is_record(window):
            window.drop(1)
            continue
        unpacker, parts, begin = zlib.decompressobj(31), [], window.start
        try:
            while not unpacker.eof:
                parts.append(unpacker.decompress(window.data))
                window.drop(len(window.data) - len(unpacker.unused_data))
                if not unpacker.eof and not window.more():
                    return
        except zlib.error:
            window.drop(window.start == begin)
            continue
        yield b"".join(parts)


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    return fields, rest[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")[2]


def page_of(record: str | None) -> int | None:
    return int(record[10:-1]) if record and record.startswith("<urn:page:") else None


def read_archives(spark: SparkSession, files: DataFrame, split: int = RANGE) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest`` of archives ``path, bytes``.

    Length and digest are taken from the payload where the record holds it, and from the header of
    a revisit, which has none. A payload that doesn't match its header's digest is an error.
    """
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split).cast("long"))).alias("start"))
    ranges = ranges.repartition(max(ranges.count(), 1))
    names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, place = file_system(path)
                with store.open_input_file(place) as file:
                    rows, held = [], 0
                    for data in members(file, start, start + split):
                        rows.append(row_of(*parsed(data)))
                        held += len(data)
                        if held > READ * 4:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], names)

    return ranges.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string())


def row_of(fields: dict[str, str], payload: bytes) -> tuple:
    kind, digest, size = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(fields.get("warc-payload-length", 0))
    if kind != "revisit":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and found != digest:
            raise ValueError(f"record {fields.get('warc-record-id')}: payload digest {found}, header {digest}")
        digest, size = found, len(payload)
    return page_of(fields.get("warc-record-id")), fields.get("warc-target-uri"), kind, page_of(fields.get("warc-refers-to")), payload, size, digest
