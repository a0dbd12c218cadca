"""Read web archives that are packaged in ZIP files, and package pages that way.

A package holds WARC members and their indexes, both stored uncompressed (in a
``.warc.gz`` each record is a gzip member of its own). So a record is a byte range of the
package: the reader parses the ZIP directory, follows the index and reads just
those ranges. Nothing is extracted, and one large package is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import sliced, stored

WARC, INDEX = "archive/data.warc.gz", "indexes/data.cdx"
#: Bytes of neighbouring records that are read at once.
RANGE_BYTES = 4 << 20
#: Ranges are dealt out to this many tasks at most.
MOST_TASKS = 100_000
#: A package is closed when it exceeds this.
PACKAGE_BYTES = 1 << 30
GZIP, GZIP_MARK = 16 + zlib.MAX_WBITS, b"\x1f\x8b"
STORED, UNKNOWN_16, UNKNOWN_32 = 0, 0xFFFF, 0xFFFFFFFF
RECORD_SCHEMA = ("archive string, offset long, record_id string, record_type string, target_uri string, "
                 "refers_to string, payload_digest string, payload_bytes long, payload binary")

ReadAt = Callable[[int, int], bytes]


@dataclass(frozen=True)
class Member:
    """A file in a package: ``size`` bytes behind its own header, which is at ``header``."""

    name: str
    method: int
    header: int
    size: int

    def data_offset(self, read_at: ReadAt) -> int:
        return self.header + 30 + sum(struct.unpack("<HH", read_at(self.header + 26, 4)))


def _directory(read_at: ReadAt, size: int) -> tuple[int, int]:
    """(offset, length) of the central directory, from the ZIP64 end record where there is one."""
    tail_at = max(0, size - 22 - UNKNOWN_16)
    tail = read_at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    entries = struct.unpack_from("<H", tail, end + 10)[0]
    if UNKNOWN_32 in (length, offset) or entries == UNKNOWN_16:
        locator = read_at(tail_at + end - 20, 20)
        if locator[:4] == b"PK\6\7":
            record = read_at(struct.unpack_from("<Q", locator, 8)[0], 56)
            length, offset = struct.unpack_from("<QQ", record, 40)
    return offset, length


def members(read_at: ReadAt, size: int) -> list[Member]:
    """The files of a ZIP package of ``size`` bytes, ZIP64 packages included."""
    start, length = _directory(read_at, size)
    directory, at, found = read_at(start, length), 0, []
    while at < length:
        if directory[at:at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        stored, full = struct.unpack_from("<II", directory, at + 20)
        names, extras, comment = struct.unpack_from("<HHH", directory, at + 28)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + names].decode("utf-8", "replace")
        extra, at = at + 46 + names, at + 46 + names + extras + comment
        while extra + 4 <= at - comment:
            kind, own = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{own // 8}Q", directory, extra + 4))
                full = next(wide) if full == UNKNOWN_32 else full
                stored = next(wide) if stored == UNKNOWN_32 else stored
                header = next(wide) if header == UNKNOWN_32 else header
            extra += 4 + own
        found.append(Member(name, method, header, stored))
    return found


def record_ranges(read_at: ReadAt, size: int) -> Iterator[tuple[int, int]]:
    """(offset, length) of runs of records; a WARC member without a stored index is one run."""
    found = members(read_at, size)
    stored = {m.name: m for m in found if m.method == STORED}
    for warc in found:
        name = warc.name
        if not name.endswith((".warc.gz", ".warc")):
            continue
        if name not in stored:
            raise ValueError(f"{name} is compressed by the package, so its records have no byte ranges")
        index = stored.get(name.replace("archive/", "indexes/").split(".warc")[0] + ".cdx")
        start, data = 0, warc.data_offset(read_at)
        for line in read_at(index.data_offset(read_at), index.size).splitlines() if index else []:
            offset, length = map(int, line.split()[-2:])
            if offset + length - start >= RANGE_BYTES:
                yield data + start, offset + length - start
                start = offset + length
        if start < warc.size:
            yield data + start, warc.size - start


def _unzipped(read_at: ReadAt, start: int, length: int) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each gzip member in a range."""
    at, rest, end = start, b"", start + length
    while at < end or rest:
        offset, unzip, content = at - len(rest), zlib.decompressobj(GZIP), []
        while not unzip.eof:
            if not rest:
                rest = read_at(at, min(RANGE_BYTES, end - at))
                at += len(rest)
                if not rest:
                    raise ValueError("a record ends too early")
            content.append(unzip.decompress(rest))
            rest = unzip.unused_data
        yield offset, b"".join(content)


def _plain(read_at: ReadAt, start: int, length: int) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each uncompressed record in a range, told apart by their stated lengths."""
    at, end, data, used = start, start + length, b"", 0

    def have(size: int) -> bool:
        """Make the next ``size`` bytes available, if the range has as many."""
        nonlocal data, used
        if len(data) - used < size:
            known = at + len(data) - used
            data = data[used:] + read_at(known, min(max(RANGE_BYTES, at + size - known), end - known))
            used = 0
        return len(data) - used >= size

    while at < end:
        while (stop := data.find(b"\r\n\r\n", used)) < 0:
            if not have(len(data) - used + 1):
                raise ValueError("a record ends too early")
        size = stop + 4 - used
        size += int(_fields(data[used:stop])["content-length"])
        if not have(size):
            raise ValueError("a record ends too early")
        yield at, data[used:used + size]
        used, at = used + size + 4, at + size + 4


def _fields(head: bytes) -> dict[str, str]:
    """Header fields of a WARC record by their lower-cased names."""
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in fields.items()}


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Lower-cased header fields of a WARC record, and its payload without the HTTP header."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[:int(fields["content-length"])]
    return fields, block.partition(b"\r\n\r\n")[2] if "http" in fields.get("content-type", "") else block


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(uri: str) -> tuple[ReadAt, int]:
    system, path = fs.FileSystem.from_uri(uri)
    file = system.open_input_file(path)
    return (lambda offset, length: file.read_at(length, offset)), file.size()


def records(archives: DataFrame) -> DataFrame:
    """Every WARC record of the packages named in column ``archive`` (URIs all executors can open).

    Returns ``archive, offset, record_id, record_type, target_uri, refers_to,
    payload_digest, payload_bytes, payload``. Digest and length of a response
    are those of the payload read; a revisit has no payload and states those of
    the page it repeats. Missing fields are null. Packages without records
    give no rows; a damaged one stops the run, and so does one that compresses
    its WARC members as a whole.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            for archive in batch.column(0).to_pylist():
                ranges = list(record_ranges(*_opened(archive)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([archive] * len(ranges), pa.string()),
                     *(pa.array([r[k] for r in ranges], pa.int64()) for k in (0, 1))], names=["archive", "start", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            for archive, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                read_at, _ = _opened(archive)
                rows = []
                split = _unzipped if read_at(start, 2) == GZIP_MARK else _plain
                for offset, content in split(read_at, start, length):
                    fields, payload = parse_record(content)
                    kind = fields.get("warc-type")
                    stated = (fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                              int(fields["payload-length"]) if "payload-length" in fields else None, None)
                    rows.append((archive, offset, fields.get("warc-record-id"), kind, fields.get("warc-target-uri"),
                                 fields.get("warc-refers-to"),
                                 *(stated if kind == "revisit" else (digest(payload), len(payload), payload))))
                yield _batch(rows)

    ranges = archives.select("archive").mapInArrow(locate, "archive string, start long, length long")
    ranges = stored(ranges, "ranges")
    return ranges.repartition(min(ranges.count(), MOST_TASKS) or 1).mapInArrow(read, RECORD_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    types = [text, number, text, text, text, text, text, number, pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


class _Package:
    """A ZIP package under construction; its name is new for every attempt."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(self.uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self, "w", zipfile.ZIP_STORED)
        self.warc = self.zip.open(WARC, "w", force_zip64=True)
        self.size, self.index = 0, []

    def write(self, data: bytes) -> int:
        self.stream.write(data)
        return len(data)

    def flush(self) -> None:
        self.stream.flush()

    def add(self, key: str, record: bytes) -> None:
        zipped = zlib.compress(record, 6, GZIP)
        self.warc.write(zipped)
        self.index.append(f"{key} {self.size} {len(zipped)}\n")
        self.size += len(zipped)

    def close(self) -> str:
        self.warc.close()
        self.zip.writestr(INDEX, "".join(self.index))
        self.zip.close()
        self.stream.close()
        return self.uri


def _record(record_id: str, url: str | None, date: str, payload: bytes, sha1: str, first: str | None) -> bytes:
    lines = [f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{sha1}", f"Payload-Length: {len(payload)}"]
    lines += [f"WARC-Target-URI: {' '.join(url.split())}"] if url else []
    lines += [f"WARC-Refers-To: {first}"] if first else []
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if first else payload)
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"


def package_pages(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as WARC records into ZIP packages under ``folder``.

    Of pages with equal content of at least ``least_bytes`` bytes, the one with
    the largest id is stored as a response and the others as revisits of it.
    Null html is an empty page; rows with the same largest id are all stored; a
    page without an id is stored unless one with an id has the same content.
    Record ids are ``<urn:page:ID>``. Returns the packages' URIs (``archive``);
    a package that a lost task left unfinished is not among them.
    """
    content = pages.select(F.col("page_id").cast("long"), "url",
                           F.coalesce("html", F.lit("")).cast("binary").alias("html")).withColumn("sha1", F.sha1("html"))
    first = content.where(F.length("html") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("first"))
    content = content.join(first, "sha1", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in sliced(batches):
            for page_id, url, html, sha1, latest in zip(*batch.columns):
                package = package or _Package(folder)
                page, latest = page_id.as_py(), latest.as_py()
                name, sha1 = f"<urn:page:{page}>", base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                again = f"<urn:page:{latest}>" if latest is not None and latest != page else None
                package.add(name, _record(name, url.as_py(), date, html.as_py(), sha1, again))
                if package.size > PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        done += [package.close()] if package else []
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["archive"])

    return content.select("page_id", "url", "html", "sha1", "first").mapInArrow(run, "archive string")
