"""WARC records in ZIP packages, read by byte ranges without unpacking.

A package holds a WARC file and its index as stored ZIP members. Each record is
its own gzip member of the WARC file, so a reader needs only the ZIP directory at
the package's end, the index, and the ranges of the records it wants. Packages live
in any file system that pyarrow opens, such as a shared mount or an object store.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipwise.llm.arrow_columns import bounded_slices, utf8_bytes

PACKAGE_BYTES = 16 << 20
READ_BYTES = 4 << 20
MIN_SHARED_PAYLOAD = 100
WARC_NAME, INDEX_NAME = "archive/data.warc.gz", "indexes/data.cdx"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
ZIP64_EXTRA = 1
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, digest string, payload binary"


def open_store(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a folder or file; Hadoop's names for S3 are understood."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def record_id(page_id: int | None) -> str:
    """A page's number as a record id; the page without a number has one of its own."""
    return f"<{uuid.UUID(int=1 << 64 if page_id is None else page_id % (1 << 64)).urn}>"


def page_number(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>")).int
    return None if number >> 64 else number - (number >> 63 << 64)


def format_record(page_id, url, payload: bytes, digest: str, refers_to, date: str = UNKNOWN_DATE) -> bytes:
    """A response with its payload, or a revisit that names the response with the same one."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": IDENTICAL}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode("utf-8", "replace")
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """Values of one row of ``RECORDS``; a revisit has the payload's size and digest but not the payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    url, refers_to = fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To")
    if url is not None:
        url = url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return (page_number(fields["WARC-Record-ID"]), url, fields["WARC-Type"],
            page_number(refers_to) if refers_to else None,
            int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            payload if refers_to is None else None)


def _package(store: FileSystem, folder: str, records: list[bytes]) -> str:
    """Write packed records and their index; the path of the new package."""
    index, at = [], 0
    for packed in records:
        index.append(f"{at} {len(packed)}\n")
        at += len(packed)
    # A name of its own for each attempt: a repeated task never meets the files of the one that failed.
    path = f"{folder}/{uuid.uuid4().hex}.zip"
    with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(WARC_NAME, b"".join(records))
        package.writestr(INDEX_NAME, "".join(index))
    return path


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to new packages below ``folder``; returns their paths.

    Pages with equal payloads of at least ``MIN_SHARED_PAYLOAD`` bytes share one
    record: that with the smallest page_id is the response and the others revisit
    it. A null html has an empty payload. The list of packages is a table in
    ``folder``, committed once all are written; a package that it doesn't name
    comes from a failed attempt.
    """
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    shared = (own.where(F.octet_length("html") >= MIN_SHARED_PAYLOAD).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = own.join(shared, "digest", "left").withColumn("refers_to", F.expr(
        "case when page_id > first or page_id is null then first end"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = open_store(folder)
        store.create_dir(at)
        held, size, paths = [], 0, []
        for batch in batches:
            for piece in bounded_slices(batch, "html"):
                columns = [piece.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
                for page_id, url, digest, first, html in zip(*columns, utf8_bytes(piece.column("html")), strict=True):
                    held.append(gzip.compress(format_record(page_id, url, html, digest, first), 1, mtime=0))
                    size += len(held[-1])
                    if size >= PACKAGE_BYTES:
                        paths.append(_package(store, at, held))
                        held, size = [], 0
        if held:
            paths.append(_package(store, at, held))
        yield pa.RecordBatch.from_arrays([pa.array([p.rpartition("/")[2] for p in paths], pa.string())], ["package"])

    linked.mapInArrow(write, "package string").write.parquet(f"{folder}/packages")
    named = pages.sparkSession.read.schema("package string").parquet(f"{folder}/packages")
    return named.select(F.concat(F.lit(f"{folder}/"), "package").alias("package"))


@dataclass(frozen=True)
class Member:
    """A file in a ZIP package, as its directory describes it."""

    name: str
    method: int
    size: int
    header: int


def read_directory(file) -> list[Member]:
    """Members of a package from its central directory, in ZIP64 form where that is used."""
    size = file.size() if hasattr(file, "size") else file.seek(0, io.SEEK_END)

    def read(at: int, count: int) -> bytes:
        file.seek(at)
        return file.read(count)

    tail_at = max(0, size - 22 - 0xFFFF)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, start = struct.unpack_from("<10xHII", tail, end)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        locator = read(tail_at + end - 20, 20)
        if locator[:4] == b"PK\x06\x07":
            count, length, start = struct.unpack_from("<32xQQQ", read(struct.unpack_from("<8xQ", locator)[0], 56))
    directory, members, at = read(start, length), [], 0
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_comment, header = struct.unpack_from("<4x6xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, i = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while i + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, i)
            if kind == ZIP64_EXTRA:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, i + 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            i += 4 + n
        members.append(Member(name, method, packed, header))
        at += 46 + n_name + n_extra + n_comment
    return members


def stored_start(file, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed, so its ranges can't be read")
    file.seek(member.header)
    return member.header + 30 + sum(struct.unpack_from("<26xHH", file.read(30)))


def read_records(file) -> Iterator[bytes]:
    """Each record of a package, from neighbouring ranges of at most ``READ_BYTES`` or one record."""
    members = {m.name: m for m in read_directory(file)}
    warc, index = stored_start(file, members[WARC_NAME]), members[INDEX_NAME]
    file.seek(stored_start(file, index))
    ranges = [tuple(map(int, line.split())) for line in file.read(index.size).splitlines()]
    first = 0
    while first < len(ranges):
        start, last = ranges[first][0], first + 1
        while last < len(ranges) and sum(ranges[last]) - start <= READ_BYTES:
            last += 1
        file.seek(warc + start)
        data = file.read(sum(ranges[last - 1]) - start)
        for at, size in ranges[first:last]:
            yield gzip.decompress(data[at - start:at - start + size])
        first = last


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of ``packages`` (package), as ``RECORDS``."""
    names = [f.split()[0] for f in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column("package").to_pylist():
                store, path = open_store(package)
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for row in map(parse_record, read_records(file)):
                        rows.append(row)
                        size += len(row[-1] or b"")
                        if size >= READ_BYTES:
                            yield as_batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield as_batch(rows)

    return packages.repartition(max(1, packages.count()), "package").mapInArrow(read, RECORDS)
