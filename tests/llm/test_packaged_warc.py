import hashlib
import io
import struct
import zipfile

import pytest

from skipwise.llm import packaged_warc as warc


def test_pages_survive_a_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "PACKAGE_BYTES", 2000)
    monkeypatch.setattr(warc, "READ_BYTES", 500)
    long = "<p>ç made up for the test</p>\r\n\r\nWARC/1.1\r\n" * 5
    rows = [(5, "http://a/%0A\n", long), (3, None, long), (9, "http://b/", long), (7, "u", None), (8, "u", ""),
            (-2, "ü", "short"), (11, "u", "short"), (None, "u", long)] + [(i, "u", f"{i} " * 99) for i in range(20, 60)]
    folder = tmp_path.as_uri() + "/new"
    packages = warc.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert packages.count() > 1
    got = {r["page_id"]: r for r in warc.read_packages(packages).collect()}
    assert len(got) == len(rows)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        refers_to = 3 if html == long and page_id != 3 else None
        row = got[page_id]
        assert (row["url"], row["refers_to"], row["record_type"]) == (url, refers_to, "revisit" if refers_to else "response")
        assert (row["payload_bytes"], row["digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["payload"] == (None if refers_to else payload)


def test_no_pages_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_packages(warc.write_packages(pages, tmp_path.as_uri() + "/new")).count() == 0


def test_directory_equals_zipfile_in_both_forms():
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as out:
        for i in range(3):
            out.writestr(f"ä{i}", b"x" * i)
        out.comment = b"a comment"
    many = io.BytesIO()
    with zipfile.ZipFile(many, "w") as out:  # over 65,535 members need the ZIP64 directory
        for i in range(66_000):
            out.writestr(str(i), b"")
    for file in (plain, many):
        want = [(m.filename, m.compress_type, m.compress_size, m.header_offset) for m in zipfile.ZipFile(file).infolist()]
        assert [(m.name, m.method, m.size, m.header) for m in warc.read_directory(file)] == want
    with pytest.raises(ValueError, match="no end record"):
        warc.read_directory(io.BytesIO(b"no package"))


def test_wide_sizes_come_from_the_extra_field():
    wide = struct.pack("<HHQQQ", 1, 24, 5 << 32, 5 << 32, 6 << 32)
    entry = struct.pack("<4sHHHHHHIIIHHHHHII", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, 0xFFFFFFFF, 0xFFFFFFFF, 1,
                        len(wide), 0, 0, 0, 0, 0xFFFFFFFF) + b"a" + wide
    end = struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 1, 1, len(entry), 0, 0)
    assert warc.read_directory(io.BytesIO(entry + end)) == [warc.Member("a", 0, 5 << 32, 6 << 32)]
