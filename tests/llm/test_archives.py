"""Web archives in ZIP packages: what is written is read back, and foreign packages are read whole or refused."""

from __future__ import annotations

import base64
import hashlib
import zipfile
import zlib

import pytest

from vinrecon.llm import warc_zip

SCHEMA = "page_id long, url string, html string, payload string"


def record(number: int, payload: bytes) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:n:{number}>\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


@pytest.fixture()
def package(spark, tmp_path):
    """Make a package of one member and return it as a table of packages."""
    def make(name: str, content: bytes, method: int):
        with zipfile.ZipFile(tmp_path / "a.wacz", "w", method) as archive:
            archive.writestr(name, content)
        return spark.createDataFrame([(f"file://{tmp_path}/a.wacz",)], "archive string")

    return make


@pytest.mark.parametrize("zipped", [False, True])
def test_members_of_other_writers(package, monkeypatch, zipped):
    monkeypatch.setattr(warc_zip, "RANGE_BYTES", 300)
    payloads = [b"", b"a\r\n\r\nb", b"x" * 5000, "é".encode() * 40, *(b"%d" % k for k in range(50))]
    records = [record(k, payload) for k, payload in enumerate(payloads)]
    content = b"".join(zlib.compress(r, 6, warc_zip.GZIP) for r in records) if zipped else b"".join(records)
    found = warc_zip.records(package("archive/own.warc" + ".gz" * zipped, content, zipfile.ZIP_STORED)).collect()
    assert {r.record_id: bytes(r.payload) for r in found} == {f"<urn:n:{k}>": p for k, p in enumerate(payloads)}
    assert len(found) == len(payloads)


@pytest.mark.parametrize(("name", "content", "method"), [
    ("archive/own.warc", record(1, b"text") * 9, zipfile.ZIP_DEFLATED), ("archive/own.warc", record(1, b"text")[:-6], zipfile.ZIP_STORED)])
def test_compressed_and_cut_members_stop_the_run(package, name, content, method):
    with pytest.raises(Exception, match="no byte ranges|ends too early"):
        warc_zip.records(package(name, content, method)).collect()


def test_every_page_equals_its_record(spark, table, tmp_path):
    htmls = ["same", "same", None, "", "same", "é" * 9000, "own", " own"] + ["often"] * 40
    rows = [(k, "u", html, "x") for k, html in enumerate(htmls)]
    packages = warc_zip.package_pages(table(rows, SCHEMA), f"file://{tmp_path}/archives", "2026-01-01T00:00:00Z")
    packages.write.parquet(str(tmp_path / "packages"))
    found = {r.record_id: r for r in warc_zip.records(spark.read.parquet(str(tmp_path / "packages"))).collect()}
    assert len(found) == len(rows)
    for k, html in enumerate(htmls):
        data, r = (html or "").encode(), found[f"<urn:page:{k}>"]
        last = max(j for j, other in enumerate(htmls) if (other or "") == (html or ""))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and r.payload_bytes == len(data)
        assert (r.record_type, r.refers_to) == (("response", None) if last == k else ("revisit", f"<urn:page:{last}>"))
        assert (r.payload and bytes(r.payload)) == (data if last == k else None) or not data


def test_no_pages_make_no_packages(spark, table, tmp_path):
    packages = warc_zip.package_pages(table([], SCHEMA), f"file://{tmp_path}/archives", "2026-01-01T00:00:00Z")
    assert packages.collect() == [] and warc_zip.records(packages).collect() == []
