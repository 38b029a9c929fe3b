"""ARC files of both versions, written by hand, converted to WARC and read back."""

from __future__ import annotations

import gzip
import io
import zlib
from pathlib import Path

from slaspark.llm import web_archives


def arc(version: str, captures: list[tuple[str, int | None, bytes]]) -> bytes:
    about = f"{version} 0 made-by-test\n{web_archives.ARC_FIELDS[version]}\n".encode()
    more = b"" if version == "1" else b" 200 - - 0 a.arc"
    out = b"filedesc://a.arc 0.0.0.0 20050101000000 text/plain" + more + b" %d\n" % len(about) + about
    for url, number, payload in captures:
        head = b"HTTP/1.1 200 OK\r\n" + (b"" if number is None else f"{web_archives.NUMBER_HEADER}: {number}\r\n".encode()) + b"\r\n"
        out += b"\n" + url.encode() + b" 192.0.2.1 20050102030405 text/html" + more + b" %d\n" % len(head + payload) + head + payload
    return out


def test_conversion_keeps_payloads_and_marks_copies(spark, tmp_path):
    tricky = b"line\n\nWARC/1.1\r\n\r\nfiledesc://x 1\n\xff\x00"
    (tmp_path / "one.arc").write_bytes(arc("1", [("http://a/", 1, b"same"), ("http://a b/", 2, tricky), ("http://c/", None, b"same")]))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc("2", [("http://d/", 9, b"same"), ("http://e/", 4, b""), ("http://f/", 5, b"")])))
    for _ in range(2):  # a repeated conversion gives the same ids
        path = web_archives.convert_arcs(spark, str(tmp_path))
        records = web_archives.read_warcs(spark, path).collect()
        found = {r["url"]: r for r in records}
        assert len(records) == 6 and {r["url"] for r in records if r["record_type"] == "revisit"} == {"http://a/", "http://c/", "http://e/"}
        assert bytes(found["http://a b/"]["payload"]) == tricky and found["http://a/"]["refers_to"] == found["http://d/"]["record_id"]
        assert found["http://c/"]["payload_digest"] == web_archives.payload_digest(b"same") and found["http://c/"]["payload_bytes"] == 4
        assert found["http://a/"]["date"] == "2005-01-02T03:04:05Z"
    index = {(r["number"], r["refers_to"]) for r in web_archives.capture_index(spark, path).collect()}
    assert index == {(1, 9), (2, None), (None, 9), (9, None), (4, 5), (5, None)}
    small = web_archives.read_warcs(spark, web_archives.convert_arcs(spark, str(tmp_path), min_bytes=1)).where("record_type = 'revisit'")
    assert small.count() == 2


def test_a_record_cut_off_is_kept():
    whole = arc("1", [("http://a/", 1, b"0123456789")])
    assert [block[-3:] for _, block in web_archives.parse_arc(io.BytesIO(whole[:-4]))] == [b"345"]


def test_careless_archives(spark, tmp_path):
    """Bare line feeds, no numbers or odd ones, a wrong length and lines that are no headers."""
    capture = lambda url, date, block, length=None: f"{url} 192.0.2.1 {date} text/html {length or len(block)}\n{block}\n"
    plain = lambda text, more="": f"HTTP/1.0 200 OK\nServer: old{more}\n\n{text}"
    records = [
        capture("http://a/", "19990101000000", plain("same\n\ntext")),
        capture("http://b/", "19990103000000", plain("same\n\ntext")),
        capture("http://c/", "19990102000000", plain("same\n\ntext", f"\n{web_archives.NUMBER_HEADER}: twelve")),
        "garbage line\nmore of it\n",
        capture("http://d/", "19990104000000", plain("another"), length=30),  # 7 bytes too few
        capture("http://e/", "19990105000000", plain("last")),
    ]
    (tmp_path / "old.arc").write_text("".join(records))
    path = web_archives.convert_arcs(spark, str(tmp_path))
    found = {r["url"]: r for r in web_archives.read_warcs(spark, path).collect()}
    assert {url: r["record_type"] for url, r in found.items()} == {"http://a/": "revisit", "http://b/": "response", "http://c/": "revisit", "http://d/": "response", "http://e/": "response"}
    assert bytes(found["http://b/"]["payload"]) == b"same\n\ntext" and bytes(found["http://e/"]["payload"]) == b"last"
    assert found["http://a/"]["refers_to"] == found["http://b/"]["record_id"] and found["http://a/"]["payload_bytes"] == 10
    unread = {r["problem"]: bytes(r["content"]) for r in web_archives.unread_parts(spark, str(tmp_path)).collect()}
    assert unread["no header line: garbage line"] == b"garbage line\nmore of it\n" and len(unread) == 2


def test_each_record_is_a_gzip_member(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc("1", [(f"http://{i}/", i, b"x" * 100 * i) for i in range(30)]))
    folder = Path(web_archives.convert_arcs(spark, str(tmp_path)).removeprefix("file:"))
    records = []
    for file in folder.glob("*.warc.gz"):
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(wbits=31)
            records.append(member.decompress(data))
            data = member.unused_data
    assert len(records) == 30 and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)


def test_an_empty_archive(spark, tmp_path):
    (tmp_path / "empty.arc").write_bytes(arc("2", []))
    assert web_archives.capture_index(spark, web_archives.convert_arcs(spark, str(tmp_path))).count() == 0
