"""Test ARC and WARC handling. All archives in this file, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from tillroll.errors import JobError
from tillroll.llm.arc import ArcReader
from tillroll.llm.warc import convert_arc_to_warc, http_header, read_warc

HTTP_HEADER_TEMPLATE = b"HTTP/1.0 200 OK\r\nX-Rank: %d\r\n\r\n"
PAYLOAD_WITH_FAKE_HEADERS = b"one\nhttp://trap.example/ 192.0.2.9 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\x00\xff"


def build_arc_record(
    version, url, content, date="19990102030405", content_type="text/html"
):
    v2_fields = " 200 abc - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def build_arc_archive(version, *records):
    version_block = build_arc_record(
        version, "filedesc://old.arc", b"%d 0 test\nfields\n" % version
    )
    return [version_block, *(build_arc_record(version, *fields) for fields in records)]


def sha1_digest(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def legacy(tmp_path):
    arc_dir = tmp_path / "old [files]"
    (arc_dir / "more").mkdir(parents=True)
    long_payload = bytes(range(256)) * 20_000
    v1_records = build_arc_archive(
        1,
        (
            "http://a.example/with space",
            HTTP_HEADER_TEMPLATE % 1 + PAYLOAD_WITH_FAKE_HEADERS,
            "19990102030405",
            "text/html; charset=x",
        ),
        ("dns:a.example", b"192.0.2.1", "19990102", "text/dns"),
        ("http://empty.example/1", HTTP_HEADER_TEMPLATE % 2),
    )
    v2_records = build_arc_archive(
        2,
        (
            "http://b.example/",
            HTTP_HEADER_TEMPLATE % 3 + PAYLOAD_WITH_FAKE_HEADERS,
            "19970101000000",
        ),
        (
            "http://c.example/",
            HTTP_HEADER_TEMPLATE % 4 + PAYLOAD_WITH_FAKE_HEADERS,
            "20010101000000",
        ),
        ("http://empty.example/2", HTTP_HEADER_TEMPLATE % 5),
        ("http://long.example/", HTTP_HEADER_TEMPLATE % 6 + long_payload),
    )
    (arc_dir / "one.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "more" / "one.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (arc_dir / "notes.txt").write_text("no archive")
    return str(arc_dir)


def convert_and_read(spark, arc_dir, warc_dir, **options):
    report = convert_arc_to_warc(spark, arc_dir, str(warc_dir), **options).collect()
    return report, {row.url: row for row in read_warc(spark, str(warc_dir)).collect()}


def test_converts_arc_v1_and_v2_with_ids_dates_types_and_digests(
    spark, legacy, tmp_path
):
    report, rows_by_url = convert_and_read(spark, legacy, tmp_path / "new")
    assert sorted(row[2:] for row in report) == [(4, 1, 0, 0), (5, 1, 0, 0)]
    assert {url: row.record_type for url, row in rows_by_url.items()} == {
        None: "warcinfo",
        "dns:a.example": "resource",
        "http://a.example/with%20space": "revisit",
        "http://b.example/": "response",
        "http://c.example/": "revisit",
        "http://empty.example/1": "response",
        "http://empty.example/2": "response",
        "http://long.example/": "response",
    }
    assert all(row.intact for row in rows_by_url.values())
    assert len({row.record_id for row in rows_by_url.values()}) == len(rows_by_url)
    original = rows_by_url["http://b.example/"]
    revisit = rows_by_url["http://c.example/"]
    assert (original.date, original.payload) == (
        "1997-01-01T00:00:00Z",
        PAYLOAD_WITH_FAKE_HEADERS,
    )
    assert (revisit.refers_to, revisit.payload) == (original.record_id, b"")
    assert (
        revisit.payload_digest
        == original.payload_digest
        == sha1_digest(PAYLOAD_WITH_FAKE_HEADERS)
    )
    assert revisit.http_headers.encode() == HTTP_HEADER_TEMPLATE % 4
    assert len(rows_by_url["http://long.example/"].payload) == 5_120_000

    for path in (tmp_path / "new").glob("*.warc.gz"):
        first_member = zlib.decompressobj(31).decompress(path.read_bytes())
        assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert first_member.endswith(b"fields\n\r\n\r\n")
    with pytest.raises(JobError, match="already holds"):
        convert_arc_to_warc(spark, legacy, str(tmp_path / "new"))


def test_original_preference_and_min_revisit_size_are_configurable(
    spark, legacy, tmp_path
):
    rank = http_header("x-rank").cast("int")
    _, rows_by_url = convert_and_read(
        spark, legacy, tmp_path / "new", preference=rank, fewest_revisit_bytes=0
    )
    urls_by_id = {row.record_id: url for url, row in rows_by_url.items()}
    assert {
        url: urls_by_id[row.refers_to]
        for url, row in rows_by_url.items()
        if row.refers_to
    } == {
        "http://a.example/with%20space": "http://c.example/",
        "http://b.example/": "http://c.example/",
        "http://empty.example/1": "http://empty.example/2",
    }


def test_arc_reader_handles_mixed_versions_and_corrupt_input():
    chunks = build_arc_archive(2, ("http://a/", b"two", "19991399000000")) + [
        b"stray line\n"
    ]
    chunks += build_arc_archive(1, ("http://b/", b"one"), ("http://c/", b"cut short"))
    reader = ArcReader(io.BytesIO(b"".join(chunks)[:-4]))
    _, v2_record, _, v1_record, truncated_record = records = list(reader)
    assert (v2_record.fields["checksum"], v2_record.time.day, v2_record.offset) == (
        "abc",
        2,
        len(chunks[0]),
    )
    assert (v1_record.content, "checksum" in v1_record.fields) == (b"one", False)
    assert [record.is_truncated for record in records] == [False] * 4 + [True]
    assert (truncated_record.content, reader.faults) == (b"cut sh", 1)

    truncated_gzip = b"".join(map(gzip.compress, chunks[:2]))[:-25]
    reader = ArcReader(gzip.GzipFile(fileobj=io.BytesIO(truncated_gzip)))
    assert (len(list(reader)), reader.faults) == (1, 1)


def test_detects_payload_digest_mismatch(spark, tmp_path):
    header = f"WARC/1.0\r\nWARC-Payload-Digest: {sha1_digest(b'good')}\r\nContent-Length: 4\r\n\r\n".encode()
    (tmp_path / "plain.warc").write_bytes(
        header + b"good\r\n\r\n" + header + b"evil\r\n\r\n"
    )
    rows = read_warc(spark, str(tmp_path)).select("payload", "intact", "url").collect()
    assert rows == [(b"good", True, None), (b"evil", False, None)]


def test_empty_directory_returns_no_records(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert convert_and_read(spark, str(tmp_path / "none"), tmp_path / "new") == ([], {})
