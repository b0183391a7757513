"""Tests for WARC I/O and derived records. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pyarrow as pa
import zstandard
from pyspark.sql import functions as F

from tests.llm.texts import get_executed_plan, make_prose, table
from tickloom.llm.warc import read_warc, write_warc
from tickloom.llm.warc_derivatives import derive_records

HEAD = "<title>A &amp; B</title><meta name=k content='v'><script>x</script>"
PAGE = HEAD + "<p>Caf&eacute; <a href='/m?a&amp;b'>menu</a><p>2"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_response(
    body=PAGE.encode(), headers="Content-Type: text/html", name="one", kind="response"
):
    block = (
        f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\tfolded\r\n{headers}\r\n\r\n".encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://a.test/{name}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return table(spark, list(enumerate(records)), number=pa.int64(), record=pa.binary())


def parse_warc_record(record):
    warc_header, rest = bytes(record).split(b"\r\n\r\n", 1)
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n" and fields[
        "WARC-Block-Digest"
    ] == sha1(rest[:-4])
    return fields, rest[:-4]


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    derived_df = derive_records(make_records_df(spark, [make_warc_response()]))
    metadata, conversion = derived_df.collect()
    (metadata_headers, envelope), (conversion_headers, text) = parse_warc_record(
        metadata.record
    ), parse_warc_record(conversion.record)
    envelope = json.loads(envelope)["Envelope"]
    assert text.decode() == "Café menu\n2"
    assert (metadata_headers["WARC-Type"], conversion_headers["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_headers["WARC-Refers-To"]
        == conversion_headers["WARC-Refers-To"]
        == metadata.refers_to
        == "<urn:test:one>"
    )
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        == conversion.record_id
        != metadata.record_id
    )
    assert (conversion_headers["WARC-Date"], conversion_headers["WARC-Target-URI"]) == (
        "2025-01-02T03:04:05Z",
        "http://a.test/one",
    )
    assert envelope["HTTP-Headers"] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b folded"],
        ["Content-Type", "text/html"],
    ]
    assert (
        "\r\n".join(map(": ".join, envelope["WARC-Headers"])).encode()
        == make_warc_response().split(b"\r\n\r\n")[0][10:]
    )
    declared_digest = dict(envelope["WARC-Headers"])["WARC-Payload-Digest"]
    assert (
        envelope["Payload-Digest"] == metadata.source_payload_digest == declared_digest
    )
    assert envelope["HTML-Metadata"] == {
        "Title": "A & B",
        "Metas": [{"name": "k", "content": "v"}],
        "Links": [{"tag": "a", "url": "/m?a&b"}],
    }
    assert metadata.source_intact and "Exchange" not in get_executed_plan(derived_df)


def test_decodes_transfer_encoding_content_encoding_and_charset(spark):
    compressed = gzip.compress("<p>grüß".encode())
    chunked = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    sources = [
        make_warc_response(
            chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        make_warc_response(
            "<p>grüß".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        make_warc_response("<meta charset='cp1252'>grüß".encode("cp1252")),
        make_warc_response(
            "grüß".encode(), "Content-Type: text/plain; charset=nonsense"
        ),
        make_warc_response(b"\x89PNG", "Content-Type: image/png"),
        make_warc_response(b"not packed", "Content-Encoding: gzip"),
    ]
    derived = derive_records(make_records_df(spark, sources)).collect()
    texts = {
        row.number: parse_warc_record(row.record)[1].decode()
        for row in derived
        if row.warc_type == "conversion"
    }
    assert texts == dict.fromkeys(range(4), "grüß") and len(derived) == 10


def test_page_decoding_matches_browser_behavior(spark):
    text = "“grüß” for 5 €"
    page = f"<p>{text}".encode()
    sources = [
        make_warc_response(zlib.compress(page), "Content-Encoding: deflate"),
        make_warc_response(
            zlib.compress(page, wbits=-zlib.MAX_WBITS), "Content-Encoding: deflate"
        ),
        make_warc_response(
            zstandard.compress(page[:5]) + zstandard.compress(page[5:]),
            "Content-Encoding: zstd",
        ),
        make_warc_response(
            gzip.compress(zstandard.compress(page)),
            "Content-Encoding: zstd, identity,GZIP",
        ),
        make_warc_response(
            text.encode("cp1252"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        make_warc_response(
            text.encode("utf-8-sig"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        make_warc_response(text.encode("utf-16")),
        make_warc_response(page, "Content-Encoding: unheard-of"),
        make_warc_response(page, "Content-Encoding: zstd"),
    ]
    derived = derive_records(make_records_df(spark, sources)).collect()
    texts = {
        row.number: parse_warc_record(row.record)[1].decode()
        for row in derived
        if row.warc_type == "conversion"
    }
    assert texts == dict.fromkeys(range(7), text) and len(derived) == 16


def test_handles_edge_case_rows(spark):
    long_body = make_prose(1, 700_000).encode()
    tampered_record = make_warc_response().replace(b"menu", b"MENU")
    sources = [
        None,
        b"",
        b"\xff junk",
        make_warc_response()[:-9],
        make_warc_response(kind="request"),
    ]
    sources += [tampered_record, make_warc_response(b""), make_warc_response(long_body)]
    records_df = make_records_df(
        spark, sources + [make_warc_response()] * 2
    ).withColumns({"warc_type": F.lit(1), "result": F.lit(None)})
    derived = derive_records(records_df).collect()
    assert [
        row.number
        for row in derived
        if row.warc_type == "unreadable" and row.record is None
    ] == [0, 1, 2, 3]
    conversions = {row.number: row for row in derived if row.warc_type == "conversion"}
    assert {number: row.source_intact for number, row in conversions.items()} == {
        n: n != 5 for n in range(5, 10)
    }
    assert [parse_warc_record(conversions[number].record)[1] for number in (6, 7)] == [
        b"",
        long_body,
    ]
    assert conversions[8].record == conversions[9].record and len(derived) == 14
    assert derive_records(records_df.limit(0)).collect() == []


def test_archives_round_trip_byte_for_byte(spark, tmp_path):
    sources = [
        make_warc_response(
            bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n", name=str(number)
        )
        for number in range(20)
    ]
    for compression in ("gzip", "none"):
        write_warc(
            make_records_df(spark, [*sources, None]),
            str(tmp_path / compression),
            compression,
        )
        assert sorted(
            row.record
            for row in read_warc(spark, str(tmp_path / compression)).collect()
        ) == sorted(sources)


def test_reports_file_corruption_and_preserves_earlier_records(spark, tmp_path):
    first = make_warc_response(name="1")
    second = make_warc_response(name="2")
    (tmp_path / "stray.warc").write_bytes(first + b"stray\n" + second + first[:-20])
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second) + gzip.compress(first)[:40]
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [row.record for row in rows if row.file.endswith(".warc")] == [
        first,
        b"stray\n",
        second,
        first[:-20],
    ]
    assert [row.record for row in rows if row.file.endswith(".gz")] == [
        first,
        second,
        None,
    ]
