"""Test WARC write/read round trips and records derived from synthetic responses."""

import base64
import gzip
import hashlib
import json
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from kerbtime.llm.derivatives import build_derivatives, derive_records
from kerbtime.llm.warc import RECORD_SCHEMA, read_warc, write_warc
from kerbtime.llm.web_pages import parse_html
from kerbtime.sources.literals import create_local_df
from tests.llm.samples import to_multiset

PAGE_HTML = (
    '<!DOCTYPE html><html><head><meta name="robots" content="all"><title>Caf&eacute;</title>'
    '<script src="/a.js">var t = "</p>";</script></head><body><!-- <p>gone</p> -->'
    "<p>One <b>bo</b>ld\n word<br>1 < 2 &amp; "
    "<a title='a>b' href=\"/x?a=1&amp;b\">a <i>link</i></a>"
)
EXPECTED_TEXT = "Café\nOne bold word\n1 < 2 & a link"
HEADERS = [
    ("WARC-Type", "response"),
    ("WARC-Record-ID", "<urn:uuid:1>"),
    ("WARC-Date", "2024-05-06T07:08:09Z"),
    ("warc-target-uri", "http://example.org/é"),
    ("WARC-Concurrent-To", "<urn:uuid:2>"),
    ("WARC-Concurrent-To", "<urn:uuid:3>"),
    ("WARC-Payload-Digest", "md5:given"),
]


def response(body, *extra_headers, media="text/html"):
    header = "\r\n".join(["HTTP/1.1 200 OK", f"Content-Type: {media}", *extra_headers])
    return header.encode() + b"\r\n\r\n" + body


def make_records_df(spark, rows):
    return (
        create_local_df(spark, rows, RECORD_SCHEMA)
        .withColumn("value", lit(1))
        .coalesce(2)
    )


def raw_record(block, length=None):
    header = (
        f"WARC/1.0\r\nName: folded\r\n  value\r\nContent-Length: {length or len(block)}"
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def packed(codec):
    return pa.compress(b"<p>packed", codec, asbytes=True)


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip_preserves_arbitrary_bytes(spark, tmp_path, compression):
    nested = b"x\n" + raw_record(b"inner") * 2
    blocks = [b"", b"\r\n", bytes(range(256)), nested, nested, b"long " * 400_000]
    rows = [
        ([("Name", "two\nlines"), ("Absent", None)], block, None) for block in blocks
    ]
    write_warc(
        make_records_df(spark, [*rows, (None, None, None)]),
        str(tmp_path / "w"),
        compression,
    )
    records = read_warc(spark, str(tmp_path / "w")).collect()
    expected = [
        (b, None, ("Name", "two lines"), ("Content-Length", str(len(b))))
        for b in blocks
    ]
    expected.append((b"", None, ("Content-Length", "0")))
    assert to_multiset(
        (row.block, row.problem, *row.headers) for row in records
    ) == to_multiset(expected)


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    sizes = [0, 5, 2**24, 7]
    blocks_df = (
        create_local_df(spark, zip(sizes), "size int")
        .coalesce(1)
        .selectExpr(
            "array(struct('Name' AS name, 'x' AS value)) AS headers",
            "binary(repeat('b', size)) AS block",
        )
    )
    write_warc(blocks_df, str(tmp_path / "w"))
    (warc_path,) = (tmp_path / "w").glob("*.warc.gz")
    remaining, members = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    record_template = b"WARC/1.1\r\nName: x\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    expected = [record_template % (size, b"b" * size) for size in sizes]
    assert [sha1(member) for member in members if member] == list(map(sha1, expected))
    result_df = read_warc(spark, str(tmp_path / "w")).select(
        F.length("block"), "problem"
    )
    assert result_df.collect() == [(size, None) for size in sizes]


def test_uncompressed_file_is_split_across_partitions(spark, tmp_path):
    blocks = [f"{n} ".encode() * n + b"\r\n" * (n % 3) for n in range(200)]
    (tmp_path / "a.warc").write_bytes(b"".join(map(raw_record, blocks)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    records = (
        read_warc(session, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.task for row in records}) > 5
    assert to_multiset((row.block, row.problem) for row in records) == to_multiset(
        (block, None) for block in blocks
    )


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # Deliberately corrupted: stray bytes, a wrong length, a non-numeric length, and truncation.
    members = [b"junk\n", raw_record(b"a"), raw_record(b"b", 40), raw_record(b"c")]
    members += [
        raw_record(b"d", "many"),
        raw_record(b"e"),
        raw_record(b"cut short")[:-8],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    records = read_warc(spark, str(tmp_path)).collect()
    header_error = "unreadable head"
    length_error = "wrong length"
    outcomes = [row.problem or row.block for row in records]
    assert outcomes == [
        header_error,
        b"a",
        length_error,
        b"c",
        header_error,
        b"e",
        length_error,
    ]
    assert records[1].headers[0] == ("Name", "folded value")


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(
    spark, tmp_path
):
    block = response(PAGE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: b")
    rows = [(HEADERS, block, None), ([("WARC-Type", "request")], b"GET /", None)]
    write_warc(build_derivatives(make_records_df(spark, rows)), str(tmp_path / "d"))
    metadata, conversion = read_warc(spark, str(tmp_path / "d")).collect()

    for record_type, record in {"metadata": metadata, "conversion": conversion}.items():
        assert dict(record.headers).items() >= {
            ("WARC-Type", record_type),
            ("WARC-Refers-To", "<urn:uuid:1>"),
            ("WARC-Target-URI", "http://example.org/é"),
            ("WARC-Date", "2024-05-06T07:08:09Z"),
            ("WARC-Source-Payload-Digest", "md5:given"),
            ("WARC-Source-Block-Digest", sha1(block)),
            ("WARC-Block-Digest", sha1(record.block)),
        }
    assert conversion.block.decode() == EXPECTED_TEXT
    envelope = json.loads(metadata.block)["Envelope"]
    assert (
        envelope["Conversion-Record-ID"] == dict(conversion.headers)["WARC-Record-ID"]
    )
    source_headers = envelope["WARC-Header-Metadata"]
    assert source_headers["WARC-Concurrent-To"] == ["<urn:uuid:2>", "<urn:uuid:3>"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "robots", "content": "all"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "/a.js"},
            {"path": "A@/href", "url": "/x?a=1&b", "text": "a link"},
        ],
    }


def test_builds_derivatives_for_edge_case_responses(spark):
    minimal_headers = [("WARC-Type", "response"), ("WARC-Date", None), None]
    large_row = (minimal_headers, response(b"<p>word" * 50_000), None)
    rows = [
        large_row,
        large_row,
        (minimal_headers, None, None),
        (None, None, None),
        (HEADERS, response(b"x"), "cut"),
    ]
    derivatives = build_derivatives(make_records_df(spark, rows)).collect()
    expected = (
        [("metadata", None)] * 3 + [("conversion", None)] * 2 + [("metadata", "cut")]
    )
    assert to_multiset(
        (dict(row.headers)["WARC-Type"], row.problem) for row in derivatives
    ) == to_multiset(expected)
    assert len({dict(row.headers)["WARC-Record-ID"] for row in derivatives}) == 4
    assert b"\n".join([b"word"] * 50_000) in [row.block for row in derivatives]
    assert build_derivatives(make_records_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "block, text",
    [
        (response(b""), ""),
        (response(b"caf\xe9", media="text/html; charset=ISO-8859-1"), "café"),
        (
            response(
                b"<meta charset=cp1252>caf\xe9", media="text/html; charset=nonsense"
            ),
            "café",
        ),
        (
            response(b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "abc",
        ),
        (response(b"\x93a\x94", media="text/html; charset=latin1"), "“a”"),
        (response("<p>é".encode("utf-16"), media="text/html; charset=latin1"), "é"),
        (response("<p>é".encode("utf-8-sig"), media="text/html; charset=latin1"), "é"),
        (response("<p>é".encode(), media="text/html; charset=base64"), "é"),
        (
            response(gzip.compress(b"<p>packed", mtime=0), "Content-Encoding: gzip"),
            "packed",
        ),
        (
            response(zlib.compress(b"<p>packed")[2:-4], "Content-Encoding: deflate"),
            "packed",
        ),
        (response(packed("brotli"), "Content-Encoding: br"), "packed"),
        (response(packed("zstd"), "Content-Encoding: zstd"), "packed"),
        # Deliberately corrupted: a truncated body, and one with an unknown content encoding.
        (response(packed("zstd")[:-3], "Content-Encoding: zstd"), None),
        (response(packed("zstd"), "Content-Encoding: other"), None),
        (response(b"<b> stays\n", media="text/plain"), "<b> stays\n"),
        (response(b"\xff\xff", "Content-Encoding: gzip"), None),
        (response(b"\x89PNG", media="image/png"), None),
    ],
)
def test_emits_conversion_record_only_for_decodable_bodies(block, text):
    assert [record[1].decode() for record in derive_records(HEADERS, block)[1:]] == [
        text
    ] * (text is not None)


@pytest.mark.parametrize(
    "left_open", ["<script>", "<!--", "<a href='", "<p a=b ", "<!x"]
)
def test_unclosed_markup_parses_in_linear_time(left_open):
    assert parse_html("text" + left_open * 100_000).text == "text"
