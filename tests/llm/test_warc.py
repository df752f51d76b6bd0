import base64
import gzip
import hashlib
import json
import uuid
import zlib

import pyarrow as pa
import pytest

from quotemill.llm import warc
from quotemill.llm.warc_derivatives import derive_records, write_derivatives
from quotemill.llm.web_pages import read_html, read_responses
from tests.llm.corpora import with_conflicting_columns

# The pages, records and corrupt files below are synthetic test data.
HTML_PAGE = (
    "<!DOCTYPE html><title>Caf&eacute;</title><script>var p='<p>no</p>'</script><!-- <p>no -->"
    '<p>One <b>t</b>wo\n  é &amp; 1 < 2<br><A title="a>b" HREF="/x?a=1&amp;b=2">link</A>'
)
EXPECTED_TEXT = "One two é & 1 < 2\nlink"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(block, *headers, kind="response"):
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines), block


def to_warc_bytes(*records):
    return b"".join(
        header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n" for header, block in records
    )


def make_records_df(spark, records):
    return spark.createDataFrame(records, "head string, block binary")


def parse_headers(row):
    return dict(line.split(": ", 1) for line in row.head.split("\r\n")[1:])


def test_extracts_visible_text_title_and_links_from_html():
    assert read_html(HTML_PAGE) == (EXPECTED_TEXT, "Café", [("a", "/x?a=1&b=2")])
    assert read_html("kept" + '<a b="' * 200_000)[0] == "kept"


@pytest.mark.parametrize(
    "block, text",
    [
        (
            response(
                HTML_PAGE.encode("latin-1"),
                "Content-Type: text/html; charset=ISO-8859-1",
            ),
            EXPECTED_TEXT,
        ),
        (
            response(b'<meta charset="cp1252">' + HTML_PAGE.encode("cp1252")),
            EXPECTED_TEXT,
        ),
        (
            response(HTML_PAGE.encode(), "Content-Type: text/html; charset=nonsense"),
            EXPECTED_TEXT,
        ),
        (
            response(
                gzip.compress(HTML_PAGE.encode(), mtime=0), "Content-Encoding: gzip"
            ),
            EXPECTED_TEXT,
        ),
        (
            response(b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "abc",
        ),
        (response(b"a <b>\nc", "Content-Type: text/plain"), "a <b>\nc"),
        (response(b"\x89PNG", "Content-Type: image/png"), None),
        (response(b"\xff\xff", "Content-Encoding: gzip"), None),
        (b"HTTP/1.1 204 No Content", ""),
    ],
    ids=range(9),
)
def test_decodes_response_bodies(block, text):
    assert read_responses(pa.array([block]))[0]["text"].as_py() == text


def make_padded_deflate_stream(prefix, padding_mib, suffix):
    """Build a raw deflate stream with ``padding_mib`` MiB of padding between ``prefix`` and ``suffix``."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    prefix_block, padding_block = (
        compressor.compress(chunk) + compressor.flush(zlib.Z_FULL_FLUSH)
        for chunk in (prefix, b"x" * 2**20)
    )
    return (
        prefix_block
        + padding_block * padding_mib
        + compressor.compress(suffix)
        + compressor.flush()
    )


def test_reads_compressed_256_mib_page_without_truncation():
    body = make_padded_deflate_stream(b'<p class="', 256, b'">' + HTML_PAGE.encode())
    page = read_responses(pa.array([response(body, "Content-Encoding: deflate")]))[
        0
    ].as_py()
    assert (page["text"], page["title"], len(page["links"])) == (
        EXPECTED_TEXT,
        "Café",
        1,
    )


def test_metadata_reports_reason_for_skipped_conversion(spark):
    blocks = [
        response(
            make_padded_deflate_stream(b"", 2048, b""), "Content-Encoding: deflate"
        ),
        response(b"\xff\xff", "Content-Encoding: br"),
    ]
    derived = derive_records(make_records_df(spark, map(record, blocks))).collect()
    assert [json.loads(row.block).get("conversion_skipped") for row in derived] == [
        "unpacks to 2 GiB or more",
        "unsupported or damaged content encoding",
    ]


def test_derivatives_preserve_references_headers_and_digests(spark):
    block = response(HTML_PAGE.encode(), "Set-Cookie: a", "Set-Cookie: b")
    source_headers = [
        "WARC-Record-ID: <urn:x:1>",
        "WARC-Target-URI: http://example.org/",
        f"WARC-Payload-Digest: {sha1(HTML_PAGE.encode())}",
        f"WARC-Block-Digest: {sha1(b'something else')}",
        "Note: folded\r\n  line",
    ]
    conversion, metadata = sorted(
        derive_records(
            make_records_df(spark, [record(block, *source_headers)])
        ).collect()
    )
    for row in (conversion, metadata):
        headers = parse_headers(row)
        assert headers["WARC-Type"] == row.record_type
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 5
        assert headers["WARC-Refers-To"] == "<urn:x:1>"
        assert headers["WARC-Target-URI"] == "http://example.org/"
        assert headers["WARC-Block-Digest"] == sha1(row.block)
        assert headers["Content-Length"] == str(len(row.block))

    envelope = json.loads(metadata.block)
    assert conversion.block.decode() == EXPECTED_TEXT
    assert envelope["conversion_id"] == parse_headers(conversion)["WARC-Record-ID"]
    assert (
        envelope["payload_digest"]["matches"]
        and not envelope["block_digest"]["matches"]
    )
    assert envelope["block_digest"]["actual"] == sha1(block)
    assert {"name": "Note", "value": "folded line"} in envelope["warc_headers"]
    assert [header["value"] for header in envelope["http_headers"]] == ["a", "b"]
    assert (envelope["http_status"], envelope["title"]) == (200, "Café")


def test_edge_case_records_round_trip(spark, tmp_path):
    image = record(response(b"\x89PNG", "Content-Type: image/png"))
    large_page = record(response(b"<p>WARC/1.0</p>" * 400_000))
    rows = [
        image,
        image,
        large_page,
        (record(b"")[0], None),
        (None, None),
        record(b"x", kind="request"),
    ]
    records = with_conflicting_columns(
        make_records_df(spark, rows), "page", "kind", "record_type"
    )
    write_derivatives(records, str(tmp_path))
    (tmp_path / "part-of-a-lost-task.warc.wet.gz").write_bytes(
        gzip.compress(to_warc_bytes(image))
    )

    derived = derive_records(records).collect()
    assert (
        sorted(row.record_type for row in derived)
        == ["conversion"] * 2 + ["metadata"] * 4
    )
    stored = warc.read_warc(spark, str(tmp_path)).collect()
    assert sorted(row[1:] for row in stored) == sorted(
        (*row[1:], None) for row in derived
    )
    assert all(
        row.file.endswith(".wet.gz") == ("Type: conversion" in row.head)
        for row in stored
    )


def test_output_files_are_standard_gzip_and_roll_over_at_size_limit(spark, tmp_path):
    records = [record(b"%d" % i) for i in range(3)]
    warc.write_warc(
        make_records_df(spark, records).coalesce(1), str(tmp_path), file_bytes=1
    )
    file_contents = [
        gzip.decompress(path.read_bytes())
        for path in sorted(tmp_path.glob("*.warc.gz"))
    ]
    assert file_contents == [to_warc_bytes(warc_record) for warc_record in records]


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_warc = to_warc_bytes(record(b"fine"))
    (tmp_path / "a+ b.warc").write_bytes(
        b"noise\nWARC/1.0\r\nA: b\r\n\r\nx\r\n" + valid_warc + valid_warc[:-6]
    )
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(valid_warc) + gzip.compress(valid_warc)[:20]
    )
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    assert sorted((row.error or "", row.block) for row in rows) == [
        ("", b"fine"),
        ("", b"fine"),
        ("cut off", b"fi"),
        ("damaged gzip", b""),
        ("no length", b""),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_derivatives(make_records_df(spark, []), str(tmp_path))
    assert warc.read_warc(spark, str(tmp_path)).collect() == []
