"""Tests for WARC parsing and WAT/WET derivatives. All pages and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import io
import json

import pytest

from doorgrid.llm import derivatives, warc
from doorgrid.llm.derivatives import build_derivatives
from doorgrid.llm.web_pages import parse_html
from tests.support import create_dataframe, group_records, rows

PAGE = """<!DOCTYPE html><html><head><title>Fish &amp; chips</title><style>p{}</style>
<script>var t = "</p>";</script></head><body><!-- <p>hidden</p> --><h1>Ca<b>fé</b></h1>
<p title="a > b">1 < 2,\n so&nbsp;<A HREF='/x?a=1&amp;b=2'>go</A><br>on<img src=i.png></body>"""
PAGE_TEXT = "Fish & chips\nCafé\n1 < 2, so go\non"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_raw_record(record_id, block, warc_type="response", more=""):
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{more}"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def http(body, headers="Content-Type: text/html", status=200):
    return f"HTTP/1.1 {status} Reason\r\n{headers}\r\n\r\n".encode() + body


def derive_archive_records(spark, tmp_path, compression=".gz"):
    archives = warc.list_archives(spark, f"{tmp_path}/*.warc*")
    manifest = build_derivatives(archives, str(tmp_path / "derived"), compression)
    return rows(manifest), group_records(rows(warc.read_records(manifest)), "warc_type")


def test_parse_html_extracts_visible_text_and_links():
    page = parse_html(PAGE)
    assert page == ("Fish & chips", PAGE_TEXT, [("a", "/x?a=1&b=2"), ("img", "i.png")])
    assert parse_html("seen<script>never closed").text == "seen"
    assert parse_html("<a " * 100_000).links == []
    assert parse_html("&#" + "9" * 5000 + ";").title is None


@pytest.mark.parametrize("compression", [".gz", ".zst", ""])
def test_derivatives_reference_source_record_and_preserve_headers(
    spark, tmp_path, compression
):
    block = http(PAGE.encode(), "Content-Type: text/html\r\nVia: one\r\nVia: two")
    extra_headers = (
        "WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://example.org/\r\n"
    )
    extra_headers += f"X-Note: folded\r\n  line\r\nWARC-Block-Digest: {sha1(block)}\r\n"
    extra_headers += f"WARC-Payload-Digest: {sha1(PAGE.encode())}\r\n"
    records = [
        make_raw_record("ask", b"GET /", "request"),
        make_raw_record("page", block, more=extra_headers),
    ]
    (tmp_path / "my crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))

    manifest, derived = derive_archive_records(spark, tmp_path, compression)
    assert {(row["kind"], row["n_records"]) for row in manifest} == {
        ("wat", 1),
        ("wet", 1),
    }
    (metadata,), (conversion,) = derived["metadata"], derived["conversion"]
    assert conversion["block"].decode() == PAGE_TEXT and len(derived["warcinfo"]) == 2
    for record, sibling in ((metadata, conversion), (conversion, metadata)):
        assert record["refers_to"] == "<urn:page>"
        assert record["concurrent_to"] == sibling["record_id"]
        assert (record["target_uri"], record["date"][:10]) == (
            "http://example.org/",
            "2024-05-06",
        )
        assert record["block_digest"] == sha1(record["block"])
    wat_json = json.loads(metadata["block"])
    assert ["X-Note", "folded line"] in wat_json["warc_headers"] and wat_json[
        "problem"
    ] is None
    assert wat_json["http_headers"][1:] == [["Via", "one"], ["Via", "two"]]
    assert wat_json["block_digest"] == {
        "stated": sha1(block),
        "computed": sha1(block),
        "holds": True,
    }
    assert wat_json["payload_digest"]["holds"]


@pytest.mark.usefixtures("bare_executors")
def test_derivatives_handle_edge_case_responses(spark, tmp_path):
    compressed = gzip.compress(b"<p>unpacked")
    long_text = "word " * 1_000_000
    chunked = b"3\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    text_cases = {
        "": http(b""),
        long_text.strip(): http(long_text.encode()),
        "unpacked": http(
            chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        "é": http(b"\xe9", "Content-Type: text/html; charset=latin-1"),
        "�": http(b"\xe9", "Content-Type: text/html; charset=unheard-of"),
        "<p>\r\n\r\nWARC/1.0": http(b"<p>\r\n\r\nWARC/1.0", "Content-Type: text/plain"),
    }
    no_text_cases = {
        "image": (http(b"\x89PNG", "Content-Type: image/png"), None),
        "missing": (http(b"gone", status=404), None),
        "lookup": (b"example.org 192.0.2.1", "not an HTTP response"),
        "broken": (
            http(b"\xff\xff", "Content-Encoding: gzip"),
            "damaged content encoding",
        ),
    }
    records = [make_raw_record("same", block) for block in text_cases.values()] * 2
    records += [
        make_raw_record(name, block) for name, (block, _) in no_text_cases.items()
    ]
    records += [
        make_raw_record(
            "altered", http(b"x"), more=f"WARC-Block-Digest: {sha1(b'y')}\r\n"
        )
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))

    _, derived = derive_archive_records(spark, tmp_path)
    assert [row["block"].decode() for row in derived["conversion"]] == list(
        text_cases
    ) * 2
    assert len(group_records(derived["metadata"], "record_id")) == len(records)
    wat_by_source = {
        row["refers_to"][5:-1]: json.loads(row["block"]) for row in derived["metadata"]
    }
    expected = {name: error for name, (_, error) in no_text_cases.items()}
    expected |= {"same": None, "altered": "digest mismatch"}
    assert {
        name: wat_json["problem"] for name, wat_json in wat_by_source.items()
    } == expected


def test_parser_recovers_from_corrupt_input(tmp_path):
    valid_record = make_raw_record("good", b"content")
    bad_length_record = b"WARC/1.0\r\nContent-Length: x\r\n\r\nlost\n"
    stream = io.BytesIO(
        valid_record
        + b"noise\nmore\n"
        + bad_length_record
        + valid_record
        + valid_record[:-8]
    )
    errors = [record.problem for record in warc.parse_records(stream)]
    stray_bytes_error = "stray bytes between records"
    length_error = "no valid Content-Length"
    assert errors == [None, stray_bytes_error, length_error, None, "cut off"]

    path = tmp_path / "cut.warc.gz"
    path.write_bytes((gzip.compress(valid_record) * 3)[:-50])
    errors = [record.problem for record in warc.file_records(f"file:{path}")]
    assert errors[:2] == [None, None] and errors[-1] == "damaged compression"


def test_prevents_crlf_header_injection():
    record = warc.new_record(
        "response", {"WARC-Target-URI": "a\r\nContent-Length: 0"}, b"body"
    )
    (parsed,) = warc.parse_records(io.BytesIO(record.to_bytes()))
    assert parsed.block == b"body"


def test_handles_null_paths_duplicate_paths_and_empty_input(spark, tmp_path):
    (tmp_path / "empty.warc").write_bytes(b"")
    paths = [(None, "x"), *[(str(tmp_path / "empty.warc"), "y")] * 2]
    archives = create_dataframe(spark, "path string, name string", paths)
    assert [
        row["n_records"] for row in rows(build_derivatives(archives, str(tmp_path)))
    ] == [0, 0]
    assert (
        rows(warc.read_records(build_derivatives(archives.limit(0), str(tmp_path))))
        == []
    )


def test_excludes_partial_files_from_failed_tasks(spark, tmp_path, lose_tasks):
    records = [
        make_raw_record("refused", b"no response"),
        make_raw_record("page", http(PAGE.encode())),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    lose_tasks(derivatives, "read_page")
    manifest, derived = derive_archive_records(spark, tmp_path)
    assert len(manifest) == 2 and len(list((tmp_path / "derived").glob("shard-*"))) == 4
    assert [record["refers_to"] for record in derived["conversion"]] == ["<urn:page>"]
    assert len(derived["metadata"]) == 2
