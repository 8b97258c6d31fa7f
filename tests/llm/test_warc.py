"""Tests for WARC writing, parsing and capture assembly. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from cellpulse.llm import queries
from cellpulse.llm.warc import assemble_captures, with_originals
from cellpulse.llm.warc_parsing import parse_file
from cellpulse.llm.warc_records import read_records, write_archives
from tests.llm.corpora import with_conflicting_columns, table

PAGES_SCHEMA = "page_id long, url string, html string"
WHEN = datetime(2024, 2, 26, tzinfo=UTC)


def record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{more}Content-Length: {len(block)}\r\n"
    header += f"WARC-Record-ID:\r\n <{record_id}>\r\n" if record_id else ""
    header += "".join(
        f"WARC-Concurrent-To: <{linked_id}>\r\n" for linked_id in concurrent_ids
    )
    return f"{header}\r\n".encode() + block + b"\r\n\r\n"


def expected_report(pages):
    original_ids = {}
    for page_id, _, html in sorted(
        set(pages), key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in original_ids else "response"
        yield page_id, len(payload), digest, record_type, original_ids.get(payload)
        original_ids.setdefault(payload, page_id)


def capture_record_ids(capture):
    members = (capture.requests, capture.metadata)
    return capture.response and capture.response.record_id, *(
        "".join(member.record_id for member in group) for group in members
    )


def test_query_reports_every_page(spark, corpus_dir):
    pages = zip(*pq.read_table(f"{corpus_dir}/pages.parquet").to_pydict().values())
    result = queries.archived_pages(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in result) == list(expected_report(pages))
    assert {row.n_records for row in result} == {3}


def test_query_handles_edge_case_pages(spark, tmp_path, many_small_tasks):
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nWARC-Type: x", warc_like_html),
    ]
    pages += [(4, "http://a/", "x" * 9_000_000), (None, "http://b/", "hot"), pages[2]]
    pages += [(n, f"http://c/{n}", "hot") for n in range(-300, 0)]
    pages_df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "sha1", "capture", "original"
    )
    for name, input_df, input_pages in (
        ("some", pages_df, pages),
        ("none", pages_df.limit(0), []),
    ):
        input_df.write.parquet(str(tmp_path / name / "pages.parquet"))
        result = queries.archived_pages(spark, str(tmp_path / name)).collect()
        assert Counter(row[:5] for row in result) == Counter(
            expected_report(input_pages)
        )


def test_writes_valid_warc_and_does_not_deduplicate_small_payloads(spark, tmp_path):
    bodies = ["ab", "ab", "é€", "é€"]
    pages = [(n, "https://example.org/p?q", html) for n, html in enumerate(bodies)]
    write_archives(
        table(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "out"),
        WHEN,
        revisit_from_bytes=3,
    )
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    )
    record_types = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-02-26T00:00:00Z"
        assert remaining[size : size + 4] == b"\r\n\r\n"
        record_types.append(fields["WARC-Type"])
        remaining = remaining[size + 4 :]
    assert Counter(record_types) == {
        "request": 4,
        "metadata": 4,
        "response": 3,
        "revisit": 1,
    }

    captures = with_originals(
        assemble_captures(read_records(spark, str(tmp_path / "out")))
    )
    revisit = captures.filter("response.type = 'revisit'").first()
    assert (
        revisit.original.response.payload == "é€".encode()
        and revisit.response.payload == b""
    )
    assert (
        revisit.response.declared_digest
        == f"sha1:{revisit.original.response.payload_digest}"
    )
    assert revisit.requests[0].http_head == "GET /p?q HTTP/1.1\r\nHost: example.org"


def test_resolves_links_in_both_directions_across_files(spark, tmp_path):
    file_one = [
        record("warcinfo", "w"),
        record("response", "a", "qa"),
        record("metadata", "mb", "qb"),
    ]
    file_one += [
        record("request", "lost", "gone"),
        record("metadata", "both", "b", "a"),
    ]
    file_two = [
        record("request", "qa"),
        record("metadata", "ma", "a", "qa"),
        record("response", "b"),
    ]
    file_two += [
        record("request", "qb", "b"),
        record("conversion", "far", "mb"),
        file_one[1],
    ]
    file_two += [record("revisit", "c", "b", more="WARC-Refers-To: <gone>\r\n")]
    (tmp_path / "one.warc").write_bytes(b"".join(file_one))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, file_two)))
    records = with_conflicting_columns(
        read_records(spark, str(tmp_path)), "capture_id", "neighbour", "record"
    )
    captures = with_originals(assemble_captures(records)).collect()
    assert Counter(map(capture_record_ids, captures)) == {
        ("<a>", "<qa>", "<both><ma>"): 1,
        ("<b>", "<qb>", "<far><mb>"): 1,
        ("<c>", "", ""): 1,
        (None, "<lost>", ""): 1,
        (None, "", "<w>"): 1,
    }
    assert not any(capture.original for capture in captures)


def test_parses_http_headers_with_lf_line_endings(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\nServer: old\n\none\r\n\r\ntwo"
    response = record(
        "response", "a", block=block, more="Content-Type: application/http\r\n"
    )
    (tmp_path / "old.warc").write_bytes(response)
    actual = read_records(spark, str(tmp_path)).select("http_head", "payload").first()
    assert actual == ("HTTP/1.0 200 OK\nServer: old", b"one\r\n\r\ntwo")


def test_splits_large_capture_across_rows(spark, tmp_path):
    metadata_records = [record("metadata", f"m{n}", "a") for n in range(500)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([record("response", "a"), *metadata_records])
    )
    rows = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=50
    ).collect()
    assert {row.capture_id for row in rows} == {"<a>"}
    assert [row.part for row in rows if row.response] == [0]
    assert (
        sum(len(row.metadata) for row in rows)
        == 500
        > 6 * max(len(r.metadata) for r in rows)
    )


def test_reports_and_skips_corrupt_records(spark, tmp_path):
    # Deliberately corrupted archives.
    valid = record("response", "a", block=b"text")
    corrupt = b"junk\nmore\n" + valid + record("resource", "") + valid[:-6]
    (tmp_path / "noise.warc").write_bytes(corrupt)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid) + gzip.compress(valid)[:30]
    )
    records = read_records(spark, str(tmp_path))
    actual = [
        (row.type, row.offset) for row in records.orderBy("file", "offset").collect()
    ]
    record_types = " ".join(record_type for record_type, _ in actual)
    assert record_types == "response damaged damaged response resource damaged"
    assert actual[3:5] == [("response", 10), ("resource", 10 + len(valid))]
    assert assemble_captures(records).count() == 5


def parse_payloads(content):
    return [parsed.payload for parsed in parse_file("made-up.warc", content)]


@pytest.mark.parametrize("length", ["3", "40", "99999", "9" * 5_000, "-1", ""], ids=len)
def test_invalid_content_length_affects_only_its_own_record(length):
    # The second record is deliberately corrupted.
    records = [record("resource", f"r{n}", block=b"text %d" % n) for n in range(4)]
    records[1] = records[1].replace(b"Length: 6", f"Length: {length}".encode())
    raw = b"".join(records)
    for content in (raw, gzip.compress(raw), b"".join(map(gzip.compress, records))):
        assert parse_payloads(content) == [b"text 0", None, b"text 2", b"text 3"]


@pytest.mark.parametrize("kept", [10, 31, 100])
def test_parses_record_immediately_after_truncated_record(kept):
    # Simulate a crawler that crashed mid-record and then resumed appending.
    first = record("response", "a", block=b"x" * 50)
    second = record("resource", "b", block=b"text")
    assert parse_payloads(first[:kept] + second) == [None, b"text"]


@pytest.mark.parametrize("size", [30, 100_000])
def test_corrupt_gzip_member_affects_only_its_own_record(size):
    blocks = [random.Random(n).randbytes(size) for n in range(4)]
    first, second, *rest = (
        gzip.compress(record("resource", "r", block=b)) for b in blocks
    )
    assert (
        parse_payloads(b"".join([first, bytes(9), second, *rest, bytes(9)])) == blocks
    )
    # Corrupt the second member's header, data or checksum, or truncate it.
    corrupt = [
        second[:pos] + b"oops" + second[pos + 4 :] for pos in (0, len(second) // 2, -8)
    ]
    for member in (*corrupt, second[: len(second) // 2]):
        assert parse_payloads(b"".join([first, member, *rest])) == [
            blocks[0],
            None,
            *blocks[2:],
        ]
