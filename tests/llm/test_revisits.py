"""Tests for WARC parsing and revisit resolution. All archives, including the corrupt ones, are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pytest

from tallybarn.llm import warc
from tallybarn.llm.revisits import resolve_revisits
from tallybarn.llm.urls import canonical_url
from tallybarn.llm.warc import parse_archives, read_warc
from tests.llm.support import documents
from tests.support import collect_sorted_rows

URL = "http://example.org/a"
PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(kind, name, second, block, url=URL, fields=()):
    timestamp = (
        "never"
        if second is None
        else f"{datetime.fromtimestamp(1_700_000_000 + second, UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {timestamp}",
        *fields,
    ]
    lines += [f"WARC-Target-URI: {url}"] * bool(url) + [
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def response(name, second, *headers, body=b"page", status="200 OK", **kwargs):
    header_bytes = "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode()
    return record("response", name, second, header_bytes + body, **kwargs)


def revisit(name, second, *headers, url=URL, fields=()):
    block = (
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
        if headers
        else b""
    )
    return record("revisit", name, second, block, url, [PROFILE, *fields])


def resolved(spark, *records):
    archives_df = documents(
        spark,
        [("crawl.warc", content) for content in records],
        "path string, data binary",
    )
    return resolve_revisits(
        parse_archives(archives_df.withColumn("content", archives_df["data"]))
    )


def test_reads_plain_gzipped_and_corrupt_files(spark, tmp_path):
    warc_like_body = b"\xff\x00\r\n\r\nWARC/1.1\r\n"
    records = [
        response("a", 0, "X-Long: one", "  two", body=warc_like_body),
        record("warcinfo", "b", 1, b"about", url=None),
    ]
    (tmp_path / "1.warc").write_bytes(
        records[0] + b"junk\r\nmore junk\r\n" + records[1][:-6]
    )
    (tmp_path / "2.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "3.warc.gz").write_bytes(gzip.compress(records[0])[:20])
    rows = read_warc(spark, str(tmp_path)).orderBy("path", "record_no").collect()
    assert [(row.record_id, row.status, row.payload, row.damage) for row in rows] == [
        ("a", 200, warc_like_body, None),
        (None, None, None, "not a record"),
        ("b", None, b"abo", "cut off"),
        ("a", 200, warc_like_body, None),
        ("b", None, b"about", None),
        (None, None, None, "broken compression"),
    ]
    assert rows[0].http_headers == [("x-long", "one two")]


def corrupt_byte(member, offset):
    corrupted = bytearray(member)
    corrupted[offset] ^= 0xFF
    return bytes(corrupted)


def split_valid_and_damaged(content):
    rows = list(warc._iter_records(content))
    valid_ids = [
        row["warc_headers"]["warc-record-id"] for row in rows if not row["damage"]
    ]
    return valid_ids, [row for row in rows if row["damage"]]


@pytest.mark.parametrize("held_bytes", [10, 1 << 20])
def test_corrupt_gzip_member_affects_only_one_record(monkeypatch, held_bytes):
    monkeypatch.setattr(warc, "_HELD_BYTES", held_bytes)
    first, second, *rest = (
        gzip.compress(response(str(n), n, body=b"page %d" % n * 50)) for n in range(100)
    )
    for corrupt_member in (
        second[:60],
        corrupt_byte(second, 0),
        corrupt_byte(second, 40),
        corrupt_byte(second, -6),
    ):
        valid_ids, [damaged_row] = split_valid_and_damaged(
            b"".join([first, corrupt_member, *rest, bytes(9)])
        )
        assert (
            valid_ids == [str(n) for n in range(100) if n != 1]
            and damaged_row["damage"] == "broken compression"
        )
    assert damaged_row["warc_headers"]["warc-record-id"] == "1"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("length", [2, 40, 777, 10**9])
def test_incorrect_content_length_affects_only_one_record(pack, length):
    records = [record("resource", str(n), n, b"whole") for n in range(100)]
    records[1] = records[1].replace(b"Length: 5", b"Length: %d" % length)
    valid_ids, [damaged_row] = split_valid_and_damaged(pack(b"".join(records)))
    assert valid_ids == [str(n) for n in range(100) if n != 1]
    assert (damaged_row["damage"], damaged_row["payload"]) == ("wrong length", b"whole")


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://User@Example.ORG:80/a/./b/../%7ec%2f?utm_source=x&b=2&a=%41#top": "http://example.org/a/~c%2F?a=A&b=2",
        "https://example.org:443": "https://example.org/",
        "https://example.org:80/A//b/..?": "https://example.org:80/A//",
        "http://example.org./100%/../../x/": "http://example.org/x/",
        "dns:example.org": "dns:example.org/",
        " ": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == cases


def test_cache_validators_determine_outcome(spark):
    last_modified = "Last-Modified: Mon, 01 Dec 2025 01:00:00 GMT"
    result_df = resolved(
        spark,
        response("old", 0, 'ETag: "1"'),
        response("new", 100, 'ETag: "2"', last_modified),
        response("partial", 110, 'ETag: "3"', fields=["WARC-Truncated: length"]),
        response("missing", 120, status="404 Not Found"),
        revisit("at once", 0, 'ETag: "1"'),
        revisit("between", 100, 'ETag: W/"1"', url="HTTP://EXAMPLE.org:80/a#x"),
        revisit("by date", 90_000, last_modified),
        revisit("by warc field", 200, fields=['WARC-Etag: "2"']),
        revisit("elsewhere", 200, 'ETag: "2"', url=URL + "/"),
        revisit("outdated", 200, 'ETag: "1"', last_modified),
        revisit("refers away", 200, last_modified, fields=["WARC-Refers-To: old"]),
        revisit("silent", 200),
    )
    assert collect_sorted_rows(
        result_df, "record_id", "outcome", "original_id", "payload"
    ) == [
        ("at once", "no_earlier_response", None, None),
        ("between", "resolved", "old", b"page"),
        ("by date", "resolved", "new", b"page"),
        ("by warc field", "resolved", "new", b"page"),
        ("elsewhere", "no_earlier_response", None, None),
        ("outdated", "validator_mismatch", "new", None),
        ("refers away", "validator_mismatch", "new", None),
        ("silent", "unvalidated", "new", b"page"),
    ]


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        'ETag: "1"',
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "X-Hop: kept",
    ]
    revisit_headers = [
        'etag: "1"',
        "Content-Length: 0",
        "Vary: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    assert resolved(
        spark, response("a", 0, *stored_headers), revisit("b", 1, *revisit_headers)
    ).first().http_headers == [
        *[
            ("content-length", "4"),
            ("x-hop", "kept"),
            ("etag", '"1"'),
            ("vary", "c"),
            ("age", "5"),
        ]
    ]


def test_single_hot_url_matches_brute_force(spark):
    rng = random.Random(0)
    fetch_times, revisit_times = (
        [rng.randrange(300) * 700 for _ in range(n)] for n in (60, 600)
    )
    responses = [(second, f"r{i:02}") for i, second in enumerate(fetch_times)]
    records = [
        response(record_id, second, body=record_id.encode())
        for second, record_id in responses
    ]
    records += [revisit(i, second) for i, second in enumerate(revisit_times)]
    for row in resolved(spark, *records).collect():
        _, expected_id = max(
            (
                candidate
                for candidate in responses
                if candidate[0] < revisit_times[int(row.record_id)]
            ),
            default=(0, None),
        )
        assert (row.original_id, row.payload) == (
            expected_id,
            expected_id and expected_id.encode(),
        )


def test_multiple_urls_with_validators_match_brute_force(spark):
    rng = random.Random(1)
    records = []
    latest_by_url = {}
    expected = []
    for second in range(0, 400_000, 1000):
        url = f"{URL}/{rng.randrange(30)}"
        etag = rng.choice([None, "1", "2"])
        headers = [f'ETag: "{etag}"'] * bool(etag)
        record_id = str(second)
        if rng.random() < 0.4:
            records.append(response(record_id, second, *headers, url=url))
            latest_by_url[url] = record_id, etag
            continue
        records.append(revisit(record_id, second, *headers, url=url))
        original_id, stored_etag = latest_by_url.get(url, (None, None))
        validation_outcome = "resolved" if etag == stored_etag else "validator_mismatch"
        outcome = (
            "no_earlier_response"
            if not original_id
            else validation_outcome if etag and stored_etag else "unvalidated"
        )
        expected.append((record_id, outcome, original_id))
    rng.shuffle(records)
    archive = b"".join(map(gzip.compress, records))
    assert collect_sorted_rows(
        resolved(spark, archive), "record_id", "outcome", "original_id"
    ) == sorted(expected)


def test_handles_null_empty_duplicate_and_large_inputs(spark):
    large_response = response("a", 0, body=b"x" * 5_000_000)
    revisit_record = revisit("b", 1)
    result_df = resolved(
        spark,
        None,
        b"",
        large_response,
        large_response,
        revisit_record,
        revisit_record,
        revisit("c", None),
        revisit("d", 1, url=None),
    )
    assert collect_sorted_rows(
        result_df.selectExpr("record_id", "outcome", "length(payload)")
    ) == [
        *[("b", "unvalidated", 5_000_000)] * 2,
        *[("c", "no_earlier_response", None), ("d", "no_earlier_response", None)],
    ]
    assert resolved(spark).count() == 0
