import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from linkready.llm import queries, sql
from linkready.llm.capture_index import build_capture_histories, merge_runs
from linkready.llm.warc import parse_record, read_warc, read_warc_files, write_warc
from tests.llm.support import make_docs_df, sort_rows
from tests.support import assert_same_table, collect_sorted_rows, run_sql

PAGES_SCHEMA = "page_id long, url string, html string"


def make_third_party_record(record_no, record_type, block, *extra_headers):
    """Build a synthetic WARC record formatted like third-party crawler output."""
    lines = [
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <urn:x:{record_no}>",
        *extra_headers,
    ]
    lines += [
        f"WARC-Date: 2020-01-0{record_no}T00:00:00Z",
        f"content-length:\r\n {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_payloads_are_deduplicated_on_write_and_resolved_on_read(spark, tmp_path):
    shared_payload = "é" * 500
    small_payload = "x" * 999
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_payload = random.Random(1).randbytes(2_000_000).hex()
    pages = [
        (n, f"http://a.example/{n}", shared_payload) for n in (1, 1, 2, 9, 9, None)
    ]
    pages += [
        (3, None, small_payload),
        (4, "", small_payload),
        (5, "http://a/\r\nX: y z", fake_boundary),
    ]
    pages += [
        (6, "no url", None),
        (7, "http://é/", ""),
        (8, "http://b/", large_payload),
    ]
    path = str(tmp_path / "with space")
    manifest_df = write_warc(
        make_docs_df(spark, pages, PAGES_SCHEMA).coalesce(2), path, archive_bytes=900
    )
    assert manifest_df.count() > 2

    records_df = read_warc(spark, path)
    assert collect_sorted_rows(records_df, "page_id", "payload") == sort_rows(
        (n, None if n in (1, 2) else (html or "").encode()) for n, _, html in pages
    )
    index_rows = build_capture_histories(records_df).collect()
    assert sort_rows(
        (r.page_id, r.refers_to, r.payload_bytes, r.payload_digest) for r in index_rows
    ) == (
        sort_rows(
            (
                n,
                9 if n in (1, 2) else None,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
            )
            for n, _, html in pages
            for payload in [(html or "").encode()]
        )
    )
    for row in index_rows:
        gzip_member = (tmp_path / path / row.archive).read_bytes()[row.offset :][
            : row.length
        ]
        record = gzip.decompress(gzip_member).decode()
        assert record.startswith(f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n")
        assert f"\r\nWARC-Target-URI: {row.url}\r\n" in record
    assert {"about:blank", "http://a/%0D%0AX:%20y%20z"} < {
        row.url for row in index_rows
    }


def test_histories_are_ordered_across_ranges_with_skewed_url_key(spark, tmp_path):
    rng = random.Random(2)
    url_keys = {
        "https://www.hot.example/?b=1&a=2#top": "example,hot)/?a=2&b=1",
        "http://HOT.example:80?a=2&b=1": "example,hot)/?a=2&b=1",
        "http://blog.hot.example/x": "example,hot,blog)/x",
        "http://a.org/": "org,a)/",
    }
    start = datetime(2024, 3, 31, tzinfo=UTC)
    timestamps = (start + timedelta(hours=n * 37 % 400) for n in range(400))
    pages = [
        (n, rng.choice(list(url_keys)), "", fetched_at)
        for n, fetched_at in enumerate(timestamps)
    ]
    write_warc(
        make_docs_df(spark, pages, f"{PAGES_SCHEMA}, at timestamp"),
        str(tmp_path),
        fetched_at="at",
    )
    index_df = build_capture_histories(
        read_warc(spark, str(tmp_path)), captures_per_range=30
    )

    totals = Counter(url_keys[url] for _, url, _, _ in pages)
    running_counts = Counter()
    expected = []
    for key, fetched_at, page_id in sorted(
        (url_keys[url], fetched_at, n) for n, url, _, fetched_at in pages
    ):
        running_counts[key] += 1
        expected.append(
            (
                running_counts.total(),
                key,
                f"{fetched_at:%FT%TZ}",
                running_counts[key],
                totals[key],
                page_id,
            )
        )
    columns = ("position", "url_key", "date", "capture_no", "n_captures", "page_id")
    assert sorted(index_df.select(*columns).collect()) == expected


def test_read_ignores_files_outside_manifest_and_raises_on_truncation(spark, tmp_path):
    [manifest_entry] = write_warc(
        make_docs_df(spark, [(1, "u", "x")], PAGES_SCHEMA), str(tmp_path)
    ).collect()
    content = (tmp_path / manifest_entry.archive).read_bytes()
    (tmp_path / "failed-attempt.warc.gz").write_bytes(content)
    assert read_warc(spark, str(tmp_path)).count() == 1
    (tmp_path / manifest_entry.archive).write_bytes(content[:-3])
    with pytest.raises(PythonException, match="ends after"):
        read_warc(spark, str(tmp_path)).count()


def test_third_party_archives_merge_into_one_history(spark, tmp_path):
    uri_header = "WARC-Target-URI: <http://a.example/>"
    content_type = "Content-Type: application/http"
    chunked_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    chunked_body = b"2;x=y\r\nab\r\nA\r\n1\r\n3456789\r\n0\r\n\r\n"
    plain_records = [
        make_third_party_record(1, "warcinfo", b"software: none"),
        make_third_party_record(
            2, "request", b"GET / HTTP/1.1\r\n\r\n", uri_header, content_type
        ),
        make_third_party_record(
            3,
            "response",
            chunked_headers + chunked_body,
            uri_header,
            content_type,
            "WARC-Page-ID: 7-f",
        ),
        make_third_party_record(6, "resource", b"a\r\n\r\nb", uri_header),
    ]
    gzip_records = [
        make_third_party_record(
            5, "response", chunked_headers + b"bare", uri_header, content_type
        ),
        make_third_party_record(
            4, "revisit", b"", uri_header, "WARC-Refers-To: <urn:x:3>"
        ),
    ]
    (tmp_path / "one crawl.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    (tmp_path / "notes.txt").write_text("no archive")

    records_df = read_warc_files(spark, str(tmp_path))
    assert [
        payload for _, payload in collect_sorted_rows(records_df, "date", "payload")
    ] == ([None, None, b"ab1\r\n3456789", None, b"bare", b"a\r\n\r\nb"])
    captures = [("response", 12), ("revisit", 12), ("response", 4), ("resource", 6)]
    columns = ("capture_no", "url_key", "record_type", "payload_bytes")
    assert collect_sorted_rows(build_capture_histories(records_df), *columns) == [
        (n, "example,a)/", *capture) for n, capture in enumerate(captures, 1)
    ]


def test_revisit_without_refers_to_is_resolved_by_digest(spark, tmp_path):
    uri_header = "WARC-Target-URI: http://a.example/"
    digest_prefix = "WARC-Payload-Digest: sha256:"
    records = [
        make_third_party_record(
            1, "resource", b"abc", uri_header, f"{digest_prefix}ONE"
        ),
        make_third_party_record(
            2, "resource", b"abc", uri_header, f"{digest_prefix}ONE"
        ),
        make_third_party_record(3, "resource", b"other", uri_header),
        make_third_party_record(4, "revisit", b"", uri_header, f"{digest_prefix}ONE"),
        make_third_party_record(
            5,
            "revisit",
            b"",
            uri_header,
            f"{digest_prefix}ONE",
            "WARC-Refers-To: <urn:x:3>",
        ),
        make_third_party_record(
            6, "revisit", b"", uri_header, f"{digest_prefix}UNSEEN"
        ),
        make_third_party_record(7, "revisit", b"", uri_header),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    index_df = build_capture_histories(read_warc_files(spark, str(tmp_path)))
    expected_sizes = [3, 3, 5, 3, 5, None, None]
    assert collect_sorted_rows(index_df, "capture_no", "payload_bytes") == list(
        enumerate(expected_sizes, 1)
    )


def test_rejects_malformed_records():
    valid_record = make_third_party_record(1, "resource", b"abc")
    for malformed_record in (
        valid_record[:-1],
        valid_record[:30],
        valid_record + valid_record,
        valid_record[1:],
        b"",
    ):
        with pytest.raises(ValueError, match="WARC record"):
            parse_record(malformed_record)


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(make_docs_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert build_capture_histories(read_warc(spark, str(tmp_path))).collect() == []


def test_report_matches_reference_sql(spark, sample_folder):
    expected = run_sql(sample_folder, sql.load_sql("archived_payloads"))
    report_df = queries.archived_pages(spark, sample_folder)
    assert_same_table(report_df.select(expected.column_names).toArrow(), expected)
