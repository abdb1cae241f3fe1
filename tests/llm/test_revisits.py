"""Tests for reading WARC records and resolving not-modified revisits. All records are synthetic."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, length

from tests.llm.archives import (
    ETAG,
    MONDAY,
    REVISIT_PROFILE_PREFIX,
    TUESDAY,
    URL,
    make_warc_record,
    response,
    revisit,
)
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    with_conflicting_columns,
)
from wardlens.llm.revisits import resolve_revisits
from wardlens.llm.urls import canonicalize_url
from wardlens.llm.warc import parse_records, read_archives


def parse_and_resolve(spark, records):
    parsed_df = parse_records(
        with_conflicting_columns(
            make_documents_df(spark, zip(records), "record binary"), "fields", "block"
        )
    )
    return resolve_revisits(
        with_conflicting_columns(parsed_df, "url", "outcome", "response")
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        " HTTP://user:made-up@Example.COM.:80 ": "http://example.com/",
        "<https://example.com:443/A/b.html#top>": "https://example.com/A/b.html",
        "https://www.example.com:80/?": "https://www.example.com:80/",
        "http://[::1]:8080/a/./b/../../../c/..": "http://[::1]:8080/",
        "http://example.com/%7euser/%c3%a9%2f/100%": "http://example.com/~user/%C3%A9%2F/100%",
        "http://example.com/?z=2&utm_source=x&a=%41&z=1&&gclid=7#f?g": "http://example.com/?a=A&z=2&z=1",
        "dns:Example.com ": "dns:Example.com",
        " ": None,
        None: None,
    }
    urls_df = make_documents_df(spark, zip(cases), "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_reads_plain_and_gzipped_archives_losslessly(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    records = [
        response("a", 1, ["X-Long: one\r\n\ttwo", "X-Name: é"], body=body),
        revisit("b", 2, []),
    ]
    (tmp_path / "one file.warc").write_bytes(b"".join(records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    parsed_df = parse_records(read_archives(spark, str(tmp_path))).select(
        "record_id", "status", "headers", "payload"
    )
    assert to_row_multiset(parsed_df) == {
        ("a", 200, "X-Long: one two\r\nX-Name: é", body): 2,
        ("b", 304, "", b""): 2,
    }

    (tmp_path / "cut.warc").write_bytes(records[0][:-50])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).count()


def test_validators_determine_outcome(spark):
    digest = "WARC-Payload-Digest: sha1:AAAA"
    other_digest = "WARC-Payload-Digest: sha1:BBBB"
    cases = [
        ([ETAG, MONDAY], ['etag:  "a" ', TUESDAY], "resolved"),
        ([ETAG], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], [ETAG], "etag_mismatch"),
        ([ETAG, MONDAY], ['ETag: "b"', MONDAY], "etag_mismatch"),
        ([MONDAY], [ETAG], "etag_mismatch"),
        ([ETAG, MONDAY], [MONDAY], "resolved"),
        ([MONDAY], [TUESDAY], "last_modified_mismatch"),
        ([MONDAY], [], "resolved"),
        ([ETAG], [], "no_validator"),
        ([], [], "no_validator"),
        ([digest], [digest], "resolved"),
        ([ETAG, digest], [ETAG, other_digest], "digest_mismatch"),
    ]
    records = [
        make_record(
            str(i),
            second,
            headers,
            url=f"{URL}{i}",
            fields=[header for header in headers if header.startswith("WARC")],
        )
        for i, (response_headers, revisit_headers, _) in enumerate(cases)
        for make_record, second, headers in (
            (response, 1, response_headers),
            (revisit, 2, revisit_headers),
        )
    ]
    actual = (
        parse_and_resolve(spark, records)
        .orderBy(col("record_id").cast("int"))
        .collect()
    )
    assert [row.outcome for row in actual] == [outcome for *_, outcome in cases]
    assert all(
        (row.outcome == "resolved")
        == (row.payload is not None)
        == (row.headers is not None)
        for row in actual
    )


def test_only_permitted_headers_are_updated(spark):
    old_headers = [
        "Content-Type: text/html",
        "Content-Length: 9",
        "Set-Cookie: a=1",
        "Server: one",
        ETAG,
        "X-Hop: old",
    ]
    new_headers = [
        "set-cookie: b=2",
        "Set-Cookie: c=3",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: new",
        ETAG,
    ]
    records = [
        response("a", 1, old_headers),
        revisit("b", 2, [*new_headers, "Age: 5"], url="HTTP://EXAMPLE.com#x"),
    ]
    actual = parse_and_resolve(spark, records).first()
    assert actual.headers.split("\r\n") == [
        *old_headers[:2],
        "Server: one",
        "X-Hop: old",
        *new_headers[:2],
        ETAG,
        "Age: 5",
    ]
    assert (actual.url, actual.source_id, actual.payload) == (URL, "a", b"body of a")


def test_uses_latest_prior_full_response_among_edge_case_records(spread_spark):
    large_body = b"x" * 5_000_000
    records = [revisit("too early", 1), response("old", 1), response("tie a", 5)]
    records += [response("tie b", 5, body=large_body)] * 2
    records += [
        response("error", 6, status=503),
        response("part", 7, fields=["WARC-Truncated: length"]),
    ]
    records += [
        response("cut", 8)[:-9],
        response("undated", None),
        response("nowhere", 2, url=None),
    ]
    records += [
        *[revisit("twice", 9)] * 2,
        revisit(None, 3),
        revisit("undated", None),
        revisit("nowhere", 9, url=None),
    ]
    records += [response("changed", 10, ['ETag: "b"'], body=b"")]
    records += [revisit("stale", 11), revisit("new", 11, ['ETag: "b"'])]
    records += [
        None,
        b"",
        b"\xff junk",
        make_warc_record(
            "revisit",
            "other",
            9,
            304,
            [],
            fields=[f"{REVISIT_PROFILE_PREFIX}/identical"],
        ),
    ]
    assert to_row_multiset(
        parse_and_resolve(spread_spark, records).select(
            "record_id", "outcome", "source_id", length("payload")
        )
    ) == {
        ("too early", "no_earlier_response", None, None): 1,
        (None, "resolved", "old", 11): 1,
        ("twice", "resolved", "tie b", len(large_body)): 2,
        ("undated", "no_url_or_date", None, None): 1,
        ("nowhere", "no_url_or_date", None, None): 1,
        ("stale", "etag_mismatch", "changed", None): 1,
        ("new", "resolved", "changed", 0): 1,
    }


def test_skewed_url_spanning_partitions_matches_brute_force(spread_spark):
    rng = random.Random(4)
    fetches = [
        (f"{URL}{max(rng.randrange(-30, 6), 0)}", rng.randrange(900), f"{i:03d}")
        for i in range(700)
    ]
    responses, revisits = fetches[:6], fetches[6:]
    records = [
        make_record(record_id, second, url=url)
        for make_record, group in ((response, responses), (revisit, revisits))
        for url, second, record_id in group
    ]

    def get_expected_payload(url: str, second: int) -> bytes | None:
        prior_responses = [
            fetch for fetch in responses if fetch[0] == url and fetch[1] < second
        ]
        return (
            f"body of {max(prior_responses)[2]}".encode() if prior_responses else None
        )

    expected = Counter(
        (record_id, get_expected_payload(url, second))
        for url, second, record_id in revisits
    )
    assert (
        to_row_multiset(
            parse_and_resolve(spread_spark, records).select("record_id", "payload")
        )
        == expected
    )


def test_returns_no_rows_without_revisits(spark):
    assert (
        parse_and_resolve(spark, []).collect()
        == parse_and_resolve(spark, [response("a", 1)]).collect()
        == []
    )
