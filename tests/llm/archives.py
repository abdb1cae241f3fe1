"""Builders for synthetic WARC records used in tests."""

URL = "http://example.com/"
REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit"
ETAG = 'ETag: "a"'
MONDAY = "Last-Modified: Mon, 01 Jan 2024"
TUESDAY = "Last-Modified: Tue, 02 Jan 2024"


def make_warc_record(
    kind, name, second, status, headers, body=b"", url=URL, fields=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body
    date = (
        None
        if second is None
        else f"2024-01-05T00:{second // 60:02d}:{second % 60:02d}Z"
    )
    warc_headers = {"Type": kind, "Record-ID": name, "Target-URI": url, "Date": date}
    lines = [
        "WARC/1.1",
        *(f"WARC-{key}: {value}" for key, value in warc_headers.items() if value),
        *fields,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, second, headers=(ETAG,), status=200, body=None, **more) -> bytes:
    body = f"body of {name}".encode() if body is None else body
    return make_warc_record("response", name, second, status, headers, body, **more)


def revisit(name, second, headers=(ETAG,), fields=(), **more) -> bytes:
    return make_warc_record(
        "revisit",
        name,
        second,
        304,
        headers,
        fields=[f"{REVISIT_PROFILE_PREFIX}/server-not-modified", *fields],
        **more,
    )
