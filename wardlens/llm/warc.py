"""Read and parse web archive (WARC, ISO 28500) records into DataFrames."""

import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_substr,
    replace,
    substr,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

from wardlens.llm import tasks

LINE_END = "\r\n"
_BLANK_LINE = LINE_END * 2


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``record`` and its source ``file`` from the ``.warc`` and ``.warc.gz`` files under a path.

    Files are streamed, so they can be any size. A truncated or malformed file raises an error.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return tasks.map_batches(
        reader.load(path).select("path"), _read_files, "file string, record binary"
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse each ``record`` into its WARC metadata and HTTP response.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``date``, ``profile``, ``payload_digest``,
    ``truncated`` (also true for segmented records), the HTTP ``status``, the ``headers`` as lines
    of text, and the binary ``payload``. Missing or malformed fields are null. Other input columns are dropped.
    """
    fields, block = _split_headers_and_body(col("record").cast("binary"))
    records = raw_df.select(fields.alias("fields"), block.alias("block"))
    content_length = get_header(col("fields"), "Content-Length").try_cast("int")
    http_head, payload = _split_headers_and_body(substring("block", 1, content_length))
    is_truncated = octet_length("block") < content_length
    records = records.select(
        "fields",
        http_head.alias("message"),
        payload.alias("payload"),
        is_truncated.alias("cut_short"),
    )

    def get_warc_field(name: str) -> Column:
        return get_header(col("fields"), f"WARC-{name}")

    is_http = col("message").startswith("HTTP/")
    is_marked_partial = col("fields").rlike(r"(?i)\nWARC-(Truncated|Segment-Number):")
    return records.select(
        get_warc_field("Record-ID").alias("record_id"),
        lower(get_warc_field("Type")).alias("record_type"),
        get_warc_field("Target-URI").alias("target_uri"),
        try_to_timestamp(get_warc_field("Date")).alias("date"),
        get_warc_field("Profile").alias("profile"),
        get_warc_field("Payload-Digest").alias("payload_digest"),
        (is_marked_partial | col("cut_short")).alias("truncated"),
        regexp_extract("message", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        when(
            is_http, substr("message", length(substring_index("message", "\n", 1)) + 2)
        ).alias("headers"),
        when(is_http, col("payload")).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if missing or empty."""
    header_line = regexp_substr(
        concat(lit("\n"), headers), lit(rf"(?i)\n{name}:[ \t]*[^\s][^\r\n]*")
    )
    return btrim(substr(header_line, lit(len(name) + 3)), lit(" \t"))


def _split_headers_and_body(message: Column) -> tuple[Column, Column]:
    """Split a message at the first blank line into unfolded header text and body bytes."""
    head = substring_index(message.cast("string"), _BLANK_LINE, 1)
    unfolded = replace(
        replace(head, lit(f"{LINE_END}\t"), lit(" ")), lit(f"{LINE_END} "), lit(" ")
    )
    return make_valid_utf8(unfolded), substr(
        message, octet_length(head) + len(_BLANK_LINE) + 1
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        filesystem, path = tasks.resolve_file_system(uri)
        records, buffered_bytes = [], 0
        with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
            for record in _iter_records(stream, uri):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes > tasks.SLICE_BYTES:
                    yield [uri] * len(records), records
                    records, buffered_bytes = [], 0
        yield [uri] * len(records), records


def _iter_records(stream: BinaryIO, uri: str) -> Iterator[bytes]:
    for first_line in filter(bytes.strip, stream):
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        lengths = [
            line.partition(b":")[2].strip()
            for line in lines
            if line.lower().startswith(b"content-length:")
        ]
        if not (first_line.startswith(b"WARC/") and lengths and lengths[0].isdigit()):
            raise ValueError(f"{uri} has a malformed record: {first_line[:80]!r}")
        block = stream.read(int(lengths[0]))
        if len(block) < int(lengths[0]):
            raise ValueError(f"{uri} ends inside a record")
        yield b"".join([*lines, block])
