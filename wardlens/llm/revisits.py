"""Resolve a web archive's "server not modified" revisit records to their original content.

A revisit stores a 304 response, which has no body. Its content comes from the latest prior full
response for the same canonical URL, provided that their validators match. The stored headers are
updated with those of the 304, following the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join range-partitions the records evenly by URL and time, without their payloads. The last
preceding response is carried into each partition, so one URL can span any number of partitions.
Payloads are fetched afterwards, with a join that is salted for content referenced by many revisits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    lower,
    max_by,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
)

from wardlens.llm.ranges import preceding_partitions_window, range_partition_and_index
from wardlens.llm.urls import canonicalize_url
from wardlens.llm.warc import LINE_END, get_header
from wardlens.operators.skew import HotKeys, join_skewed
from wardlens.sources.scratch import stage

RESOLVED = "resolved"

# Headers that a 304 never updates: those describing the stored payload, and hop-by-hop headers.
CONTENT_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, given records in the ``warc.parse_records`` schema.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``date``, the ``source_id`` and ``source_date``
    of the latest untruncated 200 response strictly before it, and one of these ``outcome`` values:

    - ``no_url_or_date`` or ``no_earlier_response``: no source response was found;
    - ``digest_mismatch``, ``etag_mismatch`` or ``last_modified_mismatch``: the response is a different version;
    - ``no_validator``: neither record has a validator that the server could have matched;
    - ``resolved``: only these rows have the merged ``headers`` and the ``payload``.

    There is no fallback to older responses. Timestamp ties are broken by the greatest record id, then by
    the remaining fields. Duplicate revisits each get a row, while duplicate responses count once. Other or
    null record types are ignored, as are extra columns. The result is empty if there are no revisits.
    """
    is_not_modified = coalesce(
        col("profile").rlike("/server-not-modified>?$"), col("status") == 304
    )
    is_revisit = (col("record_type") == "revisit") & is_not_modified
    is_full_response = (
        (col("record_type") == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
    )
    capture = struct("date", "record_id", "payload_digest", "headers")
    payload = when(is_full_response, coalesce("payload", lit(b"")))
    capture_cols = when(is_revisit, capture).alias("revisit"), when(
        is_full_response, capture
    ).alias("response")
    url = canonicalize_url(col("target_uri")).alias("url")
    captures_df = stage(
        records_df.select(url, "date", *capture_cols, _payload_key(payload))
    )

    matches_df = stage(_classify_revisits(_match_latest_prior_response(captures_df)))
    resolved_df = matches_df.filter(col("outcome") == RESOLVED)
    unresolved_df = matches_df.filter(col("outcome") != RESOLVED)
    # Drop nulls with explode instead of a filter: predicate pushdown would parse each record again.
    responses_df = records_df.select(
        explode(array_compact(array(payload))).alias("payload")
    )
    keyed_payloads_df = responses_df.select(
        inline(array(struct(_payload_key(col("payload")), "payload")))
    )
    referenced_keys_df = resolved_df.select("content").distinct()
    payloads_df = keyed_payloads_df.dropDuplicates(["content"]).join(
        referenced_keys_df, "content", "left_semi"
    )
    enriched_df = join_skewed(
        resolved_df, payloads_df, HotKeys(resolved_df, "content", spread_by="place")
    )
    return enriched_df.unionByName(unresolved_df, allowMissingColumns=True).drop(
        "content", "place"
    )


def _payload_key(payload: Column) -> Column:
    """Hash the payload for use as a join key, since record ids may be missing or duplicated."""
    return unhex(sha2(payload, 256)).alias("content")


def _match_latest_prior_response(captures_df: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest prior ``response`` for its URL, or null if there is none."""
    is_response = isnotnull("response") & isnotnull("url") & isnotnull("date")
    # Nulls sort first, so a revisit precedes responses with the same timestamp.
    sort_keys = ["url", "date", "response", "content"]
    timeline_df = range_partition_and_index(
        captures_df.filter(is_response | isnotnull("revisit")), sort_keys
    )
    timeline_df = timeline_df.withColumn(
        "offer", when(is_response, struct("response.*", "url", "content"))
    )

    last_responses_df = (
        timeline_df.filter(is_response)
        .groupBy("part")
        .agg(max_by("offer", "position").alias("offer"))
    )
    partitions_df = (
        timeline_df.select("part").distinct().join(last_responses_df, "part", "left")
    )
    carryover_df = partitions_df.select(
        "part",
        last("offer", ignorenulls=True)
        .over(preceding_partitions_window())
        .alias("handed"),
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_response = coalesce(
        last("offer", ignorenulls=True).over(running_window), "handed"
    )
    revisits_df = (
        timeline_df.join(broadcast(carryover_df), "part")
        .withColumn("latest", latest_response)
        .filter(isnotnull("revisit"))
    )
    return revisits_df.withColumn(
        "response", when(col("latest.url") == col("url"), col("latest"))
    )


def _classify_revisits(matches_df: DataFrame) -> DataFrame:
    validators_df = matches_df.withColumns(
        {"new": _extract_validators("revisit"), "old": _extract_validators("response")}
    )
    classified_df = validators_df.withColumn(
        "outcome", _compare_validators(col("new"), col("old"))
    )
    merged_headers = _merge_headers(col("response.headers"), col("revisit.headers"))
    return classified_df.select(
        "revisit.record_id",
        "url",
        "date",
        "outcome",
        col("response.record_id").alias("source_id"),
        col("response.date").alias("source_date"),
        when(col("outcome") == RESOLVED, merged_headers).alias("headers"),
        "response.content",
        struct("part", "position").alias("place"),
    )


def _extract_validators(capture_col: str) -> Column:
    headers = col(f"{capture_col}.headers")
    digest = lower(f"{capture_col}.payload_digest").alias("digest")
    return struct(
        get_header(headers, "ETag").alias("etag"),
        get_header(headers, "Last-Modified").alias("modified"),
        digest,
    )


def _compare_validators(revisit: Column, stored: Column) -> Column:
    """Return the outcome based on the revisit's strongest validator, which the stored response must also have.

    A weak ETag on the revisit matches a stored strong ETag of the same value, but not vice versa. A 304 may
    omit Last-Modified, so one without validators matches a response that has Last-Modified but no ETag.
    """
    same_algorithm = substring_index(revisit.digest, ":", 1) == substring_index(
        stored.digest, ":", 1
    )
    same_etag = (revisit.etag == stored.etag) | (
        revisit.etag == concat(lit("W/"), stored.etag)
    )
    return (
        when(isnull("url") | isnull("date"), "no_url_or_date")
        .when(isnull("response"), "no_earlier_response")
        .when(same_algorithm & (revisit.digest != stored.digest), "digest_mismatch")
        .when(
            revisit.etag.isNotNull(),
            when(same_etag, RESOLVED).otherwise("etag_mismatch"),
        )
        .when(revisit.modified == stored.modified, RESOLVED)
        .when(revisit.modified.isNotNull(), "last_modified_mismatch")
        .when(
            same_algorithm | (stored.modified.isNotNull() & stored.etag.isNull()),
            RESOLVED,
        )
        .otherwise("no_validator")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that aren't overridden, followed by the updates, preserving the order of each."""

    def parse_headers(raw_headers: Column) -> Column:
        header_lines = F.filter(
            split(coalesce(raw_headers, lit("")), r"\r?\n"),
            lambda line: line.contains(":"),
        )
        return transform(
            header_lines,
            lambda line: struct(_header_name(line).alias("key"), line.alias("line")),
        )

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            parse_headers(stored_headers),
            lambda header: ~array_contains(updates["key"], header["key"]),
        )
        return array_join(concat(unchanged, updates)["line"], LINE_END)

    connection_options = split(
        lower(coalesce(get_header(revisit_headers, "Connection"), lit(""))), r"\s*,\s*"
    )
    excluded_names = concat(
        lit([*CONTENT_HEADERS, *CONNECTION_HEADERS]), connection_options
    )
    allowed_updates = _evaluate_once(
        excluded_names,
        lambda names: F.filter(
            parse_headers(revisit_headers),
            lambda header: ~array_contains(names, header["key"]),
        ),
    )
    return _evaluate_once(allowed_updates, apply_updates)


def _header_name(line: Column) -> Column:
    return lower(trim(substring_index(line, ":", 1)))


def _evaluate_once(value: Column, func) -> Column:
    """Evaluate ``value`` once and apply ``func`` to it. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), func)[0]
