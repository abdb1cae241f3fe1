"""URL canonicalization based on RFC 3986, section 6.2."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Query parameters used only for referral tracking.
TRACKING_PARAMETER = (
    r"(?i)^(utm_[a-z_]*|dclid|fbclid|gclid|mc_cid|mc_eid|msclkid|yclid)(=|$)"
)

# Captures scheme, host with port, path and query. User info and fragment are ignored.
_URL_PATTERN = r"(?s)^\s*<?([a-zA-Z][a-zA-Z0-9+.-]*://)(?:[^/?#]*@)?([^/?#>\s]*)([^?#>]*?)(?:\?([^#>]*?))?(?:#.*|>?\s*)$"
_DEFAULT_PORT = r"^(?:(http://.*?)\.?(?::(?:80)?)?|(https://.*?)\.?(?::(?:443)?)?)$"

# Percent-encodings of unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE = r"(?i)^(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL. Values without a host are only trimmed, and become null if empty.

    Lowercases the scheme and host, drops default ports, decodes unreserved characters and uppercases
    other percent-encodings. Removes dot segments and tracking parameters, and sorts the remaining parameters
    by name. The "www." prefix and the http/https distinction are preserved, as they may serve different content.
    """

    def extract_group(index: int) -> Column:
        return regexp_extract(url, _URL_PATTERN, index)

    origin = regexp_replace(
        lower(regexp_replace(url, _URL_PATTERN, "$1$2")), _DEFAULT_PORT, "$1$2"
    )
    has_escapes = url.contains("%")
    path = when(
        has_escapes | url.contains("/."),
        _remove_dot_segments(_normalize_percent_encoding(extract_group(3))),
    ).otherwise(extract_group(3))
    query = when(
        url.contains("?"),
        _sort_query_params(_normalize_percent_encoding(extract_group(4))),
    ).otherwise("")
    canonical = concat(
        origin, regexp_replace(path, "^$", "/"), regexp_replace(query, "^(?=.)", "?")
    )
    return when(url.rlike(_URL_PATTERN), canonical).otherwise(
        nullif(trim(url), lit(""))
    )


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_chunk(chunk: Column, index: Column) -> Column:
        hex_code = left(chunk, lit(2))
        decoded = when(chunk.rlike(_UNRESERVED_ESCAPE), unhex(hex_code).cast("string"))
        normalized = decoded.otherwise(concat(lit("%"), upper(hex_code)))
        return when(index == 0, chunk).otherwise(
            concat(normalized, substr(chunk, lit(3)))
        )

    return array_join(
        transform(split(text, r"%(?=\p{XDigit}{2})"), normalize_chunk), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _sort_query_params(query: Column) -> Column:
    """Drop empty and tracking parameters and sort by name. Repeated parameters keep their order, which may matter."""
    params = F.filter(
        split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER)
    )
    keyed = transform(
        params,
        lambda pair, index: struct(
            substring_index(pair, "=", 1), index, pair.alias("pair")
        ),
    )
    return array_join(sort_array(keyed)["pair"], "&")
