"""Web addresses: their query parameters and their normal form, all as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tripflow.functions.logic import as_column

# Query parameters whose names begin like this only track the visitor.
TRACKING_PREFIXES = ("utm_", "fbclid", "gclid")

# Scheme, host with port, and path. User info is matched and left out.
_URL_PATTERN = r"(?i)\A(https?://)(?:[^/?#]*@)?([^/?#]*+)([^?#]*+)"
_QUERY_PATTERN = r"\A[^?#]*+\?([^#]*+)"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def decode_form(text: Column) -> Column:
    """Decode a query name or value. A stray '%' stays, and bytes that are not UTF-8 become U+FFFD."""
    lenient = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # Unicode counts an encoded surrogate as three bad bytes, where the JVM would see one.
    return url_decode(regexp_replace(lenient, r"(?i)%ED(?=%[AB])", "%FF"))


def decode_percent(text: Column) -> Column:
    """As :func:`decode_form`, but '+' is not a space."""
    return decode_form(_replace(text, "+", "%2B"))


def encode_form(text: Column) -> Column:
    """Write spaces as '+' and escape everything but ASCII letters, digits and ``_.-~``."""
    return _replace(_replace(url_encode(text), "*", "%2A"), "%7E", "~")


def parse_query_parameters(url: Column | str) -> Column:
    """The decoded ``name`` and ``value`` of each query parameter, in order."""
    pieces = array_remove(split(regexp_extract(url, _QUERY_PATTERN, 1), "&"), "")
    return transform(
        pieces,
        lambda piece: struct(
            decode_form(substring_index(piece, "=", 1)).alias("name"),
            decode_form(regexp_extract(piece, r"(?s)=(.*)", 1)).alias("value"),
        ),
    )


def is_http_url(url: Column | str) -> Column:
    return as_column(url).rlike(r"(?i)\Ahttps?://")


def normalize_url(url: Column | str) -> Column:
    """One spelling for each web address; null for anything else.

    Scheme and host are put in lower case. User info, fragment and tracking parameters are dropped,
    and the other parameters are escaped in one way. Port and path stay as they are.
    """
    is_tracking = f"(?iu)\\A(?:{'|'.join(TRACKING_PREFIXES)})"
    kept = F.filter(
        parse_query_parameters(url),
        lambda parameter: ~parameter["name"].rlike(is_tracking),
    )
    query = transform(
        kept,
        lambda parameter, position: concat(
            when(position == 0, "?").otherwise("&"),
            encode_form(parameter["name"]),
            lit("="),
            encode_form(parameter["value"]),
        ),
    )
    scheme, host, path = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return when(
        is_http_url(url),
        concat(lower(concat(scheme, host)), path, array_join(query, "")),
    )
