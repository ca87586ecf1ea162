"""Text, tag and attribute extraction from HTML pages.

Pages are scanned in the JVM with non-backtracking regexes that treat an unterminated tag,
comment or script as extending to the end of the page. Only character references are decoded in
Python, in Arrow batches, because the JVM has no lookup table of HTML entity names.
"""

from __future__ import annotations

import html
import html.entities
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    concat,
    flatten,
    greatest,
    lit,
    pandas_udf,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from tripflow.functions.logic import as_column

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_VALUE})*+(?:>|\z)"
_TAG = rf"/?[a-z]{_REST_OF_TAG}"
_COMMENT = r"!--(?>-?>|.*?(?:--!?>|\z))"
_DECLARATION = r"(?:[!?]|/(?![a-z]|\z))[^>]*+(?:>|\z)"


def _opening_tag_pattern(name: str) -> str:
    return rf"{name}(?=[\s/>]){_REST_OF_TAG}"


def _raw_text_element_pattern(name: str) -> str:
    return rf"{_opening_tag_pattern(name)}(?<!/>)(?>.*?(?=</{name}[\s/>]|\z))"


def _content_pattern(name: str, markup: str) -> str:
    return rf"(?:[^<]++|<(?!/{name}[\s/>])(?:{markup})?+)*+"


# Each pattern matches what follows a '<'. Tags inside a _NON_TEXT_MARKUP match are ignored, as is
# text inside a _MARKUP match.
_NON_TEXT_MARKUP = "|".join(
    [
        _COMMENT,
        _DECLARATION,
        _raw_text_element_pattern("script"),
        _raw_text_element_pattern("style"),
    ]
)
_NOSCRIPT = rf"{_opening_tag_pattern('noscript')}(?<!/>){_content_pattern('noscript', f'{_NON_TEXT_MARKUP}|{_TAG}')}"
_MARKUP = f"{_NON_TEXT_MARKUP}|{_NOSCRIPT}|{_TAG}"


def _extract_matches(page: Column | str, pattern: str) -> Column:
    return array_remove(regexp_extract_all(page, lit(pattern), 1), "")


def _strip_nested_noscript(page: Column | str) -> Column:
    """Replace the tags of nested noscript elements with spaces, since a regex cannot track nesting depth."""
    open_tag = f"{_opening_tag_pattern('noscript')}(?<!/>)"
    close_tag = _opening_tag_pattern("/noscript")
    content = f"(?:[^<]++|<(?!{open_tag}|{close_tag})(?:{_NON_TEXT_MARKUP}|{_TAG})?+)++"
    tokens = regexp_extract_all(
        page, lit(f"(?is)<{open_tag}|<{close_tag}|{content}"), 0
    )

    def consume_token(acc: Column, token: Column) -> Column:
        delta = (
            when(token.rlike(f"(?is)^<{open_tag}"), 1)
            .when(token.rlike(f"(?is)^<{close_tag}"), -1)
            .otherwise(0)
        )
        depth = greatest(acc.depth + delta, lit(0))
        is_nested_tag = (delta != 0) & (greatest(acc.depth, depth) > 1)
        return struct(
            depth.alias("depth"),
            concat(acc.page, when(is_nested_tag, " ").otherwise(token)).alias("page"),
        )

    flattened = aggregate(
        tokens, struct(lit(0).alias("depth"), lit("").alias("page")), consume_token
    )["page"]
    return when(regexp_count(page, lit("(?i)<noscript")) > 1, flattened).otherwise(
        as_column(page)
    )


def extract_visible_text(page: Column | str) -> Column:
    """Replace every tag, comment, script, style and noscript element with a space."""
    return regexp_replace(_strip_nested_noscript(page), f"(?is)<(?:{_MARKUP})", " ")


def extract_text_nodes(page: Column | str, element: str) -> Column:
    """Extract the text nodes inside every ``element`` of the page."""
    pattern = f"(?is)<(?:{_opening_tag_pattern(element)}(?<!/>)({_content_pattern(element, _MARKUP)})|{_MARKUP})"
    contents = _extract_matches(_strip_nested_noscript(page), pattern)
    return flatten(
        transform(contents, lambda content: split(content, f"(?is)<(?:{_MARKUP})"))
    )


def extract_opening_tags(page: Column | str, element: str) -> Column:
    """Extract every opening ``element`` tag outside comments and scripts, for :func:`extract_attribute_values`."""
    return _extract_matches(
        page, f"(?is)<(?:({_opening_tag_pattern(element)})|{_NON_TEXT_MARKUP}|{_TAG})"
    )


def extract_attribute_values(tags: Column | str, name: str) -> Column:
    """Extract and decode attribute ``name`` for each tag from :func:`extract_opening_tags`, or '' if it is missing."""
    other_attribute = rf"(?!{name}[\s/=>])[^\s/>][^\s/=>]*+(?:\s*+=\s*+{_VALUE})?+"
    attribute_value = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"(?is)\A[^\s/>]++(?:[\s/]++|{other_attribute})*+{name}\s*+=\s*+{attribute_value}"
    values = transform(tags, lambda tag: regexp_extract(tag, pattern, 1))

    def decode_reference(match: re.Match) -> str:
        # In attributes, only complete entity names are decoded, so "?a=1&region=2" keeps its "&reg".
        is_reference = match[1].startswith("#") or match[1] in html.entities.html5
        return html.unescape(match[0]) if is_reference else match[0]

    def decode(batch: pd.Series) -> pd.Series:
        reference_re = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")
        return batch.map(
            lambda texts: [reference_re.sub(decode_reference, text) for text in texts],
            na_action="ignore",
        )

    return pandas_udf(decode, ArrayType(StringType()))(values)


def decode_text(text: Column | str) -> Column:
    """Decode HTML character references such as ``&nbsp;`` and ``&#39;``."""

    def decode(batch: pd.Series) -> pd.Series:
        return batch.map(html.unescape, na_action="ignore")

    return pandas_udf(decode, StringType())(text)


def decode_texts(texts: Column | str) -> Column:
    """Like :func:`decode_text`, but for an array of strings."""

    def decode(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda texts: [html.unescape(text) for text in texts], na_action="ignore"
        )

    return pandas_udf(decode, ArrayType(StringType()))(texts)
