"""Unicode-aware whitespace normalization and sentence splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split, trim

# Matches whitespace control characters and Unicode separators, including the no-break space.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def strip(text: Column | str) -> Column:
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(
        regexp_replace(
            text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))", " "
        )
    )


def split_sentences(text: Column | str) -> Column:
    """Split on whitespace between sentence-ending punctuation and an uppercase letter."""
    return split(text, rf"(?<=[.!?]){WHITESPACE_PATTERN}++(?=[A-Z])")
