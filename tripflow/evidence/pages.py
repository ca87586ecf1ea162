"""Text extraction and source classification for fetched pages. All transformations are row-wise, with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    sha2,
    substring,
    transform,
    try_element_at,
    when,
)

from tripflow.functions import markup
from tripflow.functions.text import split_sentences, squeeze, strip
from tripflow.functions.urls import is_http_url, normalize_url
from tripflow.operators.matching import with_first_matching_rule
from tripflow.sources.inputs import read_input

# Names of the meta tags that hold a page's publication or update date.
DATE_TAGS = (
    "article:published_time",
    "og:published_time",
    "og:updated_time",
    "date",
    "date-published",
    "pubdate",
)

# A sentence is evidence if it contains any of KEYWORDS as a substring, or a word starting with LEADING_KEYWORD.
KEYWORDS = ("hour", "medallion", "chauffeur", "bacp", "lease")
LEADING_KEYWORD = "shift"
PASSAGES_PER_PAGE = 12
PASSAGE_LENGTH = 400

# (category, authority) for, respectively: a page that matches a rule and whose title indicates a
# taxi company, an unmatched page about the city, and any other unmatched page.
COMPANY_SOURCE = ("company", "primary-industry")
CITY_SOURCE = ("portal", "secondary")
OTHER_SOURCE = ("other", "tertiary")
CITY_NAME = "chicago"


def _first_non_blank(texts: Column) -> Column:
    return coalesce(get(array_remove(transform(texts, strip), ""), 0), lit(""))


def with_page_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``title``, ``meta_description``, ``publication_date_hint`` and ``full_text``."""
    html = coalesce("html", lit(""))
    attributes = [
        markup.extract_attribute_values("_metas", key).alias(key)
        for key in ("name", "property", "content")
    ]

    def get_meta_contents(*names: str) -> Column:
        def matches_name(meta: Column) -> Column:
            return lower(
                when(meta["name"] != "", meta["name"]).otherwise(meta["property"])
            ).isin(*names)

        return F.filter("_metas", matches_name)["content"]

    return (
        pages.withColumn("_metas", markup.extract_opening_tags(html, "meta"))
        .withColumn("_metas", arrays_zip(*attributes))
        .withColumns(
            {
                "title": _first_non_blank(
                    markup.decode_texts(markup.extract_text_nodes(html, "title"))
                ),
                "meta_description": _first_non_blank(get_meta_contents("description")),
                "publication_date_hint": strip(
                    coalesce(
                        try_element_at(get_meta_contents(*DATE_TAGS), lit(-1)), lit("")
                    )
                ),
                "full_text": squeeze(
                    markup.decode_text(markup.extract_visible_text(html))
                ),
            }
        )
        .drop("html", "_metas")
    )


def _is_evidence(sentence: Column) -> Column:
    # A lookahead on the first letter lets the regex skip most positions without trying every keyword.
    initials = "".join(word[0] for word in (*KEYWORDS, LEADING_KEYWORD))
    prefix_pattern = rf"{LEADING_KEYWORD}(?<![\p{{L}}\p{{N}}_]{LEADING_KEYWORD})"
    return sentence.rlike(
        f"(?i)(?=[{initials}])(?:{'|'.join(KEYWORDS)}|{prefix_pattern})"
    )


def extract_passages() -> Column:
    """Return a page's first twelve sentences that match a keyword. Requires the columns from :func:`with_page_text`."""
    metadata_cols = [
        nullif(col(name), lit("")) for name in ("meta_description", "title")
    ]
    matching_sentences = F.filter(
        split_sentences(concat_ws(". ", *metadata_cols, "full_text")), _is_evidence
    )
    passages = F.slice(matching_sentences, 1, PASSAGES_PER_PAGE)
    return transform(
        passages, lambda sentence: substring(squeeze(sentence), 1, PASSAGE_LENGTH)
    )


def with_source_class(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``source_category`` and ``authority_level`` from each page's ``url`` and ``title``."""
    url, title = col("_url"), col("_title")
    lowercased_pages = pages.withColumns(
        {"_url": lower("url"), "_title": lower("title")}
    )
    matches_rule = col("rule").isNotNull()
    is_taxi_company = title.contains("company") & (
        title.contains("taxi") | title.contains("cab")
    )
    source_class = (
        when(matches_rule & is_taxi_company, lit(list(COMPANY_SOURCE)))
        .when(matches_rule, array("rule.category", "rule.authority"))
        .when(
            url.contains(CITY_NAME) | title.contains(CITY_NAME), lit(list(CITY_SOURCE))
        )
        .otherwise(lit(list(OTHER_SOURCE)))
    )
    return (
        with_first_matching_rule(
            lowercased_pages, "fetch_id", ["_url", "_title"], rules
        )
        .withColumns(
            {"source_category": source_class[0], "authority_level": source_class[1]}
        )
        .drop("_url", "_title", "rule")
    )


def url_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each fetched HTTP(S) URL and derive a stable hash key for it."""
    return (
        read_input(spark, data_dir, "fetched_pages")
        .filter(is_http_url("url"))
        .select("fetch_id", normalize_url("url").alias("normalized_url"))
        .withColumn("url_key", sha2("normalized_url", 256))
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, description, publication date hint and full visible text of each fetched page."""
    return with_page_text(
        read_input(spark, data_dir, "fetched_pages").select("fetch_id", "html")
    )


def source_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fetched page a source category and authority level using ordered rules on its URL and title."""
    pages = read_input(spark, data_dir, "fetched_pages").withColumn(
        "url", coalesce(normalize_url("url"), "url")
    )
    classified_pages = with_source_class(
        with_page_text(pages), read_input(spark, data_dir, "source_rules")
    )
    return classified_pages.select("fetch_id", "source_category", "authority_level")


def evidence_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twelve sentences per page that mention shifts, hours, leases or licensing."""
    passages = page_text(spark, data_dir).select(
        "fetch_id", posexplode(extract_passages()).alias("position", "passage")
    )
    return passages.select(
        "fetch_id", (col("position") + 1).alias("passage_number"), "passage"
    )
