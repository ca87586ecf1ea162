"""Extract result URLs from saved search pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    get,
    posexplode,
    struct,
    when,
    zip_with,
)

from tripflow.functions.markup import extract_attribute_values, extract_opening_tags
from tripflow.functions.urls import (
    decode_percent,
    normalize_url,
    parse_query_parameters,
)
from tripflow.sources.inputs import read_input

# The search engine's CSS class for result links, and the query parameter that holds a redirect's target URL.
RESULT_CLASS = "result__a"
REDIRECT_PARAMETER = "uddg"

RESULTS_PER_SEARCH = 8


def _unwrap_redirect(href: Column) -> Column:
    redirect_params = F.filter(
        parse_query_parameters(href),
        lambda p: (p["name"] == REDIRECT_PARAMETER) & (p["value"] != ""),
    )
    return coalesce(decode_percent(get(redirect_params, 0)["value"]), href)


def result_links(search_pages: DataFrame) -> DataFrame:
    """Extract the first eight HTTP(S) results per search, unwrapping redirects and normalizing URLs without a shuffle."""
    anchors = search_pages.select(
        "search_id", "search_query", extract_opening_tags("html", "a").alias("anchors")
    )
    target_urls = zip_with(
        extract_attribute_values("anchors", "class"),
        extract_attribute_values("anchors", "href"),
        lambda classes, href: when(
            classes.contains(RESULT_CLASS), _unwrap_redirect(href)
        ),
    )
    result_urls = F.slice(
        F.filter(target_urls, lambda url: url.rlike(r"\Ahttps?://")),
        1,
        RESULTS_PER_SEARCH,
    )
    return anchors.select(
        "search_id", "search_query", posexplode(result_urls).alias("position", "target")
    ).select(
        "search_id",
        "search_query",
        (col("position") + 1).alias("result_rank"),
        normalize_url("target").alias("url"),
    )


def aggregate_links_by_url(links: DataFrame) -> DataFrame:
    """Return one row per URL with the distinct queries that returned it, ordered by first occurrence.

    Queries are deduplicated before ``collect_list``, so even a URL that appears in every search
    collects only the values needed for its output row.
    """
    per_query = links.groupBy("url", "search_query").agg(
        F.min("search_id").alias("first_search"),
        count("*").alias("times"),
        F.min("result_rank").alias("rank"),
    )
    queries = array_sort(collect_list(struct("first_search", "search_query")))[
        "search_query"
    ]
    return per_query.groupBy("url").agg(
        queries.alias("search_query_found_for"),
        F.sum("times").alias("times_found"),
        F.min("rank").alias("best_rank"),
    )


def search_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight result URLs from each saved search page."""
    return result_links(read_input(spark, data_dir, "search_pages")).drop(
        "search_query"
    )


def discovered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per discovered URL with the search queries that returned it."""
    return aggregate_links_by_url(
        result_links(read_input(spark, data_dir, "search_pages"))
    )
