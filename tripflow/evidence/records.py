"""Evidence pipeline outputs: one record per discovered URL, as JSON and CSV, and a run summary."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, lit, struct, when

from tripflow.evidence.pages import extract_passages, with_source_class, with_page_text
from tripflow.evidence.searches import aggregate_links_by_url, result_links
from tripflow.functions.urls import is_http_url, normalize_url
from tripflow.plans.catalog import Tables
from tripflow.sources import files
from tripflow.sources.delimited import read_csv, write_csv
from tripflow.sources.scratch import materialize, resolve_output_dir

RECORD_COLUMNS = (
    "url",
    "final_url",
    "title",
    "meta_description",
    "publication_date_hint",
    "fetch_timestamp_utc",
    "cached",
    "http_status",
    "source_category",
    "authority_level",
    "search_query_found_for",
    "evidence_passages",
)

# Delimiter used to join each array column in the CSV export.
LIST_SEPARATORS = {"search_query_found_for": " | ", "evidence_passages": " || "}

# Crawl outcomes in precedence order. A discovered URL gets the first that applies to any of its fetches.
OUTCOMES = ("pages_fetched", "pages_skipped_robots", "pages_failed", "pages_not_tried")
_FETCHED, _REFUSED, _FAILED, _NOT_TRIED = range(len(OUTCOMES))


def is_usable_fetch() -> Column:
    """Check that a fetch was not blocked by robots.txt and returned a 2xx status with non-empty HTML or plain text."""
    return (
        ~col("robots_allowed").eqNullSafe(False)
        & col("http_status").between(200, 299)
        & col("content_type").rlike("(?i)text/(?:html|plain)")
        & (col("html") != "")
    )


def assemble_records(
    links: DataFrame, fetches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build one record per linked URL from its latest usable fetch.

    Passages are extracted map-side, so HTML is never shuffled. The latest fetch is selected with
    an aggregate, so partial aggregation reduces even a frequently fetched URL to one row per task.
    """
    usable_fetches = fetches.filter(is_usable_fetch() & is_http_url("url")).withColumn(
        "url", normalize_url("url")
    )
    fetch = struct(
        col("fetched_at").alias("fetch_timestamp_utc"),
        "fetch_id",
        "final_url",
        "cached",
        "http_status",
        "title",
        "meta_description",
        "publication_date_hint",
        extract_passages().alias("evidence_passages"),
    )
    latest_fetches = (
        with_page_text(usable_fetches)
        .select("url", fetch.alias("fetch"))
        .groupBy("url")
        .agg(F.max("fetch").alias("fetch"))
    )
    linked_pages = latest_fetches.select("url", "fetch.*").join(
        aggregate_links_by_url(links), "url"
    )
    return with_source_class(linked_pages, rules).select(*RECORD_COLUMNS)


def summarise_run(
    searches: DataFrame, links: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return a single row with counts of searches, discovered URLs and URLs per crawl outcome."""
    outcome = (
        when(is_usable_fetch(), _FETCHED)
        .when(~col("robots_allowed"), _REFUSED)
        .otherwise(_FAILED)
    )
    fetch_outcomes = fetches.select(
        normalize_url("url").alias("url"), outcome.alias("outcome")
    )
    url_outcomes = (
        fetch_outcomes.union(links.select("url", lit(_NOT_TRIED)))
        .groupBy("url")
        .agg(
            F.min("outcome").alias("outcome"),
            (F.max("outcome") == _NOT_TRIED).alias("is_linked"),
        )
        .filter("is_linked")
    )
    counts = url_outcomes.agg(
        count("*").alias("urls_seen"),
        *[
            count_if(col("outcome") == code).alias(name)
            for code, name in enumerate(OUTCOMES)
        ],
    )
    return counts.select(searches.select(count("*")).scalar().alias("queries_run"), "*")


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


def _write_json(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    path = files.join(output_dir, "evidence", name)
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    rows.write.mode("overwrite").options(**options).json(path)
    return rows.sparkSession.read.schema(rows.schema).options(**options).json(path)


def _write_summary(summary: DataFrame, started_at: str, output_dir: str) -> DataFrame:
    materialized = materialize(summary)
    timestamped = materialized.select(
        lit(started_at).alias("started_utc"),
        lit(_utc_now_iso()).alias("finished_utc"),
        "*",
    )
    return _write_json(timestamped, output_dir, "summary_json").select(*summary.columns)


def export_csv(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the records to CSV with arrays joined into strings, and read them back. Null strings are returned as ''."""
    flattened = records.withColumns(
        {
            name: array_join(name, separator)
            for name, separator in LIST_SEPARATORS.items()
        }
    )
    path = files.join(output_dir, "evidence", "records_csv")
    write_csv(flattened, path, free_text=True)
    return read_csv(
        records.sparkSession, path, flattened.schema, free_text=True
    ).fillna("")


def evidence_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full evidence pipeline, writing the records as JSON and CSV along with a run summary."""
    started_at = _utc_now_iso()
    tables = Tables(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    links = materialize(result_links(tables["search_pages"]))
    records = assemble_records(links, tables["fetched_pages"], tables["source_rules"])
    stored_records = _write_json(records, target_dir, "records_json")
    export_csv(stored_records, target_dir)
    _write_summary(
        summarise_run(tables["search_pages"], links, tables["fetched_pages"]),
        started_at,
        target_dir,
    )
    return stored_records


def evidence_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the evidence records as a flat CSV, preserving embedded quotes, commas and line breaks."""
    tables = Tables(spark, data_dir)
    records = assemble_records(
        result_links(tables["search_pages"]),
        tables["fetched_pages"],
        tables["source_rules"],
    )
    return export_csv(records, resolve_output_dir(spark, output_dir))


def crawl_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return counts of searches and of URLs discovered, fetched, blocked, failed or never attempted."""
    started_at = _utc_now_iso()
    tables = Tables(spark, data_dir)
    summary = summarise_run(
        tables["search_pages"],
        result_links(tables["search_pages"]),
        tables["fetched_pages"],
    )
    return _write_summary(summary, started_at, resolve_output_dir(spark, output_dir))
