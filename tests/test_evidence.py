"""Test web page extraction against reference implementations using the standard library's HTML and URL parsers."""

from __future__ import annotations

import csv
import hashlib
import json
import random
from datetime import datetime
from pathlib import Path
from urllib.parse import quote

import pytest

from tests import by_hand
from tests.support import (
    as_tuples,
    assert_same_rows,
    create_input_df,
    read_rows,
    write_inputs,
)
from tripflow.evidence import pages, records, searches
from tripflow.functions.urls import normalize_url
from tripflow.operators.matching import with_first_matching_rule

# All URLs, usernames and HTML fragments here are synthetic, and many are intentionally malformed.
URL_PARTS = [
    ["http://", "https://", "HTTPS://", "ftp://", "//", ""],
    ["", "", "someone@", "a:b@c@"],
    [
        "city.example",
        "City.EXAMPLE:80",
        "chicago.example",
        "[::1]:8080",
        "bücher.example",
        "",
    ],
    ["", "/", "/A/%c3%a9", "/x@y", "/a b"],
]
QUERY_PIECES = [
    *[
        "a",
        "b=",
        "=c",
        "=",
        "&",
        "&",
        "&",
        "?",
        "#",
        "#x",
        "+",
        " ",
        "*",
        "~",
        "é",
        "🚕",
        "/",
        ";",
    ],
    *["utm_x=1", "UTM_", "my_utm_=2", "%75tm_a", "fbclid", "gclid_b=7"],
    *[
        "%",
        "%4",
        "%zz",
        "%2B",
        "%25",
        "%26",
        "%3d",
        "%7e",
        "%C3",
        "%A9",
        "%E2%82",
        "%F0%9F",
        "%ED%A0%80",
        "%FF",
        "%00",
    ],
]
PAGE_PIECES = [
    *[
        "<p>",
        "</p>",
        "<B>",
        "<br/>",
        '<a title="x > y">',
        "<a title='<!--'>",
        "<!DOCTYPE html>",
        "<?xml x?>",
    ],
    *[
        "<!-- An hour <b> -->",
        '<script>if (a<b) x("<p>Lease.</p><!--")</script>',
        "<STYLE a=b>p>q{}</STYLE>",
    ],
    *[
        '<script src="x"/>',
        "<noscript><p>A shift.</p></noscript>",
        "<scripted>",
        "<titled>",
    ],
    *["<title>", "</title>", "<TITLE> &nbsp; </TITLE>"],
    *["<title>Cab  Company\n news</title>", "<title>CHICAGO Étude</title>"],
    '<meta name="description" content=" Hours &amp; pay ">',
    *[
        "<meta name=description>",
        "<META content='It's odd' NAME='Description'/>",
        "<meta name=date content=2020>",
    ],
    *[
        '<meta name="" property="OG:Updated_Time" content=" 2021 ">',
        '<meta name="pubdate" content="">',
    ],
    *[
        '<meta data-name="date" name = "d&#97;te" content="a>b">',
        '<meta name=x property=date content="no">',
    ],
    *[
        " Night shift. ",
        " A makeshift stand! ",
        " _shift éshift. ",
        " They RELEASED it? ",
        " e.g. bacp. ",
        "Medallion",
    ],
    *[
        "&nbsp;",
        "&lt;b&gt;",
        "&#x1F695;",
        "&copy",
        "&bogus;",
        "&",
        "\u2003",
        "\x1f",
        "\r\n",
        " Ünder. ",
        "hour 🚕" * 70,
    ],
]
RULES = [
    {
        "rule_id": rule_id,
        "needle": substring,
        "category": f"kind {rule_id}",
        "authority": f"rank {rule_id}",
    }
    for rule_id, substring in [
        (5, "city.example"),
        (2, "étude"),
        (9, "news"),
        (7, "@"),
        (1, "c.ty"),
    ]
]


def random_url(rng: random.Random, num_query_tokens: int) -> str:
    query = "".join(rng.choices(QUERY_PIECES, k=num_query_tokens))
    return "".join(map(rng.choice, URL_PARTS)) + (f"?{query}" if query else "")


def random_inputs() -> dict[str, list[dict]]:
    rng = random.Random(3)
    urls = [random_url(rng, rng.choice([0, 0, 2])) for _ in range(150)]

    def random_anchor() -> str:
        url = rng.choice(urls)
        encoded = quote(url, safe="")
        href = rng.choice(
            [
                url,
                f"//s.example/?uddg=&amp;uddg={encoded}&amp;r=1",
                f"/l?uddg={quote(encoded)}#uddg=x",
                "",
            ]
        )
        templates = [
            '<a class="result__a" href="{}">',
            "<A HREF='{}' CLASS='big result__a'>",
            '<a href="{}">',
        ]
        return rng.choice(
            [
                *templates,
                *templates,
                f"<!-- {templates[0]} -->",
                '<abbr class=result__a href="{}">',
            ]
        ).format(href)

    timestamps = [datetime(2023, 9, 24, 2, 30), datetime(2023, 9, 24, 2, 30, 0, 123456)]
    return {
        "source_rules": RULES,
        "search_pages": [
            {
                "search_id": 100 - i,
                "search_query": rng.choice(
                    ["hours", "Hours", 'say "lease",\r\nplease ', " \\", ""]
                ),
                "searched_at": timestamps[0],
                "html": "".join(random_anchor() for _ in range(i)) if i % 11 else None,
            }
            for i in range(70)
        ],
        "fetched_pages": [
            {
                "fetch_id": i,
                "url": rng.choice(urls),
                "final_url": rng.choice([None, "", "url", "#a\rb\n", '\\"']),
                "fetched_at": rng.choice(timestamps),
                "cached": rng.random() < 0.5,
                "robots_allowed": rng.choice([True, True, None, False]),
                "http_status": rng.choice([200, 200, 200, 299, 300, None]),
                "content_type": rng.choice(
                    [
                        "text/html",
                        "Text/HTML; charset=x",
                        "text/plain",
                        "image/png",
                        None,
                    ]
                ),
                "html": (
                    "".join(rng.choices(PAGE_PIECES, k=rng.choice([0, 5, 20, 150])))
                    if i % 17
                    else None
                ),
            }
            for i in range(300)
        ],
    }


@pytest.fixture(scope="module", params=["sample", "random"])
def pages_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    return write_inputs(tmp_path_factory.mktemp("pages"), **random_inputs())


def collect_tuples(df) -> list[tuple]:
    return as_tuples(df.toArrow())


def expected_records(data_dir: str) -> list[tuple]:
    return by_hand.build_records(
        *(
            read_rows(data_dir, name)
            for name in ("search_pages", "fetched_pages", "source_rules")
        )
    )


def test_url_normalization(spark, pages_dir):
    expected = [
        (fetch["fetch_id"], url, hashlib.sha256(url.encode()).hexdigest())
        for fetch in read_rows(pages_dir, "fetched_pages")
        if (url := by_hand.normal_url(fetch["url"]))
    ]
    assert_same_rows(
        collect_tuples(pages.url_normalization(spark, pages_dir)), expected
    )


def test_normalize_url_matches_reference_and_is_idempotent(spark):
    rng = random.Random(1)
    urls_df = create_input_df(
        spark,
        "fetched_pages",
        [{"url": random_url(rng, rng.randint(0, 9))} for _ in range(5000)],
    )
    normalized_df = urls_df.select("url", normalize_url("url").alias("once"))
    for url, normalized, renormalized in collect_tuples(
        normalized_df.withColumn("again", normalize_url("once"))
    ):
        assert normalized == renormalized == by_hand.normal_url(url), url


def test_page_text(spark, pages_dir):
    expected = [
        (f["fetch_id"], *by_hand.page_text(f["html"]))
        for f in read_rows(pages_dir, "fetched_pages")
    ]
    assert_same_rows(collect_tuples(pages.page_text(spark, pages_dir)), expected)


def test_page_text_handles_truncated_and_large_html(spark):
    cases = {
        "a < b <": "a < b <",
        "kept <a href='cut": "kept",
        "kept <!-- cut <p> off": "kept",
        "kept <script> cut <p> off": "kept",
        "kept <noscript> cut <p> off": "kept",
        "<noscript><noscript>a</noscript>hidden</noscript>shown": "shown",
        "</noscript>a<noscript><!-- <noscript> --><noscript/></NOSCRIPT>b<noscript>c</noscript>d": "a b d",
        "<noscript>" * 50 + "</noscript>deep" * 49 + "</noscript>end": "end",
        "<a " + "x='y' " * 200_000 + ">end": "end",
        "<meta " + "x=y " * 200_000 + ">end": "end",
        "<!--" + "- " * 500_000 + "-->end": "end",
        "<noscript>" + "<p>no</p>" * 200_000 + "</noscript>end": "end",
        "<title>" + "<b> </b>" * 200_000 + "end": "end",
        "<title>a" + " " * 500_000 + "b": "a b",
        "<" * 200_000: "<" * 200_000,
    }
    result_df = pages.with_page_text(
        create_input_df(spark, "fetched_pages", [{"html": page} for page in cases])
    )
    assert [row.full_text for row in result_df.collect()] == list(cases.values())


def test_evidence_sentences(spark, pages_dir):
    expected = [
        (fetch["fetch_id"], position, passage)
        for fetch in read_rows(pages_dir, "fetched_pages")
        for position, passage in enumerate(by_hand.extract_passages(fetch["html"]), 1)
    ]
    assert_same_rows(
        collect_tuples(pages.evidence_sentences(spark, pages_dir)), expected
    )


def test_source_classification(spark, pages_dir):
    rules = read_rows(pages_dir, "source_rules")
    expected = [
        (f["fetch_id"], *by_hand.classify_source(f, rules))
        for f in read_rows(pages_dir, "fetched_pages")
    ]
    assert_same_rows(
        collect_tuples(pages.source_classification(spark, pages_dir)), expected
    )


@pytest.mark.parametrize("max_inline_rules", [1000, 0])
def test_inline_and_join_strategies_select_first_matching_rule(spark, max_inline_rules):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 12))) for _ in range(300)]
    substrings = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(40)},
        key=lambda s: (-len(s), s),
    )
    pages_df = create_input_df(
        spark,
        "fetched_pages",
        [{"fetch_id": n, "url": t, "html": t[::-1]} for n, t in enumerate(texts)],
    )
    rules_df = create_input_df(
        spark,
        "source_rules",
        [{"rule_id": n, "needle": s} for n, s in enumerate(substrings)],
    )
    result_df = with_first_matching_rule(
        pages_df, "fetch_id", ["url", "html"], rules_df, max_inline_rules
    )
    expected = [
        (t, next((s for s in substrings if s in t or s in t[::-1]), None))
        for t in texts
    ]
    assert_same_rows(result_df.select("url", "rule.needle").collect(), expected)


def test_search_result_links(spark, pages_dir):
    expected = [
        (search["search_id"], rank, url)
        for search in read_rows(pages_dir, "search_pages")
        for rank, url in enumerate(by_hand.extract_result_links(search["html"]), 1)
    ]
    assert_same_rows(
        collect_tuples(searches.search_result_links(spark, pages_dir)), expected
    )


def test_query_parameter_names_are_not_decoded_as_html_entities(spark):
    page = (
        '<a class=result__a href="http://x.example/?a=1&region=2&copy=3&amp;b=&#52;">'
    )
    links_df = searches.result_links(
        create_input_df(spark, "search_pages", [{"search_id": 1, "html": page}])
    )
    assert links_df.first().url == "http://x.example/?a=1&region=2&copy=3&b=4"


def test_discovered_urls(spark, pages_dir):
    expected = [
        (url, *aggregates)
        for url, aggregates in by_hand.aggregate_discovered_urls(
            read_rows(pages_dir, "search_pages")
        ).items()
    ]
    assert_same_rows(
        collect_tuples(searches.discovered_urls(spark, pages_dir)), expected
    )


def test_rerun_overwrites_records_export_and_summary(spark, pages_dir, tmp_path):
    records.evidence_records(spark, pages_dir, tmp_path)
    expected = expected_records(pages_dir)
    assert_same_rows(
        collect_tuples(records.evidence_records(spark, pages_dir, tmp_path)), expected
    )

    exported = []
    for part_file in (tmp_path / "evidence" / "records_csv").glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            exported += [(row["url"], row["title"]) for row in csv.DictReader(csv_file)]
    assert_same_rows(exported, [(record[0], record[2]) for record in expected])

    (summary,) = [
        json.loads(part_file.read_text())
        for part_file in Path(tmp_path, "evidence", "summary_json").glob("*.json")
    ]
    assert summary["pages_fetched"] == len(expected) > 0
    assert summary["started_utc"] < summary["finished_utc"]


def test_csv_export_round_trips_all_characters(spark, pages_dir):
    expected = [
        (
            url,
            final_url or "",
            *other_fields,
            " | ".join(queries),
            " || ".join(passages),
        )
        for url, final_url, *other_fields, queries, passages in expected_records(
            pages_dir
        )
    ]
    assert_same_rows(
        collect_tuples(records.evidence_csv_export(spark, pages_dir)), expected
    )


def test_crawl_summary(spark, pages_dir):
    search_rows = read_rows(pages_dir, "search_pages")
    fetches = read_rows(pages_dir, "fetched_pages")
    discovered = set(by_hand.aggregate_discovered_urls(search_rows))

    def filter_urls(predicate) -> set[str]:
        return discovered & {
            by_hand.normal_url(fetch["url"]) for fetch in fetches if predicate(fetch)
        }

    fetched = filter_urls(by_hand.is_usable)
    attempted = filter_urls(lambda fetch: True)
    disallowed = filter_urls(lambda fetch: fetch["robots_allowed"] is False) - fetched
    expected = tuple(
        map(
            len,
            (
                search_rows,
                discovered,
                fetched,
                disallowed,
                attempted - fetched - disallowed,
                discovered - attempted,
            ),
        )
    )
    assert collect_tuples(records.crawl_summary(spark, pages_dir)) == [expected]
