"""Row-by-row reference implementation of the page-mining jobs, using standard library parsers."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import parse_qsl, quote_plus, unquote


class _HtmlEventParser(HTMLParser):
    """Parse HTML into ("open", tag, attributes), ("close", tag, None) and ("text", data, None) events."""

    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html: str | None):
        super().__init__()
        self.events = []
        self.handle_starttag = lambda tag, attributes: self.events.append(
            ("open", tag, dict(reversed(attributes)))
        )
        self.handle_endtag = lambda tag: self.events.append(("close", tag, None))
        self.handle_data = lambda data: self.events.append(("text", data, None))
        self.feed(html or "")
        self.close()

    def tags(self, name: str) -> list[dict]:
        return [
            attributes
            for kind, tag, attributes in self.events
            if (kind, tag) == ("open", name)
        ]

    def pieces(self, enclosing_tag: str | None = None) -> list[str]:
        open_tags, text_nodes = set(), []
        for kind, value, _ in self.events:
            if kind != "text":
                open_tags = (
                    open_tags | {value} if kind == "open" else open_tags - {value}
                )
            elif not open_tags & {"script", "style", "noscript"} and (
                enclosing_tag is None or enclosing_tag in open_tags
            ):
                text_nodes.append(value)
        return text_nodes


def page_text(html: str | None) -> tuple[str, str, str, str]:
    parsed = _HtmlEventParser(html)
    meta_tags = [
        (
            (meta.get("name") or meta.get("property") or "").lower(),
            (meta.get("content") or "").strip(),
        )
        for meta in parsed.tags("meta")
    ]
    is_date = re.compile(
        r"(article|og):published_time|og:updated_time|date|date-published|pubdate"
    ).fullmatch
    return (
        next(filter(None, map(str.strip, parsed.pieces("title"))), ""),
        next(
            (
                content
                for name, content in meta_tags
                if name == "description" and content
            ),
            "",
        ),
        next((content for name, content in reversed(meta_tags) if is_date(name)), ""),
        " ".join(" ".join(parsed.pieces()).split()),
    )


def extract_passages(html: str | None) -> list[str]:
    title, description, _, text = page_text(html)
    sentences = [[]]
    for word in "".join(
        [*(f"{prefix}. " for prefix in (description, title) if prefix), text]
    ).split():
        if sentences[-1] and sentences[-1][-1][-1] in ".!?" and "A" <= word[0] <= "Z":
            sentences.append([])
        sentences[-1].append(word)

    def contains_keyword(sentence: str) -> bool:
        has_substring_match = any(
            word in sentence
            for word in ("hour", "medallion", "chauffeur", "bacp", "lease")
        )
        return has_substring_match or any(
            word.startswith("shift") for word in re.findall(r"\w+", sentence)
        )

    return [
        sentence[:400]
        for sentence in map(" ".join, sentences)
        if contains_keyword(sentence.lower())
    ][:12]


def normal_url(url: str) -> str | None:
    base_url, _, query = url.partition("#")[0].partition("?")
    scheme, separator, rest = base_url.partition("://")
    if not separator or scheme.lower() not in ("http", "https"):
        return None
    authority, slash, path = rest.partition("/")
    params = [
        f"{quote_plus(name)}={quote_plus(value)}"
        for name, value in parse_qsl(query, keep_blank_values=True)
        if not name.lower().startswith(("utm_", "fbclid", "gclid"))
    ]
    return (
        f"{scheme}://{authority.rpartition('@')[2]}".lower()
        + slash
        + path
        + "?" * bool(params)
        + "&".join(params)
    )


def extract_result_links(html: str | None) -> list[str]:
    hrefs = [
        a.get("href") or ""
        for a in _HtmlEventParser(html).tags("a")
        if "result__a" in (a.get("class") or "")
    ]
    targets = [
        next(
            (
                unquote(v)
                for k, v in parse_qsl(href.partition("#")[0].partition("?")[2])
                if k == "uddg"
            ),
            href,
        )
        for href in hrefs
    ]
    return [normal_url(target) for target in targets if re.match("https?://", target)][
        :8
    ]


def aggregate_discovered_urls(
    searches: list[dict],
) -> dict[str, tuple[list[str], int, int]]:
    hits_by_url = {}
    for search in sorted(searches, key=lambda row: row["search_id"]):
        for rank, url in enumerate(extract_result_links(search["html"]), 1):
            hits_by_url.setdefault(url, []).append((search["search_query"], rank))
    return {
        url: (list(dict(hits)), len(hits), min(rank for _, rank in hits))
        for url, hits in hits_by_url.items()
    }


def classify_source(fetch: dict, rules: list[dict]) -> tuple[str, str]:
    title = page_text(fetch["html"])[0].lower()
    url_and_title = f"{(normal_url(fetch['url']) or fetch['url']).lower()}\0{title}"
    matches = sorted(
        (rule["rule_id"], rule["category"], rule["authority"])
        for rule in rules
        if rule["needle"] in url_and_title
    )
    if not matches:
        return (
            ("portal", "secondary")
            if "chicago" in url_and_title
            else ("other", "tertiary")
        )
    return (
        ("company", "primary-industry")
        if "company" in title and re.search("taxi|cab", title)
        else matches[0][1:]
    )


def is_usable(fetch: dict) -> bool:
    is_text = re.search("text/(html|plain)", (fetch["content_type"] or "").lower())
    is_success = fetch["http_status"] in range(200, 300)
    return bool(
        fetch["robots_allowed"] is not False
        and is_success
        and is_text
        and fetch["html"]
    )


def build_records(
    searches: list[dict], fetches: list[dict], rules: list[dict]
) -> list[tuple]:
    sorted_fetches = sorted(
        filter(is_usable, fetches), key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    latest_by_url = {normal_url(fetch["url"]): fetch for fetch in sorted_fetches}
    return [
        (
            url,
            fetch["final_url"],
            *page_text(fetch["html"])[:3],
            fetch["fetched_at"],
            fetch["cached"],
            fetch["http_status"],
            *classify_source(fetch, rules),
            queries,
            extract_passages(fetch["html"]),
        )
        for url, (queries, _, _) in aggregate_discovered_urls(searches).items()
        if (fetch := latest_by_url.get(url))
    ]
