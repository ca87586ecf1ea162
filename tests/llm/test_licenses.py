from __future__ import annotations

import random
import re
from importlib.resources import files

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, read_rows
from tripflow.llm import __main__ as command_line
from tripflow.llm import licenses, queries
from tripflow.llm.corpus import read_table
from tripflow.llm.license_templates import Template, common_templates

TEMPLATES = common_templates()
INDEX = licenses.TemplateIndex(TEMPLATES, 0.8, 16)
MIT = next(template.text for template in TEMPLATES if template[:2] == ("MIT", "text"))

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""

MIT_FULL_TEXT = f"""{MIT_GRANT}

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def read_license_text(name: str) -> str:
    return (
        (files("tripflow.llm") / "license_texts" / f"{name}.txt")
        .read_text(encoding="utf-8")
        .strip()
    )


def scan(text: str) -> list[tuple]:
    return INDEX.scan(text.encode())


def reference_alignment_score(template: list[str], words: list[str]) -> int:
    prev_row, best_score = [0] * (len(words) + 1), 0
    for template_word in template:
        row = [0]
        for j, word in enumerate(words):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == template_word else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.license} {template.kind}"
)
def test_detects_each_template_with_correct_span(template):
    (
        prefix,
        license_text,
    ) = f"İ😀 {generate_text(30, template.text)} ", template.text.upper().replace(
        " ", "\n # "
    ).rstrip(
        "."
    )
    assert scan(f"{prefix}{license_text} {generate_text(30, 0)}") == [
        (*template[:2], 1.0, len(prefix), len(prefix + license_text))
    ]


def test_reports_coverage_for_edited_text_and_ignores_fragments():
    words = re.findall(r"\w+", MIT)
    edited = [
        *words[:20],
        "and",
        "some",
        "more",
        *words[20:40],
        *words[44:60],
        "changed",
        *words[61:],
    ]
    assert [match[:3] for match in scan(" ".join(edited))] == [
        ("MIT", "text", (len(words) - 5) / len(words))
    ]
    assert (
        scan(" ".join(words[:40]))
        == scan("Licensed under CC BY-NC 9.9, the public has general rights.")
        == []
    )


def test_distinguishes_full_license_from_grant_excerpt():
    assert scan(MIT_FULL_TEXT) == [("MIT", "text", 1.0, 0, len(MIT_FULL_TEXT) - 1)]
    assert scan(MIT_GRANT) == [("MIT", "excerpt", 1.0, 0, len(MIT_GRANT) - 1)]
    words = re.findall(r"\w+", MIT_FULL_TEXT)
    assert [match[:3] for match in scan(" ".join(words[:-20]))] == [
        ("MIT", "text", (len(words) - 20) / len(words))
    ]


@pytest.mark.parametrize(
    "name, header",
    [
        ("Apache-2.0", "Licensed under the Apache.*limitations under the License"),
        ("GPL-2.0", "This program is free software.*USA"),
        ("GPL-3.0", "This program is free software.*?org/licenses"),
        ("LGPL-2.1", "This library is free software.*USA"),
        ("MPL-2.0", "This Source Code Form is subject.*MPL/2.0"),
    ],
)
def test_matches_full_span_of_standard_header(name, header):
    header_text = re.search(header, read_license_text(name), re.DOTALL).group()
    assert scan(header_text) == [(name, "header", 1.0, 0, len(header_text))]


def test_long_licenses_match_once_per_occurrence_despite_edits():
    words = re.findall(r"[^\W_]+", read_license_text("GPL-3.0"))
    # These edits are synthetic.
    edited = " ".join([*words[:1000], *words[1010:4000], "some", "more", *words[4000:]])
    matches = scan(
        "\n".join(
            [read_license_text("Apache-2.0"), read_license_text("Apache-2.0"), edited]
        )
    )
    expected = [("Apache-2.0", "text", 1.0)] * 2 + [
        ("GPL-3.0", "text", (len(words) - 10) / len(words))
    ]
    assert [match[:3] for match in matches] == expected and matches[-1][4] - matches[
        -1
    ][3] == len(edited)


def test_reports_all_occurrences_at_end_of_long_text():
    matches = scan(
        generate_text(100_000, 0)
        + " All rights reserved." * 50
        + " Released under the MIT License."
    )
    assert [match[0] for match in matches] == ["All-Rights-Reserved"] * 50 + ["MIT"]


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = random.Random(0)
    for _ in range(200):
        template = rng.choices("abcd", k=12)
        words = rng.choices("abcd", k=20)
        assert licenses.align(
            template, words, 0, 20
        ).score == reference_alignment_score(template, words)


def test_winnowing_reduces_hash_count_and_preserves_match_guarantee():
    for seed in range(100):
        shared_text = generate_text(9, seed).replace(" ", "")[
            : licenses.GUARANTEED_MATCH_LENGTH
        ]
        words = [*generate_text(50, str(seed)).split(), shared_text, "after"]
        hashes, _ = licenses.winnow(words)
        assert (
            set(licenses.winnow([shared_text])[0]) & set(hashes)
            and len(hashes) < len("".join(words)) / 2
        )


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="letters"):
        licenses.TemplateIndex([Template("MIT", "notice", "MIT")], 0.8, 16)


def test_query_detects_sample_notices_without_shuffle(spark, sample_dir):
    license_by_keyword = {"Apache": "Apache-2.0", "MIT": "MIT", "GNU": "GPL-3.0"}
    license_by_keyword |= {"BY-NC": "CC-BY-NC-4.0", "rights": "All-Rights-Reserved"}
    expected = {
        row["doc_id"]: sorted(
            name
            for keyword, name in license_by_keyword.items()
            if re.search(rf"\b{keyword} ", row["text"])
        )
        for row in read_rows(sample_dir, "documents")
    }
    assert (
        dict(
            queries.license_matches(spark, sample_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
    assert "Exchange" not in get_executed_plan(
        licenses.scan_licenses(read_table(spark, sample_dir, "documents"))
    )


def test_edge_case_rows_and_empty_input(spark):
    actual = licenses.scan_licenses(create_edge_case_documents(spark)).collect()
    assert [row[1:] for row in actual] == [(False, [], [])] * len(EDGE_CASE_ROWS)
    assert licenses.scan_licenses(create_documents_df(spark, [])).collect() == []


def test_cli_writes_query_result(spark, small_sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda master: spark)
    command_line.main(["license_matches", small_sample_dir, str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        read_rows(small_sample_dir, "documents")
    )
