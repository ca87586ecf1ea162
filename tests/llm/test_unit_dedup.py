from __future__ import annotations

import random
import re
import unicodedata
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import LARGE_TABLE_CONF, assert_same_rows, read_rows, settings
from tripflow.llm import queries, recipe
from tripflow.llm.unit_dedup import find_duplicate_units, remove_duplicate_units


def collect_texts_by_id(df) -> dict[int, str]:
    return {row.doc_id: row.text for row in df.collect()}


def normalize_words(text: str) -> tuple[str, ...]:
    return tuple(re.findall(r"\w+", unicodedata.normalize("NFKC", text).casefold()))


def reference_units(text: str, separator: str) -> list[tuple]:
    """Split the text into units and return (normalized words, word offset, character range) for each."""
    units, start, word_offset = [], 0, 0
    for end in [*(match.end() for match in re.finditer(separator, text)), len(text)]:
        if words := normalize_words(text[start:end]):
            units.append((words, word_offset, range(start, end)))
            start, word_offset = end, word_offset + len(words)
    return units


def reference_passage_dedup(rows: list[tuple[int, str]]) -> dict[int, tuple[str, int]]:
    """Remove duplicate lines, paragraphs and sentence runs of 30+ words; return (text, removed word count) by doc_id."""
    first_seen_blocks = {}
    first_seen_sentences = {}
    expected = {}
    for doc_id, text in sorted(rows):
        removed_positions, sentences = set(), []
        blocks = reference_units(text, r"\n+") + reference_units(text, r"\n[^\S\n]*\n+")
        blocks.sort(key=lambda unit: unit[1])
        for (words, word_offset), positions in {
            unit[:2]: unit[2] for unit in blocks
        }.items():
            if first_seen_blocks.setdefault(words, (doc_id, word_offset)) != (
                doc_id,
                word_offset,
            ):
                removed_positions.update(positions)
        for words, word_offset, positions in reference_units(
            text, r"[.!?…]\s+|\n+|[。！？]\s*"
        ):
            sentences.append(
                (
                    first_seen_sentences.setdefault(words, (doc_id, word_offset))
                    != (doc_id, word_offset),
                    words,
                    positions,
                )
            )
        for is_duplicate, group in groupby(sentences, lambda sentence: sentence[0]):
            _, words, positions = zip(*group)
            if is_duplicate and sum(map(len, words)) >= 30:
                removed_positions.update(*positions)
        deduped_text = "".join(
            char
            for position, char in enumerate(text)
            if position not in removed_positions
        )
        expected[doc_id] = deduped_text, len(normalize_words(text)) - len(
            normalize_words(deduped_text)
        )
    return expected


@pytest.mark.parametrize("limits", [{}, LARGE_TABLE_CONF])
def test_line_dedup_matches_brute_force(spark, limits):
    rng = random.Random(1)
    lines = ["everywhere"] * 100 + [generate_text(4, n) for n in range(300)]
    rows = [
        (n, "".join(f"{line}\n" for line in rng.choices(lines, k=8))) for n in range(60)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = "".join(
            line
            for line in text.splitlines(True)
            if not (line in seen or seen.add(line))
        )
    with settings(spark, limits):
        assert (
            collect_texts_by_id(
                remove_duplicate_units(create_documents_df(spark, rows))
            )
            == expected
        )


def test_normalizes_units_and_reports_original_offsets(spark):
    docs = create_documents_df(
        spark, [(1, "Ｓtraße, fine!\nfirst"), (2, "😀 own\n  STRASSE   ﬁne\n\nlast")]
    )
    (row,) = remove_duplicate_units(docs).filter("doc_id = 2").collect()
    assert row[1:] == ("😀 own\nlast", [(6, 23)], 2, 17)


def test_partial_digest_collisions_are_not_duplicates(spark):
    digests = [(7, 1), (7, 2), (8, 2), (7, 2)]
    rows = [(*digest, rank, rank, 0) for rank, digest in enumerate(digests)]
    units_df = spark.createDataFrame(
        rows, "upper long, lower long, rank long, document long, start int"
    )
    assert [row.rank for row in find_duplicate_units(units_df).collect()] == [3]


def test_paragraph_dedup_with_custom_rank(spark):
    rows = [
        (1, "a b\nc d\n\nown one", "crawl"),
        (2, "a b\nother\n\na b c d", "books"),
        (3, "own one", None),
    ]
    actual_df = remove_duplicate_units(
        create_documents_df(spark, rows), "paragraph", rank=col("source")
    )
    assert collect_texts_by_id(actual_df) == {
        1: "own one",
        2: "a b\nother\n\na b c d",
        3: "",
    }


def test_removes_inline_duplicate_passages_and_keeps_short_phrases(spark):
    passage = generate_text(60, "passage")
    phrase = generate_text(20, "phrase")
    rows = [
        (n, f"{generate_text(25, n)} {passage} {generate_text(30, 10 + n)} {phrase}")
        for n in (1, 2, 3)
    ] + [(4, generate_text(80, 4))]
    actual = collect_texts_by_id(
        remove_duplicate_units(
            create_documents_df(spark, rows), **recipe.PASSAGE_DEDUP_OPTIONS
        )
    )
    whole_sentences = passage.split(". ", 1)[1] + " "
    assert actual == {
        n: text if n == 1 else text.replace(whole_sentences, "") for n, text in rows
    }


@pytest.mark.parametrize("limits", [{}, LARGE_TABLE_CONF])
def test_removes_duplicate_lines_and_paragraphs_of_any_length(spark, limits):
    # All texts are synthetic.
    frequent = generate_text(9, "frequent")
    short = f"{generate_text(12, 'short')}\nBye"
    passage = generate_text(40, "passage")
    with_boilerplate = [
        (n, f"{generate_text(15, n)}\n{frequent}\n{generate_text(15, 100 + n)}")
        for n in range(1, 21)
    ]
    clean = [
        (21, short),
        (22, "Menu"),
        (23, f"{generate_text(20, 23)} {frequent}. Menu. {generate_text(20, 123)}"),
        (24, passage),
    ]
    duplicates = [
        (25, short),
        (26, "Menu"),
        (27, short.replace(" ", "\n", 1)),
        (28, frequent.replace(" ", ". ", 1)),
    ]
    mixed = [
        (29, f"Own start. {passage}\n  Menu\nown end"),
        (30, "twice\nbetween\ntwice"),
        (31, "up\n--\n\ndown"),
    ]
    rows = with_boilerplate + clean + duplicates + mixed
    with settings(spark, limits):
        actual = remove_duplicate_units(
            create_documents_df(spark, rows), **recipe.PASSAGE_DEDUP_OPTIONS
        ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        **{
            n: text if n == 1 else text.replace(f"{frequent}\n", "")
            for n, text in with_boilerplate
        },
        **dict(clean),
        **{n: "" for n, _ in duplicates},
        **{29: "Own start. own end", 30: "twice\nbetween\n", 31: "up\n--\n\ndown"},
    }
    assert {
        row.doc_id: (row.text, row.removed_words) for row in actual
    } == reference_passage_dedup(rows)
    assert max(len(row.removed_spans) for row in actual) == 1


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    actual = queries.repeated_passages(spark, sample_dir).collect()
    assert {
        row.doc_id: (row.text, row.removed_words) for row in actual
    } == reference_passage_dedup(rows)


def test_handles_edge_cases_with_production_options(spark):
    sentence_deduped_df = remove_duplicate_units(
        create_edge_case_documents(spark), **recipe.PASSAGE_DEDUP_OPTIONS
    ).drop("removed_spans")
    line_deduped_df = remove_duplicate_units(create_edge_case_documents(spark)).drop(
        "removed_spans"
    )
    assert_same_rows(sentence_deduped_df.collect(), line_deduped_df.collect())


def test_handles_edge_cases(spark):
    duplicates = [
        (5, "oNE"),
        EDGE_CASE_ROWS[6][:2],
        (None, generate_text(40, "repeated row")),
        EDGE_CASE_ROWS[-1][:2],
    ]
    expected = [
        (doc_id, "" if (doc_id, text) in duplicates else text)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        remove_duplicate_units(create_edge_case_documents(spark))
        .select("doc_id", "text")
        .collect(),
        expected,
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_units(create_documents_df(spark, [])).collect() == []


def test_original_text_can_be_restored_from_removed_spans(spark, sample_dir):
    originals = {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")
    }
    actual = queries.repeated_passages(spark, sample_dir).collect()
    first_id_by_text = {}
    assert len(actual) == len(originals)
    for row in sorted(actual):
        original = originals[row.doc_id]
        restored = row.text
        for start, end in row.removed_spans:
            restored = restored[:start] + original[start:end] + restored[start:]
        assert (
            restored == original and len(original) - len(row.text) == row.removed_chars
        )
        if (
            first_id_by_text.setdefault(original, row.doc_id) != row.doc_id
            and len(original.split()) > 60
        ):
            assert not any(map(str.isalnum, row.text))
