from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql.functions import avg, col, monotonically_increasing_id

from tests.llm.support import (
    create_documents_df,
    create_edge_case_documents,
    run_sql_on_documents,
    generate_text,
)
from tests.support import assert_matches_table, get_executed_plan
from tripflow.llm import plain_sql, queries
from tripflow.llm.corpus import read_table
from tripflow.llm.line_quality import clean_lines


def test_counts_match_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(plain_sql.TEXT_COUNTS_SQL, sample_dir)
    result_df = queries.line_quality(spark, sample_dir)
    assert_matches_table(result_df.select(expected.column_names), expected)


def test_edge_case_rows(spark, tmp_path):
    docs = create_edge_case_documents(spark).select(
        monotonically_increasing_id().alias("doc_id"), "text"
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    expected = run_sql_on_documents(plain_sql.TEXT_COUNTS_SQL, tmp_path)
    assert_matches_table(
        queries.line_quality(spark, tmp_path).select(expected.column_names), expected
    )

    actual = clean_lines(create_edge_case_documents(spark)).collect()
    assert sorted(str(row.doc_id) for row in actual if row.kept) == sorted(
        map(str, [8, 10, 10, 10, None, None, -(2**63), 2**63 - 1])
    )
    assert {
        (row.clean_text, row.lost_share) for row in actual if row.doc_id in (1, 2)
    } == {("", 0.0)}


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    rules_by_line = {
        "Home | News | About us | Contact": ["navigation"],
        "Shop > Garden > Tools.": ["navigation"],
        "This site uses cookies.": ["boilerplate"],
        "win$$$ now### really!!": ["overpunctuated"],
        "Share this article": ["unpunctuated"],
        "BUY THESE ÉCLAIRS TODAY.": ["shouted"],
        "Really? Yes! It cost $5, or 3% more.": [],
        "No! No! No!": [],
        "OK.": [],
        " \t": [],
        f"{generate_text(40, 0)} The privacy policy of the firm was discussed.": [],
    }
    body = generate_text(200, "body")
    result_df = clean_lines(
        create_documents_df(
            spark, [(n, f"{body}\n{line}") for n, line in enumerate(rules_by_line)]
        )
    )
    for row, (line, rules) in zip(
        sorted(result_df.collect()), rules_by_line.items(), strict=True
    ):
        assert (row.failed_rules, row.kept, row.clean_text) == (
            rules,
            True,
            body if rules else f"{body}\n{line}",
        )


def test_threshold_boundaries(spark):
    ngram = "a b c d e"
    sentence = "one two three four five six seven eight nine ten, and then some more."
    expected_by_text = {
        generate_text(9, 0) + ".": (True, False),
        generate_text(10, 0): (False, True),
        f"{ngram} {generate_text(40, 1)} {ngram}": (False, True),
        f"{ngram} {generate_text(39, 1)} {ngram}": (True, False),
        f"{sentence}\n{'x' * 30}": (False, True),
        f"{sentence}\n{'x' * 31}": (False, False),
    }
    result_df = clean_lines(
        create_documents_df(spark, list(enumerate(expected_by_text)))
    )
    assert [(row.base_failed, row.kept) for row in sorted(result_df.collect())] == list(
        expected_by_text.values()
    )


def test_filters_documents_by_quality_without_shuffle(spark, sample_dir):
    cleaned_df = clean_lines(read_table(spark, sample_dir, "documents"))
    plan = get_executed_plan(cleaned_df.filter("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    labelled_df = cleaned_df.filter("n_words >= 10").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rate = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.05


def test_empty_input(spark):
    assert clean_lines(create_documents_df(spark, [])).collect() == []
