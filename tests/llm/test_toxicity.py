"""Tests for the toxicity classifier. All texts in this module, including the insults, are synthetic."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, read_rows
from tripflow.llm import queries
from tripflow.llm.toxicity import ToxicityModel, fit_toxicity
from tripflow.llm.toxicity_features import FEATURES, WordWeights, extract_features


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def generate_toxic_text(seed: int) -> str:
    suffix = "".join(random.Random(seed).choices("aeiou", k=4))
    return f"{generate_text(30, seed)} zorblak{suffix} {generate_text(30, str(seed))}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(61, n))
        for n in range(1, 800)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (5, 0),
        (6, None),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity(
        create_documents_df(spark, rows + EDGE_CASE_ROWS[9:]),
        labels(spark, label_rows),
        trees=5,
    )


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return sorted(queries.toxicity_scores(spark, sample_dir).collect())


def test_features_match_hand_computed_values():
    text = b"YOU are an id10t!? One two three four five six seven zorblaks"
    actual = dict(
        zip(FEATURES, extract_features(text, WordWeights({"zorbl-": 0.5})), strict=True)
    )
    assert actual == pytest.approx(
        {
            "lexicon_density": 1.5 / 12,
            "lexicon_weight": 1.5,
            "peak_weight": 1.5,
            "strongest_hit": 1.0,
            "second_strongest_hit": 0.5,
            "second_person_density": 1 / 12,
            "addressed_density": 1 / 12,
            "capital_rate": 4 / len(text),
            "punctuation_rate": 2 / len(text),
            "obfuscation_rate": 1 / 12,
        }
    )
    assert extract_features(b"", WordWeights({})) == [0] * len(FEATURES)


def test_detects_unseen_and_obfuscated_variants_of_learned_word(spark, model):
    texts = [
        generate_toxic_text(1001),
        generate_toxic_text(1002).replace("zorblak", "Z0rbl@k"),
        generate_text(61, 1003),
        generate_text(61, 1004),
    ]
    scored_df = model.score(create_documents_df(spark, list(enumerate(texts))))
    assert [row.score >= 0.7 for row in sorted(scored_df.collect())] == [
        True,
        True,
        False,
        False,
    ]
    assert list(model.calibration.predictions) == sorted(model.calibration.predictions)


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    docs = create_documents_df(
        spark, [(1, generate_toxic_text(1001)), (2, generate_text(61, 1003))]
    )
    model.save(spark, str(tmp_path))
    assert sorted(
        ToxicityModel.load(spark, str(tmp_path)).score(docs).collect()
    ) == sorted(model.score(docs).collect())
    with pytest.raises(FileNotFoundError):
        ToxicityModel.load(spark, str(tmp_path / "nothing"))


def test_handles_edge_cases(spark, model):
    docs = create_edge_case_documents(spark)
    scored_rows = model.score(docs).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.7 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {text or "" for _, text, _ in EDGE_CASE_ROWS}
    )

    filtered_df = model.drop_toxic(
        docs.unionByName(
            create_documents_df(spark, [(50, generate_toxic_text(50))]),
            allowMissingColumns=True,
        ),
        0.7,
    )
    assert (
        filtered_df.dtypes == docs.dtypes
        and filtered_df.exceptAll(docs).isEmpty()
        and filtered_df.count() == len(EDGE_CASE_ROWS)
    )
    assert get_executed_plan(model.drop_toxic(docs, 0.7)).count("ArrowEvalPython") == 1
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "known, score", [([], 0.0), ([(4, 0), (1, 0)], 0.0), ([(4, 1), (5, None)], 1.0)]
)
def test_score_is_constant_without_both_label_classes(spark, known, score):
    docs = create_edge_case_documents(spark)
    assert {
        row.score
        for row in fit_toxicity(docs, labels(spark, known)).score(docs).collect()
    } == {score}


def test_held_out_accuracy(sample_dir, sample_scores):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    assert len(sample_scores) == len(read_rows(sample_dir, "documents"))
    for row in sample_scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    outcomes = [
        (labels_by_id[row.doc_id], row.predicted)
        for row in sample_scores
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    # The sample has only a handful of non-English toxic examples.
    assert true_positives >= false_negatives and false_positives <= 0.02 * len(outcomes)


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, sample_scores, tmp_path
):
    held_out_ids = {row.doc_id for row in sample_scores if row.held_out}
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in read_rows(sample_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts_only = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert sorted(queries.toxicity_scores(spark, tmp_path).collect()) == sample_scores
