from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
)
from tests.llm.test_simhash import reference_near_duplicates
from tests.support import read_rows
from tripflow.llm import recipe
from tripflow.sources.scratch import staged


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return recipe.toxicity_model(spark, sample_dir)


@pytest.fixture(autouse=True)
def fitted_once(model, monkeypatch):
    monkeypatch.setattr(recipe, "toxicity_model", lambda spark, data_dir: model)


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, model, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    originals = {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
    _, non_toxic, exact_deduped, near_deduped, mixed = input_rows = [
        docs.collect() for docs in stage_inputs
    ]
    assert all(
        row.asDict() == originals[row.doc_id] for rows in input_rows for row in rows
    )

    def sorted_ids(rows) -> list[int]:
        return sorted(row.doc_id for row in rows)

    assert len(originals) > len(non_toxic) > len(exact_deduped)
    assert sorted_ids(non_toxic) == sorted_ids(
        model.score(stage_inputs[0]).filter("score < 0.7").collect()
    )
    assert sorted_ids(exact_deduped) == sorted(
        {row.text.encode().lower(): row.doc_id for row in sorted(non_toxic)}.values()
    )
    assert sorted_ids(near_deduped) == sorted(
        {component for _, _, component in reference_near_duplicates(exact_deduped)}
    )
    assert set(sorted_ids(mixed)) < set(sorted_ids(near_deduped)) and set(
        Counter(sorted_ids(mixed)).values()
    ) == {1, 2}
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert sorted_ids(piece for piece in pieces if piece.piece == 0) == sorted_ids(
        mixed
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    docs = create_edge_case_documents(spark)
    result = staged(stage(spark, docs, sample_dir))
    if stage is corpus_pipeline.pack_sequences:
        assert result.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == docs.dtypes and set() < set(result.collect()) <= set(
            docs.collect()
        )
    assert (
        staged(stage(spark, create_documents_df(spark, []), sample_dir)).collect() == []
    )
