from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trying
from hypothesis import strategies as some
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
)
from tests.support import LARGE_TABLE_CONF, assert_same_rows, read_rows, settings
from tripflow.llm import queries, recipe
from tripflow.llm.packing import assemble_sequences, pack, plan_layout
from tripflow.llm.tokens import encoder

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "'s",
    "'",
    "the",
    "Ü",
    "9",
    "…",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def reference_pieces(tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    pieces = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for piece_index, length in enumerate(
            filter(None, [len(ids) % 1024, *[1024] * (len(ids) // 1024)])
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    length,
                    zlib.crc32(np.array(ids[start : start + length], "<u4")),
                )
            )
            start += length
    return pieces


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces into bins one at a time, as a reference implementation of the packing algorithm."""
    large_lengths, bins = (
        sorted(length for length in lengths if 3 * length > capacity),
        [],
    )
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            bins[-1].append(large_lengths.pop(len(candidate_lengths) - 1))
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if not (
            candidate_bins := [bin_ for bin_ in bins if sum(bin_) + length <= capacity]
        ):
            bins += (candidate_bins := [[]])
        max(candidate_bins, key=sum).append(length)
    return bins


def validate_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert that ``(sequence_id, offset, length)`` placements have no gaps or overlaps.

    Return the sorted sequence lengths.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return sorted(sum(pieces[-1]) for pieces in sequences.values())


@trying(max_examples=300, deadline=None, database=None)
@given(
    some.integers(1, 40).flatmap(
        lambda capacity: some.tuples(
            some.lists(some.integers(1, capacity)), some.just(capacity)
        )
    )
)
def test_layout_matches_reference_bin_packing(case):
    lengths, capacity = case
    placements = [
        (
            entry.first_sequence + n // entry.each,
            entry.first_offset + n % entry.each * entry.length,
            entry.length,
        )
        for entry in plan_layout(Counter(lengths * 3), capacity)
        for n in range(entry.last - entry.first + 1)
    ]
    assert Counter(placement[2] for placement in placements) == Counter(lengths * 3)
    assert validate_sequence_lengths(placements) == sorted(
        map(sum, reference_bin_packing(lengths * 3, capacity))
    )


def test_layout_size_is_bounded_for_large_corpus():
    assert (
        len(plan_layout({length: 10**9 + length**3 for length in range(1, 1025)}, 1024))
        < 10_000
    )
    with pytest.raises(ValueError, match="length"):
        plan_layout({11: 1}, 10)


@trying(max_examples=500, deadline=None, database=None)
@given(
    some.lists(
        some.sampled_from(FRAGMENTS) | some.text(some.characters(max_codepoint=0x52F))
    ).map("".join)
)
def test_fast_encoder_matches_tokenizer(definition, tokenizer, text):
    assert (
        encoder(definition)(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_falls_back_for_other_tokenizer_types():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    text = "Mixed  CASE text"
    assert (
        encoder(tokenizer_json)(text).tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


def test_query_matches_brute_force(spark, sample_dir, tokenizer):
    expected = reference_pieces(
        tokenizer,
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")],
    )
    actual = queries.packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    expected_bins = reference_bin_packing([row.length for row in actual], 1024)
    assert validate_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in actual]
    ) == sorted(map(sum, expected_bins))


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    boundary_rows = [
        (20, " a" * 1023, None),
        (21, " a" * 1024, None),
        (22, " " * 100_000, None),
    ]
    docs = create_edge_case_documents(spark).unionByName(
        create_documents_df(spark, boundary_rows), allowMissingColumns=True
    )
    with settings(spark, LARGE_TABLE_CONF):
        packed_df = pack(
            recipe.build_training_pieces(docs).withColumns(
                {"first": lit(1), "offset": lit("own")}
            ),
            1024,
        )
        pieces = packed_df.collect()
        sequences = {
            row.sequence_id: row for row in assemble_sequences(packed_df).collect()
        }
    assert (
        max(
            validate_sequence_lengths(
                [(row.sequence_id, row.offset, row.length) for row in pieces]
            )
        )
        == 1024
    )
    unpacked_ids = [
        sequences[row.sequence_id].ids[4 * row.offset : 4 * (row.offset + row.length)]
        for row in pieces
    ]
    actual = [(*row[:4], zlib.crc32(ids)) for row, ids in zip(pieces, unpacked_ids)]
    assert_same_rows(
        actual, reference_pieces(tokenizer, EDGE_CASE_ROWS + boundary_rows)
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(
            pack(recipe.build_training_pieces(create_documents_df(spark, [])), 1024)
        ).collect()
        == []
    )


@pytest.mark.parametrize("run", ["x", "ab", "7", " ", "\n", "😀", "  <|endoftext|>"])
def test_encoder_matches_tokenizer_on_long_repeated_text(definition, tokenizer, run):
    text = f"before {run * 30_000}after"
    assert (
        encoder(definition)(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("options", [[], [{"lstrip": True}], [{"single_word": True}]])
def test_encoder_handles_empty_or_customized_added_tokens(definition, options):
    config = json.loads(definition)
    config["added_tokens"] = [
        config["added_tokens"][0] | overrides for overrides in options
    ]
    config, text = json.dumps(config), "one  <|endoftext|> two<|endoftext|>three"
    assert (
        encoder(config)(text).tolist()
        == Tokenizer.from_str(config).encode(text, add_special_tokens=False).ids
    )
