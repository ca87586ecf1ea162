"""Tokenization of documents into chunks of token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer
from tokenizers import Tokenizer

from tripflow.llm.workers import apply_row_udf, encode_utf8

# Token ids are stored as little-endian uint32, the format that data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization pattern, minus one rule: the last character of a whitespace run belongs
# with the following text. That needs a lookahead, which halves throughput, so the text is split there beforehand.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
_WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SPACE_RUN = re.compile(f"{_WHITE_SPACE}{_WHITE_SPACE}+")

# Byte-level BPE maps printable bytes to themselves and the rest, in order, to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_SYMBOL_TO_BYTE = dict(enumerate(_UNPRINTABLE_BYTES, 256))

# If any of these options is set, an added token cannot be matched by its literal text alone.
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _get_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the vocabulary as merge ranks for plain byte-level BPE with ids in merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        token[option]
        for token in config["added_tokens"]
        for option in _ADDED_TOKEN_OPTIONS
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    if ids != sorted(set(ids)) or len(byte_tokens) != 256:
        return None
    return {
        token.translate(_SYMBOL_TO_BYTE).encode("latin-1"): model["vocab"][token]
        for token in byte_tokens + merged_tokens
    }


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build an encode function from a tokenizer's JSON ``definition``. It neither truncates nor adds special tokens.

    For plain byte-level BPE, ``tiktoken`` produces the same ids several times faster. It also skips the
    offsets and token strings that make ``tokenizers`` use over a hundred times the text's size in memory.
    """
    config = json.loads(definition)
    if not (ranks := _get_merge_ranks(config)):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    encoding = tiktoken.Encoding(
        "corpus", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    added_tokens = {
        token["content"]: np.array([token["id"]], TOKEN_ID_DTYPE)
        for token in config["added_tokens"]
    }
    added_token_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )

    def encode_ordinary(text: str) -> np.ndarray:
        boundaries = [
            0,
            *(
                match.end() - 1
                for match in _SPACE_RUN.finditer(text)
                if match.end() < len(text)
            ),
            len(text),
        ]
        return np.concatenate(
            [
                encoding.encode_to_numpy(text[start:end], disallowed_special=())
                for start, end in pairwise(boundaries)
            ]
        )

    def encode(text: str) -> np.ndarray:
        segments = (
            re.split(f"({added_token_pattern})", text) if added_tokens else [text]
        )
        return np.concatenate(
            [
                added_tokens[segment] if i % 2 else encode_ordinary(segment)
                for i, segment in enumerate(segments)
            ]
        )

    return encode


@dataclass
class _SharedTokenizer:
    """Caches the encoder per worker, since every ``lru_cache`` lookup compares a multi-megabyte ``definition``."""

    definition: str

    @cached_property
    def encode(self) -> Callable[[str], np.ndarray]:
        return encoder(self.definition)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, 0-based index ``piece``, token offset ``start``, ``length`` and ``ids``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields only that id. Documents
    longer than ``max_length`` are split into full-length chunks, with any remainder in the first chunk.
    Duplicate rows produce duplicate chunks. ``tokenizer_file`` only needs to exist on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(_SharedTokenizer(definition))

    def tokenize_and_split(text: bytes) -> list[tuple[int, int, bytes]]:
        ids = np.append(
            tokenizer.value.encode(text.decode(errors="replace")), eos_token_id
        ).astype(TOKEN_ID_DTYPE)
        ends = range(len(ids), 0, -max_length)[::-1]
        return [
            (start, end - start, ids[start:end].tobytes())
            for start, end in zip([0, *ends], ends)
        ]

    chunks = apply_row_udf(
        tokenize_and_split,
        "array<struct<start: long, length: long, ids: binary>>",
        encode_utf8(),
    )
    exploded = docs.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", posexplode_outer("pieces")
    )
    return exploded.select("doc_id", col("pos").alias("piece"), "col.*")
