"""Production settings for the corpus jobs, shared by the reports and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tripflow.llm.corpus import read_documents, read_table
from tripflow.llm.tokens import tokenize_into_chunks
from tripflow.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.7
EXACT_DEDUP_OPTIONS = {"keep_largest": True}
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "max_distance": 3}

# A copied passage of 50+ words merges with adjacent text at both ends, so its complete sentences cover fewer words.
# The minimum only applies to runs of sentences: duplicate lines and paragraphs are removed regardless of length.
PASSAGE_DEDUP_OPTIONS = {"unit": "sentence", "min_words": 30}

SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"total_share": 1.5, "max_repeats": 2}

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2

SHARDS = 40
RECORD_HEADER_BYTES = 16


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are reserved for evaluation and excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit in one sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_into_chunks(
        docs, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
