"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory. Every
stage but the last preserves the ``documents`` columns and any extra ones. See each operator for how
it handles null, empty and very long texts, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import recipe
from tripflow.llm.corpus import read_documents
from tripflow.llm.exact_dedup import drop_exact_duplicates
from tripflow.llm.mixing import mix_sources, cyclic_weights
from tripflow.llm.packing import pack
from tripflow.llm.simhash import drop_near_duplicates
from tripflow.sources.scratch import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return recipe.toxicity_model(spark, sf_dir).drop_toxic(
        docs, recipe.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, **recipe.EXACT_DEDUP_OPTIONS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, **recipe.NEAR_DEDUP_OPTIONS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including the null source, meets its target."""
    return mix_sources(
        docs, cyclic_weights(recipe.SOURCE_WEIGHTS), **recipe.MIX_OPTIONS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, returning each piece's token IDs and position.

    An empty text yields a single EOS token.
    """
    return pack(recipe.build_training_pieces(docs), recipe.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, staged(docs) if stage_index else docs, sf_dir)
    return docs
