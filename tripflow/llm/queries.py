"""Queries that run each operator on all documents in a directory, using the production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from tripflow.llm import recipe
from tripflow.llm.corpus import read_documents, text_or_empty
from tripflow.llm.exact_dedup import find_exact_duplicates
from tripflow.llm.licenses import scan_licenses
from tripflow.llm.line_quality import clean_lines
from tripflow.llm.mixing import plan_mix, cyclic_weights
from tripflow.llm.packing import pack
from tripflow.llm.sharding import shuffle_into_shards
from tripflow.llm.simhash import find_near_duplicates
from tripflow.llm.unit_dedup import remove_duplicate_units


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    return find_near_duplicates(
        read_documents(spark, data_dir), **recipe.NEAR_DEDUP_OPTIONS
    ).drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, plus the positions of those passages."""
    return remove_duplicate_units(
        read_documents(spark, data_dir), **recipe.PASSAGE_DEDUP_OPTIONS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    weight = cyclic_weights(recipe.SOURCE_WEIGHTS)
    return plan_mix(read_documents(spark, data_dir), weight, **recipe.MIX_OPTIONS).drop(
        "row_key"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, its content without low-quality lines, and whether it passes the filter."""
    return clean_lines(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = recipe.build_training_pieces(
        read_documents(spark, data_dir), tokenizer_dir
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), recipe.SEQUENCE_LENGTH
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), **recipe.EXACT_DEDUP_OPTIONS
    ).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted class, and whether its label was held out."""
    scored = recipe.toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    predicted = (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document quotes or names, with the position and coverage of every match."""
    return scan_licenses(read_documents(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, record size and text checksum after a uniform shuffle.

    Shards are balanced by row count. Adding a shard would require a reshuffle, so ``grown_shard`` is null.
    """
    return shuffle_into_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), recipe.SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + recipe.RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
