"""Checksums for verifying formatted conversations against their source logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tripflow.llm.chat import masked_text, parse_messages
from tripflow.operators.joins import broadcast_if_small, join_null_safe


def _parse_parts(parts: DataFrame) -> DataFrame:
    lines = transform(
        "messages",
        lambda message: concat(message.role, lit("\n"), message.text, lit("\n")),
    )
    return parts.withColumn("messages", parse_messages(col("formatted"))).select(
        "conv_id",
        "part",
        size("messages").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        masked_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _concat_parts(col_name: str) -> Column:
    return array_join(
        sort_array(collect_list(struct("part", col_name)))[col_name], ""
    ).alias(col_name)


def conversation_checksums(parts: DataFrame) -> DataFrame:
    """Return counts and SHA-256 digests of the messages and masked text parsed from each conversation's parts.

    A digest needs its entire input in a single value, so this is the only place where multi-part
    conversations are concatenated. Single-part conversations skip the extra shuffle.
    """
    multipart_ids = broadcast_if_small(
        parts.filter(col("part") != 0).select("conv_id").distinct()
    )
    merged = (
        _parse_parts(join_null_safe(parts, multipart_ids, ["conv_id"], "left_semi"))
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns"),
            _concat_parts("turns"),
            _concat_parts("loss"),
            F.sum("formatted_chars"),
        )
    )
    combined = (
        _parse_parts(join_null_safe(parts, multipart_ids, ["conv_id"], "left_anti"))
        .drop("part")
        .union(merged)
    )
    return combined.select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
