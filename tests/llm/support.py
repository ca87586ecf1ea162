"""Small synthetic corpora, including edge case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row row_key rank number copies size score features prediction fingerprint kept".split(),
    *"length offset shard slot draw block run lines words matches spans _place col".split(),
    "dotted.name",
    "with space",
)


def generate_text(num_words: int, seed: object) -> str:
    """Generate random words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (5, "oNE", "b"),
    (6, "Ünï cødé 😀 İstanbul \x00 \x1c end.", "é"),
    (7, "üNï cødé 😀 İstanbul \x00 \x1c END.", "Z"),
    (8, generate_text(70_000, "long"), "a"),
    (9, "x" * 300_000, None),
    (10, generate_text(40, "repeated row"), "b"),
    (10, generate_text(40, "repeated row"), "b"),
    (10, generate_text(40, "repeated id"), "b"),
    (None, generate_text(40, "repeated row"), "b"),
    (None, generate_text(40, "no id"), None),
    (None, None, None),
    (-(2**63), generate_text(30, "extreme ids"), "a"),
    (2**63 - 1, generate_text(30, "extreme ids"), "a"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples. The source defaults to "web"."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in padded_rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


def run_sql_on_documents(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(query).to_arrow_table()
