"""Read input datasets and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.sources import files, schemas
from tripflow.sources.areas import chicago_areas


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong data type."""


def input_path(input_dir: str, name: str) -> str:
    return files.join(input_dir, f"{name}.parquet")


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the declared columns of a Parquet file or directory.

    The file schema is validated first. Otherwise, Spark would fill missing columns with nulls and
    only detect a type mismatch mid-job, after the existing table has been deleted.
    """
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet`` with the schema declared for ``name``."""
    path = input_path(input_dir, name)
    if name == "community_areas" and not files.exists(spark, path):
        return chicago_areas(spark)
    return read_parquet_with_schema(spark, path, schemas.INPUT_SCHEMAS[name])
