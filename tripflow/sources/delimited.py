"""CSV readers and writers that round-trip data losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.sources.inputs import SchemaMismatchError

# Escape quotes by doubling them, as spreadsheets expect. Spark's defaults would trim values, drop
# NUL characters next to quotes, and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, free_text: bool = False) -> None:
    """Overwrite the CSV directory at ``path``. Set ``free_text`` if values may contain line breaks."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, quoteAll=free_text).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, free_text: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema, failing on any header or value that does not match it.

    ``free_text`` enables multiline records, so each file is read by a single task.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=free_text, enforceSchema=False, mode="FAILFAST")


def read_named_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings from external CSV by header name, ignoring column order and extra columns.

    All files must have the same header. Records may span lines, so each file is read by a single task.
    """
    read_options = {
        option: value for option, value in _CSV_OPTIONS.items() if option != "lineSep"
    }
    df = spark.read.options(**read_options).csv(
        str(path), multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if missing_cols := [name for name in columns if name not in df.columns]:
        raise SchemaMismatchError(f"{path}: no column {', '.join(missing_cols)}")
    return df.select(*columns)
