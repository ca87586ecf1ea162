"""Ingest saved weather and holiday responses into the bronze tables that feed the silver layer."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.catalog import stored_table
from tripflow.sources import files, responses
from tripflow.sources.inputs import read_input
from tripflow.sources.scratch import resolve_output_dir, staged
from tripflow.sources.stored import StoredTable

log = logging.getLogger(__name__)


def _load(
    validated: DataFrame,
    extract_rows: Callable[[DataFrame], DataFrame],
    table_name: str,
    output_dir: str | None,
) -> DataFrame:
    spark = validated.sparkSession
    warehouse_dir = resolve_output_dir(spark, output_dir)
    validated = staged(validated)
    quarantine = StoredTable(spark, files.join(warehouse_dir, "quarantine", table_name))
    rejected_count = (
        quarantine.replace(responses.get_rejected_responses(validated)).read().count()
    )
    if rejected_count:
        log.warning(
            "%d responses were not loaded into %s; see %s",
            rejected_count,
            table_name,
            quarantine.path,
        )
    return (
        stored_table(spark, warehouse_dir, table_name)
        .replace(extract_rows(validated))
        .read()
    )


def weather_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze weather table with one row per day from each valid response."""
    validated = responses.validate_weather_responses(
        read_input(spark, data_dir, "weather_responses")
    )
    return _load(validated, responses.weather_rows, "raw_weather", output_dir)


def holiday_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze holiday table with the entries from valid responses across all years."""
    validated = responses.validate_holiday_responses(
        read_input(spark, data_dir, "holiday_responses")
    )
    return _load(validated, responses.holiday_rows, "raw_holidays", output_dir)
