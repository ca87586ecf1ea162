"""Forecast loading and accuracy evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tripflow.forecast.features import PREDICTION, TARGET
from tripflow.functions.clock import day_class, month_start
from tripflow.functions.logic import as_column
from tripflow.models.dimensions import with_holiday_flag
from tripflow.models.reports import type_predictions
from tripflow.plans.catalog import Tables, stored_table
from tripflow.sources import files, schemas
from tripflow.sources.delimited import read_csv, read_named_columns, write_csv
from tripflow.sources.inputs import read_input
from tripflow.sources.scratch import resolve_output_dir

# An uploaded file overwrites all predictions, and all of its rows get this run ID.
UPLOADED_RUN_ID = 0


def absolute_error(predicted: Column | str = PREDICTION) -> Column:
    return F.abs(col(TARGET) - as_column(predicted))


def accuracy_metrics() -> list[Column]:
    """Return ``mae``, ``rmse``, ``mape_pct`` and ``r2`` aggregates over rows with both an actual and a prediction.

    Zero actuals are excluded from MAPE. R squared is null if all actuals are equal.
    """
    error = absolute_error()
    actual = when(error.isNotNull(), col(TARGET))
    mse = avg(error * error)
    return [
        avg(error).alias("mae"),
        sqrt(mse).alias("rmse"),
        (avg(try_divide(error, F.abs(TARGET))) * 100).alias("mape_pct"),
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
    ]


def _evaluation_metrics() -> list[Column]:
    is_scored = absolute_error().isNotNull()
    return [
        count_if(is_scored).alias("scored_rows"),
        count_if(~is_scored).alias("skipped_rows"),
        count_if(is_scored & (col(TARGET) == 0)).alias("zero_actual_rows"),
        *accuracy_metrics(),
    ]


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R squared for each forecast run against its own actuals."""
    return (
        Tables(spark, data_dir)["predictions"]
        .groupBy("run_id")
        .agg(*_evaluation_metrics())
    )


def forecast_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize absolute error and over-prediction counts by forecast run, month and day class."""
    tables = Tables(spark, data_dir)
    scored_df = tables["predictions"].filter(
        absolute_error().isNotNull() & col("trip_date").isNotNull()
    )
    return (
        with_holiday_flag(scored_df, tables["silver_holidays"])
        .groupBy(
            "run_id",
            month_start("trip_date").alias("month_start"),
            day_class("trip_date", "is_holiday").alias("day_class"),
        )
        .agg(
            count("*").alias("scored_rows"),
            avg(absolute_error()).alias("mae"),
            F.max(absolute_error()).alias("max_abs_error"),
            count_if(col(PREDICTION) > col(TARGET)).alias("over_predicted_rows"),
        )
    )


def predictions_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage forecast runs as CSV and load them into the typed predictions table used by reports."""
    warehouse_dir = resolve_output_dir(spark, output_dir)
    staging_path = files.join(warehouse_dir, "ml", "prediction_runs_csv")
    # The dates are still unvalidated strings at this point.
    write_csv(
        read_input(spark, data_dir, "prediction_runs"), staging_path, free_text=True
    )
    runs = read_csv(spark, staging_path, schemas.PREDICTION_RUNS_SCHEMA, free_text=True)
    return (
        stored_table(spark, warehouse_dir, "predictions")
        .replace(type_predictions(runs))
        .read()
    )


def predictions_file_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the predictions table with the CSV file or directory at ``data_dir`` and evaluate it.

    The date, actual and prediction columns are matched by name. Unparseable dates become null. A
    missing column or an unparseable number fails the job and leaves the existing table unchanged.
    """
    records = read_named_columns(spark, data_dir, ("trip_date", TARGET, PREDICTION))
    # Cast via decimal because some tools write integers as floats (12.0) when the column contains nulls.
    numeric_cols = col(TARGET).cast("decimal(19, 0)").cast("long"), col(
        PREDICTION
    ).cast("double")
    run_df = records.select(
        lit(UPLOADED_RUN_ID).cast("long").alias("run_id"), "trip_date", *numeric_cols
    )
    table = stored_table(
        spark, resolve_output_dir(spark, output_dir), "predictions"
    ).replace(type_predictions(run_df))
    return table.read().agg(
        count("*").alias("uploaded_rows"),
        count_if(isnull("trip_date")).alias("undated_rows"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
        *_evaluation_metrics(),
    )
