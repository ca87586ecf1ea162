"""Lag, calendar and weather features for city-wide and per-area daily demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dayofweek,
    dayofyear,
    explode,
    lag,
    month,
    quarter,
    sequence,
    when,
    year,
)

from tripflow.functions.clock import is_weekend
from tripflow.models.gold import total_trips
from tripflow.plans.catalog import Tables
from tripflow.sources.schemas import WEATHER_MEASURES
from tripflow.sources.scratch import materialize

# Models are trained on earlier years and evaluated on this one.
HOLDOUT_YEAR = 2023

TARGET = "total_trips"
PREDICTION = "predicted_total_trips"

FEATURE_GROUPS = {
    "weather": (*WEATHER_MEASURES, "is_raining", "is_snowing"),
    "calendar": (
        "is_holiday",
        "is_weekend",
        "day_of_week",
        "month",
        "quarter",
        "day_of_year",
    ),
    "lag": ("lag_1", "lag_7", "rolling_7d"),
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)


def with_lag_features(series: DataFrame, window: WindowSpec) -> DataFrame:
    """Add 1-row and 7-row demand lags and the mean of the previous 7 rows; drop rows with too little history."""
    return series.withColumns(
        {
            "lag_1": lag(TARGET, 1).over(window),
            "lag_7": lag(TARGET, 7).over(window),
            "rolling_7d": avg(TARGET).over(window.rowsBetween(-7, -1)),
        }
    ).filter(col("lag_7").isNotNull())


def build_demand_dataset(
    daily_demand: DataFrame, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Build the city-wide model's dataset, with each row assigned to the 'train' or 'test' split.

    Lags count rows, not days, and are computed before the split, so the first holdout days take
    their lags from the training years. The window is unpartitioned because the single series has
    about one row per day, regardless of trip volume.
    """
    date = col("trip_date")
    return (
        with_lag_features(daily_demand, Window.orderBy(date, *WEATHER_MEASURES))
        .filter(year(date) <= holdout_year)
        .withColumns(
            {
                "dataset_split": when(year(date) < holdout_year, "train").otherwise(
                    "test"
                ),
                **{
                    name: col(name).cast("int")
                    for name in ("is_raining", "is_snowing", "is_holiday")
                },
                "is_weekend": is_weekend(date).cast("int"),
                "day_of_week": dayofweek(date),
                "month": month(date),
                "quarter": quarter(date),
                "day_of_year": dayofyear(date),
            }
        )
        .select("dataset_split", date, *FEATURES, TARGET)
        .orderBy(date, *FEATURES)
    )


def build_area_series(trusted_trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Count daily pickups for each area in ``areas`` over the trips' date range, filling gaps with 0."""
    area_col = "community_area_id"
    counts = materialize(
        trusted_trips.groupBy(
            col("pickup_community_area").alias(area_col), "trip_date"
        ).agg(total_trips())
    )
    dates = counts.select(sequence(F.min("trip_date"), F.max("trip_date"))).scalar()
    grid = areas.select(area_col, dates.alias("dates")).select(
        area_col, explode("dates").alias("trip_date")
    )
    return grid.join(counts, [area_col, "trip_date"], "left").fillna({TARGET: 0})


def area_date_window() -> WindowSpec:
    return Window.partitionBy("community_area_id").orderBy("trip_date")


def forecast_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout rows for the demand forecast, ordered by date."""
    return build_demand_dataset(Tables(spark, data_dir)["fact_daily_demand"])


def area_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling demand features over a gap-filled daily series for each pickup area."""
    tables = Tables(spark, data_dir)
    return with_lag_features(
        build_area_series(tables["trusted_trips"], tables["dim_community_area"]),
        area_date_window(),
    )
