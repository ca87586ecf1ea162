"""Forecasts for planning: two weeks ahead for the city, and one day ahead for every area.

Both use Poisson regression. Demand is modelled as a recent level multiplied by calendar and weather
factors. This keeps predictions positive, lets one model cover both high- and low-demand areas, and
trains in a few distributed passes regardless of the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    log,
    sequence,
    try_divide,
    when,
    year,
)

from tripflow.analytics.demand import SPIKE_DAYS, SPIKE_MONTH, build_demand_calendar
from tripflow.forecast.features import (
    HOLDOUT_YEAR,
    PREDICTION,
    TARGET,
    build_area_series,
    area_date_window,
    with_lag_features,
)
from tripflow.models.dimensions import with_day_conditions
from tripflow.plans.catalog import Tables
from tripflow.sources.scratch import cached, materialize

HORIZON_DAYS = 14

# Lookback in days for each demand level (trailing mean) that both models use.
LEVEL_DAYS = {"recent_level": 28, "yearly_level": 364}

# L2 penalty that shrinks the coefficients of day types with few training examples towards zero.
_RIDGE_PENALTY = 1e-4

# Added to each demand level to avoid log(0).
_LEVEL_FLOOR = 0.01


def _day_indicator_features() -> list[Column]:
    """Return 0/1 indicators for weekday, month, the October peak, holiday and weather."""
    date = col("trip_date")
    conditions = [
        *[dayofweek(date) == day for day in range(2, 8)],
        *[F.month(date) == month for month in range(2, 13)],
        (F.month(date) == SPIKE_MONTH) & dayofmonth(date).between(*SPIKE_DAYS),
        col("is_holiday"),
        col("weather_type") == "Rain",
        col("weather_type") == "Snow",
    ]
    return [when(condition, 1.0).otherwise(0.0) for condition in conditions]


def _trailing_mean(values: Column, window: WindowSpec, days: int) -> Column:
    """Average the previous ``days`` rows using two cumulative sums, since a sliding frame is recomputed per row."""
    before_current_row = window.rowsBetween(Window.unboundedPreceding, -1)
    before_lookback = window.rowsBetween(Window.unboundedPreceding, -days - 1)
    total = F.sum(values).over(before_current_row) - coalesce(
        F.sum(values).over(before_lookback), lit(0)
    )
    return try_divide(
        total,
        count(values).over(before_current_row) - count(values).over(before_lookback),
    )


def forecast_counts(
    rows: DataFrame, level_cols: Sequence[str], holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Fit a Poisson regression on the rows before ``holdout_year`` and return that year's rows with predictions.

    ``level_cols`` names the columns holding trailing demand means. If no training row has positive
    demand, the first of these columns is used as the prediction.
    """
    rows = materialize(rows.filter(year("trip_date") <= holdout_year))
    log_levels = [log(coalesce(level, lit(0.0)) + _LEVEL_FLOOR) for level in level_cols]
    features_df = rows.withColumn(
        "_terms", array_to_vector(array(*log_levels, *_day_indicator_features()))
    )
    is_training = year("trip_date") < holdout_year
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol=TARGET,
        featuresCol="_terms",
        predictionCol=PREDICTION,
        regParam=_RIDGE_PENALTY,
        tol=1e-3,
    )
    with cached(
        features_df.filter(is_training)
        .dropna(subset=list(level_cols))
        .select("_terms", TARGET)
    ) as train_df:
        if train_df.filter(col(TARGET) > 0).isEmpty():
            return rows.filter(~is_training).withColumn(
                PREDICTION, coalesce(level_cols[0], lit(0.0))
            )
        return (
            regression.fit(train_df)
            .transform(features_df.filter(~is_training))
            .drop("_terms")
        )


def forecast_ahead(calendar: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Predict each holdout date of a gap-filled series at every horizon from 1 to ``horizon_days``.

    Training and holdout rows use only demand from before their forecast origin, so predictions are
    never used as inputs. Dates with no trips are treated as reporting gaps and excluded from the levels.
    """
    nonzero_demand = when(col(TARGET) > 0, col(TARGET))
    window = Window.orderBy("trip_date")
    running_mean = avg(nonzero_demand).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    levels = calendar.withColumns(
        {
            name: coalesce(_trailing_mean(nonzero_demand, window, days), running_mean)
            for name, days in LEVEL_DAYS.items()
        }
    ).select(col("trip_date").alias("origin_date"), *LEVEL_DAYS)
    features_df = (
        calendar.withColumn("horizon", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("origin_date", date_sub("trip_date", col("horizon") - 1))
        .join(levels, "origin_date", "left")
    )
    return forecast_counts(features_df, list(LEVEL_DAYS))


def forecast_multi_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand for the first two weeks of each month of 2023, without using demand from those weeks."""
    predictions = forecast_ahead(
        materialize(build_demand_calendar(Tables(spark, data_dir)))
    )
    month_start_predictions = predictions.filter(dayofmonth("origin_date") == 1)
    return month_start_predictions.select(
        "origin_date", "horizon", "trip_date", TARGET, PREDICTION
    )


def area_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast pickups one day ahead for every community area and each day of 2023."""
    tables = Tables(spark, data_dir)
    series = build_area_series(
        tables["trusted_trips"], tables["dim_community_area"]
    ).withColumns(
        {
            name: _trailing_mean(col(TARGET), area_date_window(), days)
            for name, days in LEVEL_DAYS.items()
        }
    )
    lagged_df = with_lag_features(series, area_date_window())
    features_df = with_day_conditions(
        lagged_df, tables["silver_weather"], tables["silver_holidays"]
    )
    predictions = forecast_counts(features_df, [*LEVEL_DAYS, "rolling_7d"])
    return predictions.select("community_area_id", "trip_date", TARGET, PREDICTION)
