"""One-day-ahead forecast of city-wide demand: training, publishing, backtesting and feature importance."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from tripflow.forecast.boosting import BoostingParams, gain_importances, predict, train
from tripflow.forecast.features import (
    FEATURE_GROUPS,
    FEATURES,
    PREDICTION,
    TARGET,
    build_demand_dataset,
)
from tripflow.forecast.scoring import absolute_error, accuracy_metrics
from tripflow.operators.joins import join_null_safe
from tripflow.plans.catalog import Tables
from tripflow.session import map_concurrently
from tripflow.sources import files
from tripflow.sources.delimited import read_csv, write_csv
from tripflow.sources.inputs import input_path
from tripflow.sources.scratch import materialize, resolve_output_dir


def model_path(warehouse_dir: str) -> str:
    return files.join(warehouse_dir, "ml", "demand_model")


def holdout_path(warehouse_dir: str) -> str:
    return files.join(warehouse_dir, "ml", "holdout_csv")


def _train_holdout_split(daily_demand: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets, materialized so that fitting each tree does not rescan the trips."""
    dataset = materialize(build_demand_dataset(daily_demand))
    is_training = col("dataset_split") == "train"
    return dataset.filter(is_training).drop("dataset_split"), dataset.filter(
        ~is_training
    ).drop("dataset_split")


def _scalar_subquery(rows: DataFrame, aggregate: Column) -> Column:
    return rows.select(aggregate).scalar()


def _with_training_mean(rows: DataFrame, train_df: DataFrame) -> DataFrame:
    return rows.withColumn("training_mean", _scalar_subquery(train_df, avg(TARGET)))


def _round_trip_csv(scored_df: DataFrame, path: str) -> DataFrame:
    write_csv(scored_df, path)
    return read_csv(scored_df.sparkSession, path, scored_df.schema)


def _train_and_predict(
    train_df: DataFrame,
    holdout_df: DataFrame,
    warehouse_dir: str,
    settings: BoostingParams,
) -> DataFrame:
    """Train, save and reload a model, write its holdout predictions to CSV, and read them back.

    If both the training and holdout sets are empty, no model is saved and the CSV is empty.
    """
    if holdout_df.isEmpty() and train_df.isEmpty():
        return _round_trip_csv(
            holdout_df.withColumn(PREDICTION, lit(0.0)), holdout_path(warehouse_dir)
        )
    train(train_df, settings).write().overwrite().save(model_path(warehouse_dir))
    return _round_trip_csv(
        predict(PipelineModel.load(model_path(warehouse_dir)), holdout_df),
        holdout_path(warehouse_dir),
    )


def forecast_train_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train on the years before 2023, save the model, and predict each day of 2023 one day ahead."""
    train_df, holdout_df = _train_holdout_split(
        Tables(spark, data_dir)["fact_daily_demand"]
    )
    scored_df = _train_and_predict(
        train_df, holdout_df, resolve_output_dir(spark, output_dir), settings
    )
    return scored_df.select("trip_date", TARGET, PREDICTION)


def _load_current_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily demand from the warehouse, or compute it from the input trips plus any late-arriving trips."""
    tables = Tables(spark, data_dir)
    if not tables.stored("raw_taxi_trips") and files.exists(
        spark, input_path(data_dir, "late_taxi_trips")
    ):
        tables.use(
            "raw_taxi_trips", tables["raw_taxi_trips"].union(tables["late_taxi_trips"])
        )
    return tables["fact_daily_demand"]


def forecast_saved_model_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict 2023 from the current trips with the saved model, without retraining, and write the predictions as CSV.

    ``model_dir`` is the warehouse containing the saved model; it defaults to ``output_dir``, then
    ``data_dir``. Days whose features are unchanged since training also get their ``earlier_prediction``.
    """
    model_root = model_dir or output_dir or data_dir
    if not files.exists(spark, model_path(model_root)):
        raise FileNotFoundError(f"no demand model is saved at {model_path(model_root)}")
    _, holdout_df = _train_holdout_split(_load_current_demand(spark, data_dir))
    path = files.join(resolve_output_dir(spark, output_dir), "ml", "predictions_csv")
    scored_df = _round_trip_csv(
        predict(PipelineModel.load(model_path(model_root)), holdout_df), path
    )

    join_keys = ["trip_date", *FEATURES]
    has_previous = files.exists(spark, holdout_path(model_root))
    previous_run_df = (
        read_csv(spark, holdout_path(model_root), scored_df.schema)
        if has_previous
        else scored_df.limit(0)
    )
    previous_predictions = previous_run_df.groupBy(*join_keys).agg(
        F.max(PREDICTION).alias("earlier_prediction")
    )
    return join_null_safe(scored_df, previous_predictions, join_keys, "left").select(
        "trip_date",
        *FEATURE_GROUPS["lag"],
        TARGET,
        isnull("earlier_prediction").alias("features_changed"),
        "earlier_prediction",
        PREDICTION,
    )


def forecast_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Run the full pipeline: train, predict, upload the predictions, refresh the dashboard and report accuracy."""
    warehouse_dir = resolve_output_dir(spark, output_dir)
    tables = Tables(spark, data_dir, rebuild=["forecast_dashboard"])
    tables.use("fact_daily_demand", materialize(tables["fact_daily_demand"]))
    train_df, holdout_df = _train_holdout_split(tables["fact_daily_demand"])
    scored_df = _train_and_predict(train_df, holdout_df, warehouse_dir, settings)

    run_id = lit(int(time.time())).cast("long").alias("run_id")
    tables.use("predictions", scored_df.select(run_id, "trip_date", TARGET, PREDICTION))
    tables.publish(["predictions"], warehouse_dir)
    tables.publish(["forecast_dashboard"], warehouse_dir)

    metrics = _with_training_mean(scored_df, train_df).agg(
        avg(absolute_error("training_mean")).alias("baseline_mae"), *accuracy_metrics()
    )
    return metrics.select(
        _scalar_subquery(train_df, count("*")).alias("train_rows"),
        _scalar_subquery(holdout_df, count("*")).alias("test_rows"),
        _scalar_subquery(tables["predictions"], count("*")).alias("uploaded_rows"),
        _scalar_subquery(tables["forecast_dashboard"], count("*")).alias(
            "dashboard_rows"
        ),
        _scalar_subquery(tables["forecast_dashboard"], count(PREDICTION)).alias(
            "dashboard_rows_predicted"
        ),
        *metrics.columns,
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: BoostingParams = BoostingParams()
) -> DataFrame:
    """Retrain before each quarter of 2023 and compare the model with training-mean and lag-7 baselines."""
    dataset = materialize(
        build_demand_dataset(Tables(spark, data_dir)["fact_daily_demand"])
    )
    is_training = col("dataset_split") == "train"

    def evaluate_quarter(quarter: int) -> DataFrame:
        train_df = dataset.filter(is_training | (col("quarter") < quarter))
        test_df = dataset.filter(~is_training & (col("quarter") == quarter))
        if train_df.isEmpty() or test_df.isEmpty():
            scored_df = test_df.filter(lit(False)).withColumn(PREDICTION, lit(0.0))
        else:
            scored_df = predict(train(train_df, settings), test_df)
        prediction_cols = {
            "mean_baseline_mae": "training_mean",
            "lag_7_baseline_mae": "lag_7",
            "model_mae": PREDICTION,
        }
        return (
            _with_training_mean(scored_df, train_df)
            .withColumn("train_rows", _scalar_subquery(train_df, count("*")))
            .groupBy(col("quarter").alias("test_quarter"), "train_rows")
            .agg(
                count("*").alias("test_rows"),
                *[
                    avg(absolute_error(column)).alias(metric)
                    for metric, column in prediction_cols.items()
                ],
            )
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, evaluate_quarter, (1, 2, 3, 4))
    )


def forecast_feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingParams = BoostingParams()
) -> DataFrame:
    """Compute gain and permutation importance for each of the demand model's 17 features.

    ``importance`` is the feature's share of the total split gain in training. It favours
    high-cardinality features, so ``holdout_mae_increase`` also reports how much the 2023 MAE
    rises when only that feature is permuted across days. Uses the model saved in ``data_dir``
    if there is one, and otherwise trains a new one.
    """
    train_df, holdout_df = _train_holdout_split(
        Tables(spark, data_dir)["fact_daily_demand"]
    )
    saved_path = model_path(data_dir)
    model = (
        PipelineModel.load(saved_path)
        if files.exists(spark, saved_path)
        else train(train_df, settings)
    )

    window = Window.orderBy(xxhash64("trip_date", lit(settings.seed)), *FEATURES)
    permuted_row = coalesce(
        lead(struct(*FEATURES)).over(window), first(struct(*FEATURES)).over(window)
    )
    permuted_cols = {
        name: when(col("feature") == name, col("other_day")[name]).otherwise(col(name))
        for name in FEATURES
    }
    permuted_df = (
        predict(model, holdout_df)
        .select(
            *holdout_df.columns,
            absolute_error().alias("usual_error"),
            permuted_row.alias("other_day"),
        )
        .withColumn("feature", explode(lit(list(FEATURES))))
        .withColumns(permuted_cols)
    )
    permutation_importance_df = (
        predict(model, permuted_df)
        .groupBy("feature")
        .agg(avg(absolute_error() - col("usual_error")).alias("holdout_mae_increase"))
    )

    gains = gain_importances(model)
    group_by_feature = {
        name: group for group, names in FEATURE_GROUPS.items() for name in names
    }
    ranked_features = sorted(FEATURES, key=gains.get, reverse=True)
    gain_importance_df = spark.createDataFrame(
        [
            (name, group_by_feature[name], rank, gains[name])
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, feature_group string, importance_rank int, importance double",
    )
    return gain_importance_df.join(
        permutation_importance_df, "feature", "left"
    ).orderBy("importance_rank")
