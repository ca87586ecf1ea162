"""Tests that forecasts beat their baselines on holdout data without leaking future data."""

from __future__ import annotations

import math
from datetime import date
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    assert_same_rows,
    list_data_files,
    read_rows,
    run_sql,
    make_trip,
    local_to_utc,
    write_inputs,
)
from tripflow.forecast import boosting, daily, features, planning, scoring
from tripflow.plans.catalog import Tables
from tripflow.sources.inputs import SchemaMismatchError

# Training the full model takes minutes, nearly all of it scheduling overhead. Only one test trains it;
# the tests of the surrounding steps use a smaller model.
DEFAULT_PARAMS = boosting.BoostingParams()
FAST_PARAMS = boosting.BoostingParams(trees=8)


def mean_absolute_error(pairs) -> float:
    return fmean(abs(actual - predicted) for actual, predicted in pairs)


@pytest.fixture(scope="module")
def dataset(sample_dir) -> dict[str, list[dict]]:
    rows = run_sql("forecast_dataset", sample_dir).to_pylist()
    return {
        split: [row for row in rows if row["dataset_split"] == split]
        for split in ("train", "test")
    }


@pytest.fixture(scope="module")
def busier_from_july(sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample data with trip volume doubled from 1 July 2023 onward."""
    names = ("raw_taxi_trips", "raw_weather", "raw_holidays", "community_areas")
    inputs = {name: read_rows(sample_dir, name) for name in names}
    inputs["raw_taxi_trips"] += [
        row | {"unique_key": f"again {row['unique_key']}"}
        for row in inputs["raw_taxi_trips"]
        if row["trip_start_timestamp"]
        and row["trip_start_timestamp"] >= local_to_utc("2023-07-01 00:00")
    ]
    return write_inputs(tmp_path_factory.mktemp("busier"), **inputs)


@pytest.mark.parametrize(
    "model, size",
    [(FAST_PARAMS, 8), pytest.param(DEFAULT_PARAMS, 500, marks=pytest.mark.thorough)],
)
def test_full_refresh_end_to_end(spark, sample_dir, dataset, tmp_path, model, size):
    report = daily.forecast_full_refresh(spark, sample_dir, tmp_path, model).first()
    gbt = PipelineModel.load(daily.model_path(tmp_path)).stages[-1]
    assert (gbt.getNumTrees, gbt.getMaxDepth(), gbt.getStepSize(), gbt.numFeatures) == (
        size,
        6,
        0.05,
        17,
    )

    predicted_dates = [row["trip_date"] for row in dataset["test"]]
    matches = [
        predicted_dates.count(day)
        for day in run_sql("fact_daily_demand", sample_dir)["trip_date"].to_pylist()
    ]
    test_count = len(predicted_dates)
    assert report[:5] == (
        len(dataset["train"]),
        test_count,
        test_count,
        sum(max(n, 1) for n in matches),
        sum(matches),
    )

    mean = fmean(row["total_trips"] for row in dataset["train"])
    assert report.baseline_mae == pytest.approx(
        mean_absolute_error((row["total_trips"], mean) for row in dataset["test"])
    )
    predictions = spark.read.parquet(str(tmp_path / "ml" / "predictions")).collect()
    assert report.mae == pytest.approx(
        mean_absolute_error(row[2:4] for row in predictions)
    )
    assert report.mae <= min(report.rmse, 0.75 * report.baseline_mae)


def test_saved_model_matches_model_fit_on_train_split_only(spark, sample_dir, dataset):
    published = daily.forecast_train_predict(
        spark, sample_dir, settings=FAST_PARAMS
    ).collect()
    actuals = [(row["trip_date"], row["total_trips"]) for row in dataset["test"]]
    assert_same_rows([row[:2] for row in published], actuals)

    features_df = features.forecast_dataset(spark, sample_dir)
    model = boosting.train(features_df.filter("trip_date < '2023-01-01'"), FAST_PARAMS)
    expected_df = boosting.predict(
        model, features_df.filter("trip_date >= '2023-01-01'")
    )
    assert_same_rows(
        published,
        expected_df.select(
            "trip_date", "total_trips", "predicted_total_trips"
        ).collect(),
    )


def test_saved_model_scores_late_trips_without_retraining(
    spark, sample_dir, tmp_path, monkeypatch
):
    initial_predictions = daily.forecast_train_predict(
        spark, sample_dir, tmp_path, FAST_PARAMS
    ).collect()
    model_files = list_data_files(daily.model_path(tmp_path))
    monkeypatch.setattr(
        boosting.GBTRegressor, "fit", lambda *_: pytest.fail("it must not train")
    )
    with pytest.raises(FileNotFoundError):
        daily.forecast_saved_model_predict(spark, sample_dir, tmp_path / "elsewhere")
    rescored = daily.forecast_saved_model_predict(spark, sample_dir, tmp_path).collect()

    def get_holdout_rows(with_late_trips: bool) -> list[dict]:
        rows = run_sql("forecast_dataset", sample_dir, with_late_trips).to_pylist()
        return [row for row in rows if row["dataset_split"] == "test"]

    initial_features = [row | {"total_trips": None} for row in get_holdout_rows(False)]
    columns = ("trip_date", "lag_1", "lag_7", "rolling_7d", "total_trips")
    expected = [
        (*map(row.get, columns), row | {"total_trips": None} not in initial_features)
        for row in get_holdout_rows(True)
    ]
    assert_same_rows([row[:6] for row in rescored], expected)
    assert {row.features_changed for row in rescored} == {True, False}
    assert all(
        row.earlier_prediction == (None if row.features_changed else row[-1])
        for row in rescored
    )
    assert list_data_files(daily.model_path(tmp_path)) == model_files

    scores = scoring.predictions_file_scoring(
        spark, daily.holdout_path(tmp_path)
    ).first()
    assert (scores.uploaded_rows, scores.mae) == (
        len(initial_predictions),
        pytest.approx(mean_absolute_error(row[1:] for row in initial_predictions)),
    )


def test_external_predictions_file_is_loaded_by_column_name_and_scored(spark, tmp_path):
    header = "predicted_total_trips,note,trip_date,total_trips\r\n"
    records = '12,"two\r\nlines, ""quoted""",2023-03-02 00:00:00,10.0\r\n4,,2023-03-01,0\r\n,,2023-02-30,7\r\n'
    files = {
        "good": header + records,
        "empty": header,
        "short": "trip_date,total_trips\n",
        "bad": header + "many,,,1",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    empty_scores = scoring.predictions_file_scoring(
        spark, tmp_path / "empty", tmp_path
    ).first()
    assert tuple(empty_scores) == (0, 0, None, None, 0, 0, 0, None, None, None, None)
    for _ in range(2):
        scores = scoring.predictions_file_scoring(
            spark, tmp_path / "good", tmp_path
        ).collect()
        assert_same_rows(
            scores,
            [
                (
                    3,
                    1,
                    date(2023, 3, 1),
                    date(2023, 3, 2),
                    2,
                    1,
                    1,
                    3.0,
                    math.sqrt(10),
                    20.0,
                    0.6,
                )
            ],
        )

    with pytest.raises(SchemaMismatchError, match="predicted_total_trips"):
        scoring.predictions_file_scoring(spark, tmp_path / "short", tmp_path)
    with pytest.raises(Exception, match="many"):
        scoring.predictions_file_scoring(spark, tmp_path / "bad", tmp_path)
    assert Tables(spark, tmp_path)["predictions"].count() == 3


def test_empty_input_returns_no_rows_and_holdout_only_input_raises(spark, tmp_path):
    assert (
        daily.forecast_train_predict(spark, write_inputs(tmp_path / "empty")).collect()
        == []
    )
    holdout_only = [
        make_trip(str(day), f"2023-03-{day} 08:00") for day in range(10, 20)
    ]
    with pytest.raises(boosting.EmptyTrainingSetError):
        daily.forecast_train_predict(
            spark, write_inputs(tmp_path / "recent", raw_taxi_trips=holdout_only)
        )


def test_dataset_is_sorted_by_date(spark, sample_dir):
    dates = [
        row.trip_date for row in features.forecast_dataset(spark, sample_dir).collect()
    ]
    assert dates == sorted(dates)


def test_backtest(spark, sample_dir, dataset):
    results = daily.forecast_backtest(spark, sample_dir, FAST_PARAMS).collect()
    expected = []
    for quarter in (1, 2, 3, 4):
        train_rows = dataset["train"] + [
            row for row in dataset["test"] if row["quarter"] < quarter
        ]
        test_rows = [row for row in dataset["test"] if row["quarter"] == quarter]
        mean = fmean(row["total_trips"] for row in train_rows)
        mean_baseline_mae = mean_absolute_error(
            (row["total_trips"], mean) for row in test_rows
        )
        lag_baseline_mae = mean_absolute_error(
            (row["total_trips"], row["lag_7"]) for row in test_rows
        )
        expected.append(
            (
                quarter,
                len(train_rows),
                len(test_rows),
                mean_baseline_mae,
                lag_baseline_mae,
            )
        )
    assert_same_rows([row[:5] for row in results], expected)
    assert all(0 < row.model_mae < row.mean_baseline_mae for row in results)


def test_backtest_skips_quarters_without_train_or_test_rows(spark, tmp_path):
    trips = [
        make_trip(f"{month}-{day}", f"2023-{month:02}-{day:02} 08:00")
        for month in (5, 11)
        for day in range(1, 15)
    ]
    results = daily.forecast_backtest(
        spark, write_inputs(tmp_path, raw_taxi_trips=trips), FAST_PARAMS
    ).collect()
    assert [row[:3] for row in results] == [(4, 7, 14)]


def test_feature_importance_identifies_only_predictive_feature(spark, tmp_path):
    days = [
        date.fromordinal(date(2022, 9, 1).toordinal() + offset) for offset in range(180)
    ]
    windy_days = {day for day in days if day.toordinal() ** 3 % 101 < 40}
    trips = [
        make_trip(f"{day}-{n}", f"{day} 08:00")
        for day in days
        for n in range(9 if day in windy_days else 2)
    ]
    weather = [
        {"weather_date": str(day), "wind_speed_kmh": 50.0 if day in windy_days else 5.0}
        for day in days
    ]
    data_dir = write_inputs(tmp_path, raw_taxi_trips=trips, raw_weather=weather)
    top_feature, *other_features = daily.forecast_feature_importance(
        spark, data_dir, FAST_PARAMS
    ).collect()
    assert (top_feature.feature, top_feature.importance_rank, len(other_features)) == (
        "wind_speed_kmh",
        1,
        16,
    )
    assert (
        top_feature.importance == pytest.approx(1)
        and top_feature.holdout_mae_increase > 1
    )
    assert all(row.holdout_mae_increase == 0 for row in other_features)


def test_two_week_forecast(spark, sample_dir, busier_from_july):
    days = run_sql("daily_demand_calendar", sample_dir).to_pylist()
    trips_by_date = {day["trip_date"]: day["total_trips"] for day in days}
    rows = planning.forecast_multi_step(spark, sample_dir).collect()
    steps = [
        (date(2023, month, 1), day, date(2023, month, day))
        for month in range(1, 13)
        for day in range(1, 15)
    ]
    assert_same_rows(
        [row[:4] for row in rows], [(*step, trips_by_date[step[2]]) for step in steps]
    )

    mean = fmean(trips for day, trips in trips_by_date.items() if day.year < 2023)
    assert mean_absolute_error(row[3:] for row in rows) <= 0.8 * mean_absolute_error(
        (row.total_trips, mean) for row in rows
    )

    def filter_to_cutoff(forecast):
        return [
            (*row[:2], row.predicted_total_trips)
            for row in forecast
            if row.origin_date <= date(2023, 7, 1)
        ]

    assert_same_rows(
        filter_to_cutoff(
            planning.forecast_multi_step(spark, busier_from_july).collect()
        ),
        filter_to_cutoff(rows),
    )


def test_area_forecast(spark, sample_dir, busier_from_july):
    series = [
        row
        for row in run_sql("area_demand_features", sample_dir).to_pylist()
        if row["trip_date"].year == 2023
    ]
    rows = planning.area_demand_forecast(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [tuple(row.values())[:3] for row in series]
    )
    assert all(0 <= row.predicted_total_trips < math.inf for row in rows)
    lag_baseline_mse = fmean((row["total_trips"] - row["lag_7"]) ** 2 for row in series)
    assert (
        fmean((row.total_trips - row.predicted_total_trips) ** 2 for row in rows)
        < lag_baseline_mse
    )

    def filter_to_cutoff(forecast):
        return [
            (*row[:2], row.predicted_total_trips)
            for row in forecast
            if row.trip_date <= date(2023, 7, 1)
        ]

    assert_same_rows(
        filter_to_cutoff(
            planning.area_demand_forecast(spark, busier_from_july).collect()
        ),
        filter_to_cutoff(rows),
    )


@pytest.mark.parametrize(
    "job", [planning.forecast_multi_step, planning.area_demand_forecast]
)
def test_forecasts_are_finite_with_sparse_history(spark, awkward_dir, job):
    predictions = [
        row.predicted_total_trips for row in job(spark, awkward_dir).collect()
    ]
    assert predictions and all(0 <= value < math.inf for value in predictions)
