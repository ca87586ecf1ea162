"""Sketches stay within their documented error bounds, and iterative fits satisfy their defining equations."""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, read_rows, run_sql
from tripflow.analytics.demand import demand_factor_fit
from tripflow.profiling import sketches, thresholds


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_company(trip: dict) -> str:
    return "Unknown" if trip["company"] is None else trip["company"]


def assert_percentiles(row, values: list[float]) -> None:
    values, tolerance = sorted(values), 0.001 * len(values) + 1
    for percentile in sketches.PERCENTILES:
        estimate = row[f"p{percentile}"]
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percentile / 100 * len(values)
            <= max_rank + tolerance
        )


def test_profile_quantiles(spark, data_dir):
    trips = read_rows(data_dir, "raw_taxi_trips")
    for trip in trips:
        fare = trip["fare"]
        miles = trip["trip_miles"]
        seconds = trip["trip_seconds"]
        trip["fare_per_mile"] = fare / miles if fare is not None and miles else None
        trip["fare_per_minute"] = (
            fare / (seconds / 60) if fare is not None and seconds else None
        )
    rows = sketches.profile_quantiles(spark, data_dir).collect()
    assert len(rows) == 6
    for row in rows:
        values = [trip[row.measure] for trip in trips if trip[row.measure] is not None]
        assert row.value_count == len(values)
        assert_percentiles(row, values)


def test_company_fare_quantiles(spark, data_dir):
    fares = defaultdict(list)
    for trip in read_rows(data_dir, "raw_taxi_trips"):
        if trip["fare"] is not None and trip["trip_start_timestamp"]:
            fares[get_company(trip), trip["trip_start_timestamp"].year].append(
                trip["fare"]
            )
    rows = sketches.approx_company_fare_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(values), max(values)) for key, values in fares.items()],
    )
    for row in rows:
        assert_percentiles(row, fares[row[:2]])


def test_distinct_profile(spark, data_dir):
    trips_by_period = defaultdict(list)
    for trip in read_rows(data_dir, "raw_taxi_trips"):
        start = trip["trip_start_timestamp"]
        for label in ["all", *([f"{start:%Y}", f"{start:%Y-%m}"] if start else [])]:
            trips_by_period[label].append(trip)
    rows = sketches.approx_distinct_profile(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(label, len(trips)) for label, trips in trips_by_period.items()],
    )
    for row in rows:
        for estimate, column in [
            (row.approx_trips, "unique_key"),
            (row.approx_taxis, "taxi_id"),
        ]:
            exact_count = len(
                {trip[column] for trip in trips_by_period[row.period_label]} - {None}
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_fare_outlier_bounds(spark, data_dir):
    rates = defaultdict(list)
    for trip in read_rows(data_dir, "raw_taxi_trips"):
        if (trip["fare"] or 0) > 0 and (trip["trip_miles"] or 0) > 0:
            rates[get_company(trip)].append(trip["fare"] / trip["trip_miles"])
    expected = []
    for company, values in rates.items():
        log_rates, iterations = np.log(values), 0
        while not (
            inlier_mask := np.abs(log_rates - log_rates.mean())
            <= 3 * log_rates.std() + 1e-9
        ).all():
            log_rates = log_rates[inlier_mask]
            iterations = iterations + 1
        bounds = np.exp(log_rates.mean() + log_rates.std() * np.array([0, -3, 3]))
        expected.append(
            (company, len(values), len(log_rates), iterations, *bounds.tolist())
        )
    assert_same_rows(
        thresholds.fare_outlier_bounds(spark, data_dir).collect(), expected
    )


def test_demand_factor_fit_matches_marginal_totals(spark, data_dir):
    calendar = run_sql("daily_demand_calendar", data_dir).to_pylist()
    days = {day["trip_date"]: day for day in calendar if day["total_trips"]}
    rows = demand_factor_fit(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(date, day["total_trips"]) for date, day in days.items()],
    )
    marginal_totals = defaultdict(lambda: np.zeros(2))
    for date, actual, expected, ratio in rows:
        assert ratio == pytest.approx(actual / expected)
        day = days[date]
        for level in enumerate(
            [
                date.year,
                date.month,
                date.weekday(),
                day["is_holiday"],
                day["weather_type"],
            ]
        ):
            marginal_totals[level] += (actual, expected)
    assert all(
        expected == pytest.approx(actual, rel=1e-7)
        for actual, expected in marginal_totals.values()
    )
