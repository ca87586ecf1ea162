"""Tests for sort order, top-N cutoffs and tie-breaking against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import assert_same_rows, make_trip, write_inputs
from tripflow.jobs import JOBS


def run_job(spark, data_dir, name: str, trips: list[dict], **options: object):
    return JOBS[name](spark, write_inputs(data_dir, raw_taxi_trips=trips), **options)


def test_tie_at_rank_100_is_broken_by_lowest_taxi_id(spark, tmp_path):
    # Taxis 102 down to 4 have distinct ranks; taxis 0 to 3 tie for rank 100.
    trips = [
        make_trip(
            str(n), seconds=45_000 + 60 * max(n, 3), taxi_id=f"{n:03}", tips=max(n, 3.0)
        )
        for n in range(103)
    ]
    expected = [*enumerate((f"{n:03}" for n in range(102, 3, -1)), 1), (100, "000")]
    for name in ("top_tip_earners", "top_over_capacity_vehicles"):
        assert_same_rows(
            run_job(spark, tmp_path, name, trips)
            .select("taxi_rank", "taxi_id")
            .collect(),
            expected,
        )


def test_tie_at_rank_10_is_broken_by_point_sort_order(spark, tmp_path):
    points = [f"POINT ({n} 41.5)" for n in range(12)]
    trips = [
        make_trip(f"{n} {k}", pickup_location=points[n])
        for n in range(12)
        for k in range(max(n, 2))
    ]
    hotspots = (
        run_job(spark, tmp_path, "pickup_hotspots", trips)
        .orderBy("point_rank")
        .collect()
    )
    assert [row.longitude for row in hotspots] == [*range(11, 2, -1), 0]


def test_duplicates_are_sorted_by_key_and_conflicts_by_count(spark, tmp_path):
    trips = [make_trip(key, tips=float(n)) for n, key in enumerate("cbdacbab")]
    for name, keys in [
        ("profile_duplicate_rows", "aabbbcc"),
        ("duplicate_key_conflicts", "bac"),
    ]:
        assert [
            row.unique_key for row in run_job(spark, tmp_path, name, trips).collect()
        ] == list(keys)


def test_date_ranges_are_inclusive_and_rank_every_taxi(spark, tmp_path):
    trips = [
        make_trip("long", "2023-03-01 00:00", 13 * 3600, taxi_id="b", tips=None),
        make_trip("tipped", "2023-03-02 08:00", taxi_id="c", tips=5.0),
        make_trip("untipped", "2023-03-02 08:00", taxi_id="a", tips=0.0),
        make_trip("too late", "2023-03-03 00:00", taxi_id="a", tips=9.0),
    ]
    day1, day2 = date(2023, 3, 1), date(2023, 3, 2)
    rankings_df = run_job(
        spark,
        tmp_path,
        "vehicle_range_rankings",
        trips,
        ranges=[(day1, day2), (day2, day2)] * 2,
    )
    assert_same_rows(
        rankings_df.select(
            "range_start", "taxi_id", "total_tips", "tips_rank", "capacity_rank"
        ).collect(),
        [
            (day1, "c", 5.0, 1, None),
            (day1, "a", 0.0, 2, None),
            (day1, "b", 0.0, 3, 1),
            (day2, "c", 5.0, 1, None),
            (day2, "a", 0.0, 2, None),
        ],
    )


def test_rolling_24h_window_detects_over_capacity_across_midnight(spark, tmp_path):
    trips = [
        make_trip("night", "2023-03-01 18:00", 13 * 3600, taxi_id="split"),
        make_trip("exactly twelve", "2023-03-01 18:00", 12 * 3600, taxi_id="legal"),
        make_trip("early", "2023-03-01 08:00", 5 * 3600, taxi_id="seen"),
        make_trip("cut by the window", "2023-03-02 00:00", 13 * 3600, taxi_id="seen"),
    ]
    assert_same_rows(
        run_job(spark, tmp_path, "vehicle_rolling_capacity", trips)
        .drop("window_date")
        .collect(),
        [
            ("split", datetime(2023, 3, 1, 18), 13 * 3600, True, True),
            ("legal", datetime(2023, 3, 1, 18), 12 * 3600, False, False),
            ("seen", datetime(2023, 3, 1, 8), 13 * 3600, True, False),
            ("seen", datetime(2023, 3, 2, 0), 13 * 3600, True, False),
        ],
    )
