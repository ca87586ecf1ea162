"""Small synthetic dataset covering edge cases: ties, overlaps, DST transitions, nulls and boundary values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import make_holiday, make_weather_day

# Trip starts cluster around these UTC timestamps: New Year, both DST transitions, a month end and mid-October.
PEAK_TIMESTAMPS = [
    datetime(2023, 1, 1, 6),
    datetime(2023, 3, 12, 8),
    datetime(2023, 9, 24, 2),
    datetime(2023, 10, 10, 5),
    datetime(2023, 11, 1, 5),
    datetime(2023, 11, 5, 7),
    datetime(2024, 1, 1, 6),
]

EDGE_CASE_VALUES = {
    "taxi_id": [
        "hot",
        "hot",
        "hot",
        "a",
        "A",
        "ab",
        "abc1",
        "abc2",
        "é",
        "～",
        "🚕",
        "",
    ],
    "trip_seconds": [
        -60,
        0,
        1,
        899,
        900,
        900,
        901,
        1799,
        1800,
        1800,
        3600,
        7199,
        7200,
        14400,
        43200,
        43201,
        100000,
    ],
    "trip_miles": [-1.0, 0.0, 0.99, 1.0, 4.99, 5.0, 5.99, 6.0, 36.0, 120.5],
    "fare": [-5.0, 0.0, 7.25, 7.25, 12.5, 30.0, 45.75, 999.99, 1000.0, 5000.0],
    "tips": [0.0, 1.15, 3.0],
    "tolls": [0.0, 1.5],
    "extras": [0.0, 1.0],
    "trip_total": [-2.0, 0.0, 9.4, 55.05, 1000.0, 9000.0],
    "payment_type": ["Cash", "cash", "Cash ", "Unknown"],
    "company": ["Blue", "Blue", "blue", "Blue ", "Unknown", "", "Ünï"],
    "pickup_community_area": [1, 2, 99],
    "dropoff_community_area": [1, 3, 0],
    "pickup_location": [
        "POINT (-87.5 41.75)",
        "POINT(-87.50 41.75)",
        "POINT (-8 4)",
        "POINT EMPTY",
        "",
        "point (1 2)",
    ],
    "dropoff_location": ["POINT (-87.5 41.75)", "nowhere"],
}


def _random_trip(rng: random.Random, key: str) -> dict:
    start = rng.choice(PEAK_TIMESTAMPS) + timedelta(
        minutes=15 * rng.choice([rng.randint(-6, 6), rng.randint(-200, 200)])
    )
    row = {
        "trip_start_timestamp": start,
        "trip_end_timestamp": start
        + timedelta(minutes=rng.choice([-15, 0, 15, 15, 30, 30, 60, 240, 1499, 1500])),
        **{column: rng.choice(values) for column, values in EDGE_CASE_VALUES.items()},
    }
    return {"unique_key": key} | {
        column: None if rng.random() < 0.05 else value for column, value in row.items()
    }


def trips(seed: int, count: int, existing_trips: list[dict] = ()) -> list[dict]:
    """Generate trips. About a third reuse a key, with zero, one or all of the other columns regenerated."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        row = _random_trip(rng, f"{seed}-{i}")
        if (existing_trips or rows) and rng.random() < 0.33:
            original = rng.choice([*existing_trips, *rows])
            changed_columns = rng.choice(
                [[], [rng.choice(list(row))], ["trip_start_timestamp"], list(row)]
            )
            row = original | {
                column: row[column]
                for column in changed_columns
                if column != "unique_key"
            }
        rows.append(row)
    return rows


def inputs() -> dict[str, list[dict]]:
    rng = random.Random(0)
    initial_trips = trips(1, 700)
    dates = [
        str(ts.date() + timedelta(days=offset))
        for ts in PEAK_TIMESTAMPS
        for offset in range(-2, 3)
    ]
    invalid_dates = [
        None,
        "",
        "2023-02-30",
        "2023-3-12",
        " 2023-03-12",
        "2023-03-12\n",
        "2023-03-12 00:00:00",
    ]
    measurements = [None, -1.0, 0.0, 0.0, 2.5]
    return {
        "raw_taxi_trips": initial_trips,
        "late_taxi_trips": trips(2, 120, initial_trips),
        "raw_weather": [
            make_weather_day(
                day,
                precipitation_mm=rng.choice(measurements),
                snowfall_cm=rng.choice(measurements),
                temperature_mean=rng.choice(measurements),
            )
            for day in rng.choices(dates, k=45) + invalid_dates
        ],
        "raw_holidays": [
            make_holiday(
                day, rng.choice([None, "Fair", "fair", "Été"]), rng.choice(["US", "CA"])
            )
            for day in rng.choices(dates[::4], k=20) + invalid_dates
        ],
        "community_areas": [
            {"community_area_id": n, "community_area_name": f"Area {n}"}
            for n in (1, 2, 3, 4)
        ],
        "prediction_runs": [
            {
                "run_id": rng.choice([1, 2, 7]),
                "trip_date": day,
                "total_trips": rng.choice([None, 0, -3, 10, 25]),
                "predicted_total_trips": rng.choice(
                    [None, 10.0, 0.1 + 0.2, 1e-7, 31.5]
                ),
            }
            for day in rng.choices(dates, k=90) + invalid_dates + ['say "when",\nthen']
        ]
        + [
            {
                "run_id": 3,
                "trip_date": str(date(2023, 5, 1)),
                "total_trips": 5,
                "predicted_total_trips": 4.0,
            },
            {"run_id": 4},
        ],
    }
