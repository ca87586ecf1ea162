SELECT
    if(trip_seconds > 43200, 'over_12h', if(trip_seconds > 14400, '4h_to_12h', '2h_to_4h')) AS duration_band,
    count(*) AS trip_count,
    count(*) FILTER (duration_plausibility_flag) AS implausible_trips,
    100 * implausible_trips / trip_count AS implausible_pct,
    sum(if(duration_plausibility_flag, trip_seconds, 0)) / 3600 AS implausible_hours,
    median(trip_miles) AS median_miles
FROM valid_trips
WHERE trip_seconds >= 7200
GROUP BY duration_band
