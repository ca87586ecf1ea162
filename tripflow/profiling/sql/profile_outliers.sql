SELECT
    count(if(COLUMNS('^(trip_seconds|trip_miles|fare|trip_total)$') = 0, 1, NULL)) AS "zero_\1",
    count(*) FILTER (trip_miles > 100) AS trips_over_100_miles,
    count(*) FILTER (fare > 1000) AS fare_over_1000,
    count(*) FILTER (trip_total > 1000) AS total_over_1000,
    count(*) FILTER (trip_seconds > 14400) AS trips_over_4_hours
FROM raw_taxi_trips
