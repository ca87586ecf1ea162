-- The version of each trip that sorts first.
SELECT DISTINCT ON (unique_key) *
FROM raw_taxi_trips
ORDER BY unique_key, trip_start_timestamp NULLS FIRST, COLUMNS(*) NULLS FIRST
