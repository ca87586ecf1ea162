SELECT
    sum(copies)::BIGINT AS total_rows, count(*) AS unique_trip_ids,
    min(earliest) AS first_trip, max(latest) AS last_trip
FROM (
    SELECT count(*) AS copies, min(trip_start_timestamp) AS earliest, max(trip_start_timestamp) AS latest
    FROM raw_taxi_trips
    GROUP BY unique_key
)
