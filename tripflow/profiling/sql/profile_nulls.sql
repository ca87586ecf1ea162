SELECT count(*) - count(COLUMNS('(.*)')) AS "\1_nulls"
FROM (
    SELECT
        unique_key, taxi_id, trip_start_timestamp AS trip_start, trip_end_timestamp AS trip_end,
        trip_seconds, trip_miles, fare, tips, trip_total, payment_type, company
    FROM raw_taxi_trips
)
