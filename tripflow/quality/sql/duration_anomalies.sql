SELECT
    unique_key, taxi_id, trip_date, trip_seconds, trip_miles, duration_plausibility_flag, duration_plausibility_reason
FROM valid_trips
WHERE duration_plausibility_reason IS NOT NULL
