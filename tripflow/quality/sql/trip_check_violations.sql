SELECT check_name, unique_key, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, trip_total
FROM (
    SELECT 'trip_miles_nonnegative' AS check_name, * FROM valid_trips WHERE trip_miles < 0
    UNION ALL SELECT 'trip_seconds_nonnegative', * FROM valid_trips WHERE trip_seconds < 0
    UNION ALL SELECT 'trip_total_nonnegative', * FROM valid_trips WHERE trip_total < 0
    UNION ALL SELECT 'trip_timestamps_valid', * FROM valid_trips
    WHERE duration_plausibility_reason IS NULL AND trip_end_timestamp >= trip_start_timestamp + INTERVAL 25 HOUR
)
