-- The trips that count as a vehicle's active time.
SELECT unique_key, taxi_id, trip_start_datetime AS since, trip_end_datetime_exact AS till, trip_seconds
FROM valid_trips
WHERE taxi_id IS NOT NULL AND trip_seconds > 0 AND NOT duration_plausibility_flag
