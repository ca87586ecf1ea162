SELECT
    unique_key, taxi_id, trip_start_datetime, trip_end_datetime_exact, trip_date, trip_seconds, fare, trip_total,
    company, fare_anomaly_reason, duration_plausibility_reason
FROM valid_trips
