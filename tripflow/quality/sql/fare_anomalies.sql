SELECT unique_key, taxi_id, trip_date, fare, trip_miles, trip_seconds, fare_anomaly_reason
FROM valid_trips
WHERE fare_anomaly_flag
