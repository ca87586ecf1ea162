SELECT
    unique_key, taxi_id, taxi_label, trip_date, trip_seconds, trip_miles, fare, tips, tolls, extras, trip_total,
    payment_type, company, pickup_community_area, dropoff_community_area
FROM silver_trips
WHERE NOT (fare_anomaly_flag OR duration_plausibility_flag)
