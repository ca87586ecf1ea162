SELECT
    unique_key, t.taxi_id, trip_start_timestamp, trip_end_timestamp,
    trip_start_datetime, trip_end_datetime, trip_end_datetime_exact, trip_date,
    year(trip_date)::INT AS trip_year,
    month(trip_date)::INT AS trip_month,
    day(trip_date)::INT AS trip_day,
    dayofweek(trip_date)::INT + 1 AS trip_day_of_week,
    hour(trip_start_datetime)::INT AS trip_hour,
    trip_seconds, trip_miles, fare, tips, tolls, extras, trip_total, payment_type, t.company, taxi_label,
    fare_anomaly_flag, fare_anomaly_reason, duration_plausibility_flag, duration_plausibility_reason,
    COLUMNS('^(pickup|dropoff)_')
FROM valid_trips t
JOIN taxi_labels l ON l.company = t.company AND l.taxi_id IS NOT DISTINCT FROM t.taxi_id
