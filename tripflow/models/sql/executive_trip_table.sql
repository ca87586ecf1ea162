SELECT
    unique_key, taxi_id, trip_date,
    isodow(trip_date) >= 6 AS is_weekend,
    dayofweek(trip_date)::INT + 1 AS day_of_week_number,
    dayname(trip_date) AS day_of_week,
    company, coalesce(payment_type, 'Unknown') AS payment_type,
    pickup_community_area, coalesce(community_area_name, 'Unknown') AS pickup_community_area_name,
    dropoff_community_area,
    coalesce(weather_type, 'Clear') AS weather_type,
    is_raining IS TRUE AS is_raining, is_snowing IS TRUE AS is_snowing, temperature_mean,
    holiday_date IS NOT NULL AS is_holiday, coalesce(holiday_name, 'None') AS holiday_name,
    fare, tips, tolls, extras, trip_total, trip_miles, trip_seconds
FROM fact_taxi_trip
LEFT JOIN community_areas ON community_area_id = pickup_community_area
LEFT JOIN silver_weather ON weather_date = trip_date
LEFT JOIN silver_holidays ON holiday_date = trip_date
