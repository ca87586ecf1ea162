SELECT
    trip_date, pickup_location, latitude, longitude, pickup_community_area,
    community_area_name AS pickup_community_area_name,
    holiday_date IS NOT NULL AS is_holiday, holiday_name, isodow(trip_date) >= 6 AS is_weekend,
    weather_type, is_raining IS TRUE AS is_raining, is_snowing IS TRUE AS is_snowing,
    COLUMNS('^total_')
FROM (
    SELECT
        trip_date, pickup_location, latitude, longitude, pickup_community_area,
        count(*) AS total_trips, sum(trip_total) AS total_revenue, sum(tips) AS total_tips, sum(fare) AS total_fare,
        sum(trip_miles) AS total_trip_miles, sum(trip_seconds)::BIGINT AS total_trip_seconds
    FROM located_trips
    GROUP BY ALL
)
LEFT JOIN community_areas ON community_area_id = pickup_community_area
LEFT JOIN silver_weather ON weather_date = trip_date
LEFT JOIN silver_holidays ON holiday_date = trip_date
