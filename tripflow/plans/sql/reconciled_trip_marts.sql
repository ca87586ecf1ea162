WITH days AS (
    SELECT
        'executive_trip_table' AS table_name, trip_date, count(*) AS row_count, count(*) AS total_trips,
        sum(trip_total) AS total_revenue, 'Clear' AS usual_weather, 'None' AS no_name
    FROM fact_taxi_trip GROUP BY trip_date
    UNION ALL
    SELECT
        'pickup_geospatial', trip_date, count(DISTINCT (pickup_location, pickup_community_area)), count(*),
        sum(trip_total), NULL, NULL
    FROM located_trips GROUP BY trip_date
), weather AS (
    -- The three types sort from the mildest to the worst.
    SELECT weather_date, max(weather_type) AS worst, bool_or(is_raining) AS rain, bool_or(is_snowing) AS snow
    FROM silver_weather GROUP BY ALL
), holidays AS (
    SELECT holiday_date, string_agg(DISTINCT holiday_name, ' | ' ORDER BY holiday_name) AS names
    FROM silver_holidays GROUP BY ALL
)
SELECT
    table_name, trip_date, row_count, total_trips, total_revenue, coalesce(worst, usual_weather) AS weather_type,
    rain IS TRUE AS is_raining, snow IS TRUE AS is_snowing, holiday_date IS NOT NULL AS is_holiday,
    coalesce(names, no_name) AS holiday_name
FROM days
LEFT JOIN weather ON weather_date = trip_date
LEFT JOIN holidays ON holiday_date = trip_date
