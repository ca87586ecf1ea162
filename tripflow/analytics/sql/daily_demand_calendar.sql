WITH dates AS (
    SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date
    FROM daily_forecast_features
), weather AS (
    -- The three types sort from the mildest to the worst.
    SELECT weather_date, avg(temperature_mean) AS temperature_mean, max(weather_type) AS weather_type
    FROM silver_weather
    GROUP BY ALL
), holidays AS (
    SELECT holiday_date, string_agg(DISTINCT holiday_name, ' | ' ORDER BY holiday_name) AS holiday_names
    FROM silver_holidays
    GROUP BY ALL
)
SELECT
    trip_date, coalesce(total_trips, 0) AS total_trips, coalesce(revenue, 0) AS revenue,
    temperature_mean, weather_type, holiday_date IS NOT NULL AS is_holiday, holiday_names
FROM dates
LEFT JOIN daily_forecast_features USING (trip_date)
LEFT JOIN weather ON weather_date = trip_date
LEFT JOIN holidays ON holiday_date = trip_date
