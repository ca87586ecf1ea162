SELECT *, greatest(weather_rows, 1) * greatest(holiday_rows, 1) AS copies, total_trips * (copies - 1) AS extra_trip_rows
FROM (
    SELECT
        trip_date,
        (SELECT count(*) FROM silver_weather WHERE weather_date = trip_date) AS weather_rows,
        (SELECT count(*) FROM silver_holidays WHERE holiday_date = trip_date) AS holiday_rows,
        total_trips
    FROM daily_forecast_features
)
WHERE weather_rows <> 1 OR holiday_rows > 1
