SELECT days.*, weather.* EXCLUDE (weather_date), holiday_date IS NOT NULL AS is_holiday, holiday_name
FROM daily_forecast_features days
LEFT JOIN silver_weather weather ON weather_date = trip_date
LEFT JOIN silver_holidays ON holiday_date = trip_date
