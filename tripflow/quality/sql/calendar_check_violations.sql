WITH weather AS (
    SELECT *, count(*) OVER (PARTITION BY weather_date) AS copies FROM silver_weather
), holidays AS (
    SELECT *, count(*) OVER (PARTITION BY holiday_date, holiday_name) AS copies FROM silver_holidays
), offences (check_name, checked_date, holiday_name) AS (
    SELECT 'holiday_unique', holiday_date, holiday_name FROM holidays WHERE copies > 1
    UNION ALL SELECT 'holiday_date_present', holiday_date, holiday_name FROM holidays WHERE holiday_date IS NULL
    UNION ALL SELECT 'weather_date_unique', weather_date, NULL FROM weather WHERE copies > 1
    UNION ALL SELECT 'weather_date_present', weather_date, NULL FROM weather WHERE weather_date IS NULL
    UNION ALL SELECT 'precipitation_nonnegative', weather_date, NULL FROM weather WHERE precipitation_mm < 0
    UNION ALL SELECT 'snowfall_nonnegative', weather_date, NULL FROM weather WHERE snowfall_cm < 0
    UNION ALL SELECT 'temperatures_present', weather_date, NULL FROM weather
    WHERE list_count([temperature_max, temperature_min, temperature_mean]) < 3
)
SELECT *, count(*) AS row_count FROM offences GROUP BY ALL
