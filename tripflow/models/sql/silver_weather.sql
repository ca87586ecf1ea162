SELECT
    * REPLACE (try_cast(regexp_extract(weather_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS weather_date),
    precipitation_mm > 0 AS is_raining,
    snowfall_cm > 0 AS is_snowing,
    if(is_snowing, 'Snow', if(is_raining, 'Rain', 'Clear')) AS weather_type
FROM raw_weather
