WITH days AS (
    SELECT
        *,
        list(total_trips) OVER (
            ORDER BY
                trip_date, temperature_max NULLS FIRST, temperature_min NULLS FIRST, temperature_mean NULLS FIRST,
                precipitation_mm NULLS FIRST, snowfall_cm NULLS FIRST, wind_speed_kmh NULLS FIRST
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS past_week
    FROM holiday_weather_impact
)
SELECT
    if(trip_date < DATE '2023-01-01', 'train', 'test') AS dataset_split,
    trip_date,
    COLUMNS('^temperature_'), precipitation_mm, snowfall_cm, wind_speed_kmh,
    COLUMNS('^(is_.*)$')::INT AS "\1",
    day_of_week, month(trip_date)::INT AS month, quarter(trip_date)::INT AS quarter,
    dayofyear(trip_date)::INT AS day_of_year,
    past_week[7] AS lag_1, past_week[1] AS lag_7, list_avg(past_week) AS rolling_7d,
    total_trips
FROM days
WHERE len(past_week) = 7 AND trip_date < DATE '2024-01-01'
