WITH classes AS (
    SELECT
        year(trip_date)::INT AS trip_year, isodow(trip_date) >= 6 AS is_weekend, weather_type,
        count(*) AS day_count, avg(total_trips) AS avg_trips, avg(revenue) AS avg_revenue
    FROM daily_demand_calendar
    WHERE total_trips > 0 AND weather_type IS NOT NULL AND NOT is_holiday
    GROUP BY ALL
)
SELECT c.*, 100 * (c.avg_trips / usual.avg_trips - 1) AS trips_vs_clear_pct
FROM classes c
LEFT JOIN classes usual
    ON usual.trip_year = c.trip_year AND usual.is_weekend = c.is_weekend AND usual.weather_type = 'Clear'
