WITH classes AS (
    SELECT
        year(trip_date)::INT AS trip_year,
        if(is_holiday, 'Holiday', if(isodow(trip_date) >= 6, 'Weekend', 'Weekday')) AS day_class,
        count(*) AS day_count, avg(total_trips) AS avg_trips, avg(revenue) AS avg_revenue
    FROM daily_demand_calendar
    WHERE total_trips > 0
    GROUP BY ALL
)
SELECT
    c.*,
    100 * (c.avg_trips / usual.avg_trips - 1) AS trips_vs_weekday_pct,
    100 * (c.avg_revenue / nullif(usual.avg_revenue, 0) - 1) AS revenue_vs_weekday_pct
FROM classes c
LEFT JOIN classes usual ON usual.trip_year = c.trip_year AND usual.day_class = 'Weekday'
