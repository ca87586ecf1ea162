WITH months AS (
    SELECT
        date_trunc('month', trip_date)::DATE AS month_start, company, count(*) AS total_trips,
        count(DISTINCT taxi_id) AS active_taxis, coalesce(sum(trip_total), 0) AS total_revenue
    FROM fact_taxi_trip
    GROUP BY ALL
)
SELECT
    m.*,
    100 * m.total_trips / sum(m.total_trips) OVER (PARTITION BY m.month_start) AS trip_share_pct,
    rank() OVER (PARTITION BY m.month_start ORDER BY m.total_trips DESC)::INT AS company_rank,
    m.total_trips - coalesce(earlier.total_trips, 0) AS trips_change
FROM months m
LEFT JOIN months earlier ON earlier.company = m.company AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
