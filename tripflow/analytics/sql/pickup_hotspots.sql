SELECT
    month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, longitude, latitude)::INT AS point_rank,
    longitude, latitude, count(*) AS total_trips, coalesce(sum(trip_total), 0) AS total_revenue,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS trip_share_pct
FROM (SELECT *, date_trunc('month', trip_date)::DATE AS month_start FROM located_trips WHERE longitude IS NOT NULL)
GROUP BY month_start, longitude, latitude
QUALIFY point_rank <= 10
