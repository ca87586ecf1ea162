SELECT
    date_trunc('month', trip_start_timestamp)::DATE AS month_start,
    count(*) AS row_count, count(DISTINCT unique_key) AS distinct_keys, coalesce(sum(trip_total), 0) AS total_amount
FROM (SELECT * FROM raw_taxi_trips UNION ALL SELECT * FROM late_taxi_trips)
GROUP BY ALL
