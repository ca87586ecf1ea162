SELECT
    trip_date, count(*) AS total_trips, sum(trip_total) AS revenue,
    avg(COLUMNS('^(trip_seconds|trip_miles|fare)$')) AS "avg_\1", avg(tips) AS avg_tip
FROM fact_taxi_trip
GROUP BY ALL
