SELECT
    trip_date, count(*) AS total_trips, sum(trip_total) AS total_revenue,
    sum(trip_seconds)::BIGINT AS total_trip_seconds, sum(trip_miles) AS total_trip_miles
FROM fact_taxi_trip
GROUP BY ALL
