SELECT
    trip_date, company, count(*) AS total_trips, sum(trip_total) AS total_revenue,
    sum(fare) AS total_fare, sum(tips) AS total_tips
FROM fact_taxi_trip
GROUP BY ALL
