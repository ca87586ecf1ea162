SELECT
    trip_date, taxi_id, taxi_label, company, sum(tips) AS total_tips, sum(trip_total) AS total_revenue,
    sum(fare) AS total_fare, sum(trip_miles) AS total_trip_miles, count(*) AS trip_count
FROM fact_taxi_trip
WHERE taxi_id IS NOT NULL
GROUP BY ALL
