SELECT
    trip_year, company, payment AS payment_type, count(*) AS total_trips, count(DISTINCT taxi_id) AS active_taxis,
    sum(trip_total) AS total_revenue, sum(tips) AS total_tips, avg(fare) AS avg_fare
FROM (SELECT *, year(trip_date)::INT AS trip_year, coalesce(payment_type, 'Unknown') AS payment FROM fact_taxi_trip)
GROUP BY CUBE (trip_year, company, payment)
