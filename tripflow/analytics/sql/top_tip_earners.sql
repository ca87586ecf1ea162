SELECT
    row_number() OVER (ORDER BY total_tips DESC, taxi_id)::INT AS taxi_rank,
    *,
    total_tips / trip_count AS tips_per_trip
FROM (
    SELECT
        taxi_id,
        round(coalesce(sum(tips), 0), 2) AS total_tips,
        round(coalesce(sum(trip_total), 0), 2) AS total_revenue,
        count(*) AS trip_count
    FROM fact_taxi_trip
    WHERE taxi_id IS NOT NULL AND trip_date > (SELECT max(trip_date) - INTERVAL 3 MONTH FROM fact_taxi_trip)
    GROUP BY ALL
)
QUALIFY taxi_rank <= 100
