SELECT *, 100 * total_trips / sum(total_trips) OVER (PARTITION BY pickup_community_area) AS origin_share_pct
FROM (
    SELECT
        pickup_community_area, dropoff_community_area,
        coalesce(origin.community_area_name, 'Unknown') AS pickup_area_name,
        coalesce(destination.community_area_name, 'Unknown') AS dropoff_area_name,
        count(*) AS total_trips, coalesce(sum(trip_total), 0) AS total_revenue, avg(trip_seconds) AS avg_trip_seconds
    FROM fact_taxi_trip
    LEFT JOIN community_areas origin ON origin.community_area_id = pickup_community_area
    LEFT JOIN community_areas destination ON destination.community_area_id = dropoff_community_area
    GROUP BY ALL
)
