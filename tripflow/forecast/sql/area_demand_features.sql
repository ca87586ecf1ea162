WITH pickups AS (
    SELECT pickup_community_area AS community_area_id, trip_date, count(*) AS trips FROM fact_taxi_trip GROUP BY ALL
), grid AS (
    SELECT community_area_id, unnest((SELECT list(trip_date) FROM daily_demand_calendar)) AS trip_date
    FROM community_areas
), series AS (
    SELECT
        community_area_id, trip_date, coalesce(trips, 0) AS total_trips,
        list(total_trips) OVER (
            PARTITION BY community_area_id ORDER BY trip_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS past_week
    FROM grid LEFT JOIN pickups USING (community_area_id, trip_date)
)
SELECT * EXCLUDE (past_week), past_week[7] AS lag_1, past_week[1] AS lag_7, list_avg(past_week) AS rolling_7d
FROM series
WHERE len(past_week) = 7
