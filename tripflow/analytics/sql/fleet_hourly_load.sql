WITH clipped AS (
    SELECT
        taxi_id, hour_start,
        greatest(active_start, hour_start) AS a, least(active_end, hour_start + INTERVAL 1 HOUR) AS b
    FROM (
        SELECT *, unnest(range(date_trunc('hour', active_start), active_end, INTERVAL 1 HOUR)) AS hour_start
        FROM vehicle_active_intervals
    )
)
SELECT
    hour_start,
    count(DISTINCT taxi_id) AS active_vehicles,
    max((SELECT count(*) FROM clipped o WHERE o.hour_start = c.hour_start AND o.a <= c.a AND c.a < o.b))
        AS peak_active_vehicles,
    sum(epoch(b - a))::BIGINT AS vehicle_seconds
FROM clipped c
GROUP BY hour_start
