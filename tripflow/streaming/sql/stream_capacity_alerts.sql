WITH records AS (
    SELECT
        taxi_id,
        trip_start_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'America/Chicago' AS since,
        since + to_seconds(trip_seconds) AS till
    FROM raw_taxi_trips
    WHERE taxi_id IS NOT NULL AND trip_seconds > 0
        AND (trip_seconds >= 7200 AND trip_miles / (nullif(trip_seconds, 0) / 3600) < 3) IS NOT TRUE
), clipped AS (
    SELECT taxi_id, midnight, greatest(since, midnight) AS a, least(till, midnight + INTERVAL 1 DAY) AS b
    FROM (SELECT *, unnest(range(since::DATE::TIMESTAMP, till, INTERVAL 1 DAY)) AS midnight FROM records)
), added AS (
    SELECT taxi_id, midnight, greatest(epoch(b - greatest(a, max(b) OVER earlier)), 0) AS seconds
    FROM clipped
    WINDOW earlier AS (PARTITION BY taxi_id, midnight ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT taxi_id, midnight::DATE AS activity_date, sum(seconds)::BIGINT AS active_seconds
FROM added
GROUP BY ALL
HAVING active_seconds > 43200
