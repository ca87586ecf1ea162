-- A block begins at each trip start that comes a full rest after the ends of all earlier trips.
WITH trips AS (
    SELECT taxi_id, trip_start_datetime AS since, greatest(trip_start_datetime, trip_end_datetime) AS till
    FROM valid_trips
    WHERE taxi_id IS NOT NULL
), beginnings AS (
    SELECT DISTINCT t.taxi_id, t.since AS block_start
    FROM trips t
    ANTI JOIN trips o ON o.taxi_id = t.taxi_id AND o.since < t.since AND t.since < o.till + INTERVAL 480 MINUTE
)
SELECT
    t.taxi_id, block_start, max(till) AS block_end, epoch(block_end - block_start) / 3600 AS block_hours,
    count(*) AS trip_count,
    CASE
        WHEN block_hours < 12 THEN 'Single-Driver Block (typical)'
        WHEN block_hours <= 24 THEN 'Extended / Multi-Driver (ambiguous)'
        ELSE 'Shared Vehicle Fleet / Anomaly'
    END AS block_classification,
    hour(block_start)::INT AS start_hour,
    if(start_hour BETWEEN 5 AND 16, 'Day', 'Night') AS day_night_flag
FROM trips t
ASOF JOIN beginnings b ON b.taxi_id = t.taxi_id AND since >= block_start
GROUP BY t.taxi_id, block_start
