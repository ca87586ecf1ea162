-- A period begins at each trip start that no earlier-starting trip reaches.
WITH trips AS (
    SELECT
        *,
        (SELECT count(*) FROM occupied_trips o WHERE o.taxi_id = t.taxi_id AND o.since <= t.since AND t.since < o.till)
            AS running
    FROM occupied_trips t
), beginnings AS (
    SELECT DISTINCT t.taxi_id, t.since AS active_start
    FROM occupied_trips t
    ANTI JOIN occupied_trips o ON o.taxi_id = t.taxi_id AND o.since < t.since AND t.since <= o.till
)
SELECT
    t.taxi_id, active_start, max(till) AS active_end, epoch(max(till) - active_start)::BIGINT AS active_seconds,
    count(*) AS trip_count, max(running) AS max_concurrent_trips
FROM trips t
ASOF JOIN beginnings b ON b.taxi_id = t.taxi_id AND t.since >= active_start
GROUP BY t.taxi_id, active_start
