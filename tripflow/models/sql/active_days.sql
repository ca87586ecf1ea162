-- Active time per taxi and date. Each trip adds only what lies beyond the ends of those before it.
WITH clipped AS (
    SELECT taxi_id, midnight, greatest(since, midnight) AS a, least(till, midnight + INTERVAL 1 DAY) AS b
    FROM (SELECT *, unnest(range(since::DATE::TIMESTAMP, till, INTERVAL 1 DAY)) AS midnight FROM occupied_trips)
), added AS (
    SELECT
        *,
        epoch(greatest(a, max(b) OVER earlier) - midnight) AS new_from,
        epoch(b - midnight) AS new_to,
        (
            SELECT count(*) FROM clipped o
            WHERE o.taxi_id = c.taxi_id AND o.midnight = c.midnight AND o.a <= c.a AND c.a < o.b
        ) AS running
    FROM clipped c
    WINDOW earlier AS (PARTITION BY taxi_id, midnight ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    taxi_id,
    midnight::DATE AS activity_date,
    sum(greatest(new_to - new_from, 0)) AS seconds,
    if(2 * sum(greatest(least(new_to, 61200) - greatest(new_from, 18000), 0)) < seconds, 'Night', 'Day')
        AS standard_flag,
    if(2 * sum(greatest(least(new_to, 57600) - greatest(new_from, 14400), 0)) < seconds, 'Night', 'Day')
        AS early_flag,
    max(running) AS deepest,
    epoch(max(b) - min(a)) AS elapsed
FROM added
GROUP BY taxi_id, midnight
