WITH summed AS (
    SELECT
        taxi_id, count(*) AS trip_count, sum(trip_seconds)::BIGINT AS summed_seconds,
        count(*) FILTER (EXISTS (
            SELECT 1 FROM occupied_trips o
            WHERE o.taxi_id = t.taxi_id AND o.unique_key <> t.unique_key AND o.since < t.till AND t.since < o.till
        )) AS overlapping_trips
    FROM occupied_trips t
    GROUP BY taxi_id
)
SELECT
    taxi_id, trip_count, summed_seconds, active_seconds, overlapping_trips,
    100 * (summed_seconds - active_seconds) / active_seconds AS inflation_pct
FROM summed
JOIN (SELECT taxi_id, sum(seconds)::BIGINT AS active_seconds FROM active_days GROUP BY ALL) USING (taxi_id)
