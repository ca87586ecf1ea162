WITH records AS (
    SELECT taxi_id, trip_start_timestamp AS since, trip_end_timestamp AS till
    FROM raw_taxi_trips
    WHERE taxi_id IS NOT NULL AND trip_start_timestamp <= trip_end_timestamp
), beginnings AS (
    SELECT DISTINCT r.taxi_id, r.since AS block_start
    FROM records r
    ANTI JOIN records o ON o.taxi_id = r.taxi_id AND o.since < r.since AND r.since < o.till + INTERVAL 480 MINUTE
)
SELECT r.taxi_id, block_start, max(till) AS block_end, count(*) AS record_count
FROM records r
ASOF JOIN beginnings b ON b.taxi_id = r.taxi_id AND since >= block_start
GROUP BY ALL
