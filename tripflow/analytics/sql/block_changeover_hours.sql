WITH hours AS (
    SELECT (n // 24 + 1)::INT AS day_of_week, (n % 24)::INT AS hour_of_day, n FROM range(168) week(n)
), blocks AS (
    SELECT
        dayofweek(block_start) * 24 + hour(block_start) AS starts_in,
        dayofweek(block_end) * 24 + hour(block_end) AS ends_in,
        block_hours
    FROM vehicle_blocks
)
SELECT
    day_of_week, hour_of_day,
    (SELECT count(*) FROM blocks WHERE starts_in = n) AS block_starts,
    (SELECT count(*) FROM blocks WHERE ends_in = n) AS block_ends,
    (SELECT avg(block_hours) FROM blocks WHERE starts_in = n) AS avg_block_hours
FROM hours
