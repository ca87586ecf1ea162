WITH windows AS (
    SELECT
        w.taxi_id, w.active_start::DATE AS window_date, w.active_start AS peak_window_start,
        sum(epoch(least(p.active_end, w.active_start + INTERVAL 1 DAY) - p.active_start))::BIGINT AS peak_active_seconds
    FROM vehicle_active_intervals w
    JOIN vehicle_active_intervals p
        ON p.taxi_id = w.taxi_id AND p.active_start >= w.active_start AND p.active_start < w.active_start + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT
    *,
    peak_active_seconds > 43200 AS exceeds_capacity,
    peak_active_seconds > 43200 AND NOT EXISTS (
        FROM active_days d
        WHERE d.taxi_id = windows.taxi_id AND seconds > 43200 AND activity_date - window_date IN (0, 1)
    ) AS missed_by_calendar_days
FROM windows
QUALIFY row_number() OVER (PARTITION BY taxi_id, window_date ORDER BY peak_active_seconds DESC, peak_window_start) = 1
