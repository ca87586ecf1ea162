SELECT
    row_number() OVER (
        ORDER BY flagged_days DESC, max_daily_active_hours DESC, round(avg_flagged_day_hours, 6) DESC, taxi_id
    )::INT AS taxi_rank,
    *
FROM (
    SELECT taxi_id, count(*) AS flagged_days, max(hours) AS max_daily_active_hours, avg(hours) AS avg_flagged_day_hours
    FROM (SELECT taxi_id, round(seconds / 3600, 4) AS hours FROM active_days WHERE seconds > 43200)
    GROUP BY ALL
)
QUALIFY taxi_rank <= 100
