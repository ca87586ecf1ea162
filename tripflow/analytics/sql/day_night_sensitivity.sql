SELECT *, 100 * vehicle_days / sum(vehicle_days) OVER (PARTITION BY activity_year) AS share_pct
FROM (
    SELECT year(activity_date)::INT AS activity_year, standard_flag, early_flag, count(*) AS vehicle_days
    FROM active_days
    GROUP BY ALL
)
