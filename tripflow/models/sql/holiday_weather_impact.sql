SELECT *, isodow(trip_date) >= 6 AS is_weekend, dayofweek(trip_date)::INT + 1 AS day_of_week
FROM fact_daily_demand
