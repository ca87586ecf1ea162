SELECT days.*, isodow(trip_date) >= 6 AS is_weekend, predicted_total_trips
FROM fact_daily_demand days
LEFT JOIN (SELECT * FROM predictions_upload QUALIFY run_id = max(run_id) OVER ()) USING (trip_date)
