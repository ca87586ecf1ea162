SELECT trip_date, total_trips, revenue, is_holiday FROM daily_demand_calendar WHERE total_trips > 0
