SELECT DISTINCT
    * REPLACE (try_cast(regexp_extract(holiday_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS holiday_date),
    true AS is_holiday
FROM raw_holidays
