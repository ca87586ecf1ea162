SELECT
    company,
    taxi_id,
    row_number() OVER (PARTITION BY company ORDER BY taxi_id NULLS FIRST) AS taxi_number,
    if(taxi_id IS NULL, 'Unknown Taxi', company || ' - Taxi ' || printf('%04d', taxi_number)[:4]) AS taxi_label
FROM (SELECT DISTINCT company, taxi_id FROM valid_trips)
