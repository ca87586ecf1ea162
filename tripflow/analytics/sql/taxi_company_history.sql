-- Within a spell, a trip's place among the taxi's trips and among those for the company differ by a constant.
WITH spells AS (
    SELECT
        taxi_id, company, min(place) AS place,
        min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start, count(*) AS trip_count
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp, unique_key) AS place,
            row_number() OVER (PARTITION BY taxi_id, company ORDER BY trip_start_timestamp, unique_key) AS place_there
        FROM valid_trips
        WHERE taxi_id IS NOT NULL AND company <> 'Unknown'
    ) trips
    GROUP BY taxi_id, company, trips.place - place_there
)
SELECT
    taxi_id, row_number() OVER (PARTITION BY taxi_id ORDER BY place) AS spell_number, company,
    first_start, last_start, trip_count, place = max(place) OVER (PARTITION BY taxi_id) AS is_current
FROM spells
