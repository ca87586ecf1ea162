-- The valid trips that have a pickup location, with its coordinates where it is a point.
SELECT
    *,
    regexp_extract(pickup_location, '^POINT ?\(([-+]?[\d.]+) ([-+]?[\d.]+)\)$', ['x', 'y']) AS point,
    try_cast(point['x'] AS DOUBLE) AS longitude,
    try_cast(point['y'] AS DOUBLE) AS latitude
FROM valid_trips
WHERE pickup_location IS NOT NULL
