WITH cells AS (
    SELECT unique_key, version, unnest(json_keys(version)) AS name, generate_subscripts(json_keys(version), 1) AS place
    FROM (SELECT unique_key, to_json(trip) AS version FROM profile_duplicate_rows trip)
), compared AS (
    SELECT
        unique_key, name, place, count(*) AS duplicate_count, count(DISTINCT version) AS distinct_versions,
        count(DISTINCT [version ->> name]) > 1 AS differs
    FROM cells
    GROUP BY unique_key, name, place
)
SELECT
    unique_key, duplicate_count, distinct_versions,
    coalesce(string_agg(name, ',' ORDER BY place) FILTER (differs), '') AS differing_columns
FROM compared
GROUP BY ALL
