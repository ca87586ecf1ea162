SELECT row_number() OVER (ORDER BY long_blocks DESC, round(long_block_hours * 3600) DESC, taxi_id)::INT AS taxi_rank, *
FROM (
    SELECT
        taxi_id,
        count(*) FILTER (block_hours >= 12) AS long_blocks,
        sum(block_hours) FILTER (block_hours >= 12) AS long_block_hours,
        max(block_hours) AS longest_block_hours,
        count(*) AS total_blocks
    FROM vehicle_blocks
    GROUP BY ALL
)
WHERE long_blocks > 0
QUALIFY taxi_rank <= 100
