WITH active AS (
    SELECT *, dense_rank() OVER (ORDER BY day) AS day_no, day = min(day) OVER (PARTITION BY row_key) AS is_first
    FROM (SELECT DISTINCT row_key, day FROM sightings)
),
days AS (
    SELECT a.day, count(*) AS active_keys,
           count(*) FILTER (a.is_first AND a.row_key NOT IN (SELECT row_key FROM cell_store)) AS new_keys,
           count(b.row_key) AS retained_keys
    FROM active a LEFT JOIN active b ON b.row_key = a.row_key AND b.day_no = a.day_no - 1
    GROUP BY a.day
)
SELECT *, ((SELECT count(DISTINCT row_key) FROM cell_store) + sum(new_keys) OVER (ORDER BY day))::BIGINT AS total_keys
FROM days
